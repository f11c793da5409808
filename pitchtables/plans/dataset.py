"""Ready-made jobs over a data folder holding the project's tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``web_pages``, ``competitions``, ``team_manifest`` and ``injury_log`` as
Parquet, and returns a lazy DataFrame (jobs whose result needs a written
table, such as CSV round trips, write under the session's checkpoint folder).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.functions.pages import page_reader
from pitchtables.functions.text import club_url, first_id, slugify, url_team_id
from pitchtables.operators import injuries as inj
from pitchtables.operators.graph import connected_ids
from pitchtables.operators.infer import (collect_types, convert, header_repeat,
                                         infer_label_types, label_pairs, with_empty_labels)
from pitchtables.operators.links import (name_to_id, opponent_links, player_links,
                                         squad_links, valid_squad_links)
from pitchtables.operators.tables import (flat_labels, has_value, id_marker, located_rows,
                                          page_comments, row_count, table_in_comment,
                                          table_with_keywords, widen)
from pitchtables.functions.text import clean_cell, column_name
from pitchtables.plans import league as lg
from pitchtables.plans import teams
from pitchtables.plans.presets import LEAGUE, MATCH, PLAYER, PLAYER_LABELS, Preset
from pitchtables.session import checkpoint_root, stored
from pitchtables.sources import csv as csvio
from pitchtables.sources import store
from pitchtables.streaming import jobs as streams
from pitchtables.streaming.keyed_table import KeyedTable

BASE_URL = "https://stats.example"
SEASON = "2025-2026"

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL (over the tables as views) stating what a query returns."""
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        return fh.read()


# Query name -> reference SQL file, for the queries whose result plain SQL can state.
REFERENCE_SQL = {
    "page_scan": "stored_page_per_url",
    "page_status_report": "fetch_status_summary",
    "manifest_pages": "manifest_line_pages",
    "slugify": "team_name_slugs",
    "build_urls": "built_club_urls",
    "manifest_load": "manifest_line_problems",
    "injury_log_dedup": "distinct_injury_records",
    "injuries_with_team_ids": "injury_club_ids",
    "distinct_values": "injury_league_first_seen",
    "limit_rows": "first_injury_lines",
    "csv_sink": "manifest_rows",
    "page_stream_latest": "latest_fetch_per_url",
    "fetches_per_day_stream": "fetches_per_day_status",
    "injury_log_stream_dedup": "first_line_per_injury_record",
    "injury_log_load": "typed_injury_lines",
    "trim_text": "trimmed_injury_text",
    "injury_records_per_league": "injury_league_season_counts",
    "injury_burden_per_club": "injury_club_season_burden",
}


# --- inputs ----------------------------------------------------------------------

def _pages(spark: SparkSession, d: str) -> DataFrame:
    return store.web_pages(spark, os.path.join(d, "web_pages.parquet"))


def _manifest(spark: SparkSession, d: str) -> DataFrame:
    return store.team_manifest(spark, os.path.join(d, "team_manifest.parquet"))


def _comps(spark: SparkSession, d: str) -> DataFrame:
    return store.competitions(spark, os.path.join(d, "competitions.parquet"))


def _injuries(spark: SparkSession, d: str) -> DataFrame:
    return store.injury_log(spark, os.path.join(d, "injury_log.parquet"))


def _read(pages: DataFrame, *keep: str, **reader_args) -> DataFrame:
    """Read every given page once with a reader asking only for what it needs."""
    reader = page_reader(**reader_args)
    src = store.spread(pages.select("page_id", *keep, "html"))
    return src.select("page_id", *keep, reader(F.col("html")).alias("page"))


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for a written table under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


# --- the fetch store ---------------------------------------------------------------

def page_scan(spark: SparkSession, d: str) -> DataFrame:
    """One stored page per URL (highest page_id) with its fetch count."""
    return store.page_scan(_pages(spark, d))


def page_status_report(spark: SparkSession, d: str) -> DataFrame:
    """Fetches, URLs, missing bodies and stored pages per HTTP status."""
    pages = _pages(spark, d)
    per = pages.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("url").alias("n_urls"),
        F.count(F.when(F.col("html").isNull(), 1)).alias("n_null_html"))
    stored = store.page_scan(pages).groupBy("status").agg(F.count(F.lit(1)).alias("n_stored"))
    return per.join(stored, "status", "left").select(
        "status", F.col("n_fetches").cast("long"), F.col("n_urls").cast("long"),
        F.col("n_null_html").cast("long"),
        F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored"))


def manifest_pages(spark: SparkSession, d: str) -> DataFrame:
    """Every manifest line with its URL's stored page, status and whether it has a body."""
    pages = _pages(spark, d)
    lines = teams.line_pages(_manifest(spark, d).select("line_no", "url"), pages)
    info = pages.select(F.col("page_id").alias("club_page"), "status",
                        F.col("html").isNotNull().alias("has_html"))
    return lines.join(info, "club_page", "left").select(
        "line_no", "url", F.col("club_page").alias("page_id"), "status",
        F.coalesce("has_html", F.lit(False)).alias("has_html"))


# --- extraction from every fetch ------------------------------------------------------

def html_tables(spark: SparkSession, d: str) -> DataFrame:
    """Every visible table of every fetch: header levels per column and cell rows."""
    read = _read(_pages(spark, d).where(F.col("html").isNotNull()), stats=(),
                 comment_markers=(), want_cells=False)
    t = F.col("t")
    return read.select("page_id", F.explode("page.tables").alias("t")).select(
        "page_id", t.table_pos.alias("table_pos"), t.header.alias("header"), t.rows.alias("rows"))


def html_comments(spark: SparkSession, d: str) -> DataFrame:
    """Every comment of every fetch in document order."""
    read = _read(_pages(spark, d).where(F.col("html").isNotNull()), stats=(),
                 comment_markers=(), want_tables=False, want_cells=False)
    return page_comments(read, "page_id")


def table_from_comment(spark: SparkSession, d: str, table_id: str = "matchlogs_for") -> DataFrame:
    """The first table of the first usable comment carrying ``id="<table_id>"``."""
    marker = f'id="{table_id}"'
    read = _read(_pages(spark, d), stats=(), comment_markers=(marker,), want_cells=False,
                 comment_first=True, visible=False)
    t = read.select("page_id", table_in_comment(F.col("page"), id_marker(table_id)).alias("t"))
    return t.where(F.col("t").isNotNull()).select(
        "page_id", F.col("t.comment_pos").alias("comment_pos"),
        flat_labels(F.col("t.header")).alias("labels"),
        row_count(F.col("t.rows")).alias("n_rows"))


def table_by_columns(spark: SparkSession, d: str,
                     keywords=("Date", "Comp", "Round", "Venue", "Result")) -> DataFrame:
    """The first visible table whose header contains any keyword."""
    read = _read(_pages(spark, d), stats=(), comment_markers=(), want_cells=False)
    t = read.select("page_id", table_with_keywords(F.col("page"), keywords).alias("t"))
    return t.where(F.col("t").isNotNull()).select(
        "page_id", F.col("t.table_pos").alias("table_pos"),
        flat_labels(F.col("t.header")).alias("labels"),
        row_count(F.col("t.rows")).alias("n_rows"))


def _located(pages: DataFrame, preset: Preset) -> DataFrame:
    return teams.read_and_locate(pages, preset)


def table_locate(spark: SparkSession, d: str, preset: Preset = MATCH) -> DataFrame:
    """How each fetch's target table was found, and where."""
    found = _located(_pages(spark, d), preset)
    return found.select(
        "page_id", "located_by",
        F.when(F.col("located_by") == "comment", F.col("located.comment_pos")).alias("comment_pos"),
        F.col("located.table_pos").alias("table_pos"),
        row_count(F.col("located.rows")).alias("n_rows"))


def table_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Every table of every fetch, visible or commented, with its shape and first labels."""
    read = _read(_pages(spark, d), stats=(), comment_markers=None, want_cells=False)
    t = F.col("t")
    return read.select("page_id", F.explode_outer("page.tables").alias("t")).select(
        "page_id", t.comment_pos.alias("comment_pos"), t.table_pos.alias("table_pos"),
        t.table_id.alias("table_id"), row_count(t.rows).alias("n_rows"),
        row_count(t.header).cast("int").alias("n_cols"),
        F.slice(flat_labels(t.header), 1, 10).alias("first_labels")
    ).select("page_id", "comment_pos", "table_pos", "table_id",
             F.when(F.col("table_pos").isNotNull(), F.col("n_rows")).alias("n_rows"),
             F.when(F.col("table_pos").isNotNull(), F.col("n_cols")).alias("n_cols"),
             F.when(F.col("table_pos").isNotNull(), F.col("first_labels")).alias("first_labels"))


def all_table_cells(spark: SparkSession, d: str) -> DataFrame:
    """Every cell of every table on every stored page, as one long text table."""
    pages = store.stored_pages(_pages(spark, d)).where(F.col("html").isNotNull())
    read = _read(pages, "url", stats=(), comment_markers=None, want_cells=False)
    t = F.col("t")
    tables = read.select("url", "page_id", F.explode("page.tables").alias("t")).select(
        "url", "page_id", t.comment_pos.alias("comment_pos"), t.table_pos.alias("table_pos"),
        flat_labels(t.header).alias("labels"), t.rows.alias("rows"))
    rows = tables.select("url", "page_id", "comment_pos", "table_pos", "labels",
                         F.posexplode("rows").alias("row_pos", "cells"))
    cells = rows.select("url", "page_id", "comment_pos", "table_pos", "row_pos", "labels",
                        F.posexplode("cells").alias("col_pos", "value"))
    return cells.select(
        "url", "page_id", "comment_pos", "table_pos", F.col("row_pos").cast("int"),
        F.col("col_pos").cast("int"),
        F.get(F.col("labels"), F.col("col_pos")).alias("label"),
        clean_cell(F.col("value")).alias("value"))


def _preset_rows(pages: DataFrame, preset: Preset, *keep: str) -> DataFrame:
    found = teams.read_and_locate(pages, preset, *keep)
    return located_rows(found, "page_id", *keep)


def clean_table(spark: SparkSession, d: str) -> DataFrame:
    """Each fetch's match table, cleaned: labels and the kept rows' cells."""
    return _preset_rows(_pages(spark, d), MATCH).select("page_id", "row_pos", "labels", "cells")


def drop_empty_rows(spark: SparkSession, d: str) -> DataFrame:
    """Each fetch's match table rows that keep at least one value."""
    return _preset_rows(_pages(spark, d), MATCH).select("page_id", "row_pos", "cells")


def flatten_headers(spark: SparkSession, d: str) -> DataFrame:
    """One label per column of each fetch's located player table."""
    found = _located(_pages(spark, d), PLAYER)
    return found.select("page_id", F.posexplode(flat_labels(F.col("located.header")))
                        .alias("col_pos", "label")).select(
        "page_id", F.col("col_pos").cast("int"), "label")


def match_log(spark: SparkSession, d: str) -> DataFrame:
    """The cleaned match log of every fetch, one column per match label."""
    rows = _preset_rows(_pages(spark, d), MATCH)
    return widen(rows, MATCH.labels, "page_id", "row_pos")


def player_stats(spark: SparkSession, d: str) -> DataFrame:
    """The cleaned standard player table of every fetch, headers flattened."""
    rows = _preset_rows(_pages(spark, d), PLAYER)
    return widen(rows, PLAYER.labels, "page_id", "row_pos")


def union_by_name(spark: SparkSession, d: str) -> DataFrame:
    """The match tables of all stored pages stacked by label."""
    pages = store.stored_pages(_pages(spark, d))
    rows = _preset_rows(pages, MATCH, "url")
    return widen(rows, MATCH.labels, "url", "page_id", "row_pos")


def refetch_changes(spark: SparkSession, d: str) -> DataFrame:
    """For URLs fetched twice or more: did the match table change between the last two?"""
    pages = _pages(spark, d)
    ids = pages.select("url", "page_id")
    newest = ids.groupBy("url").agg(F.max("page_id").alias("newest_page_id"),
                                    F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    previous = (ids.join(newest.select("url", "newest_page_id"), "url")
                .where(F.col("page_id") < F.col("newest_page_id"))
                .groupBy("url").agg(F.max("page_id").alias("previous_page_id")))
    pair = newest.join(previous, "url").select("url", "newest_page_id", "previous_page_id")
    wanted = pair.select(F.col("newest_page_id").alias("page_id")).union(
        pair.select(F.col("previous_page_id").alias("page_id")))
    found = teams.read_and_locate(pages.join(wanted, "page_id", "left_semi"), MATCH)
    content = found.select(
        "page_id",
        F.when(F.col("located").isNotNull(), F.struct(
            F.when(F.col("n_kept") > 0, flat_labels(F.col("located.header"))).alias("labels"),
            F.transform(F.filter(F.col("located.rows"), lambda r: F.exists(r, has_value)),
                        lambda r: F.transform(r, clean_cell)).alias("rows"))).alias("content"),
        F.when(F.col("located").isNotNull(), F.col("n_kept")).alias("n_kept"))
    # each URL's two fetches as two rows, joined to the read pages once
    roles = pair.select("url", F.explode(F.array(
        F.struct(F.lit(True).alias("newest"), F.col("newest_page_id").alias("page_id")),
        F.struct(F.lit(False).alias("newest"), F.col("previous_page_id").alias("page_id"))))
        .alias("r")).select("url", "r.newest", "r.page_id")
    both = roles.join(content, "page_id").groupBy("url").agg(
        F.max(F.when(F.col("newest"), F.col("page_id"))).alias("newest_page_id"),
        F.max(F.when(~F.col("newest"), F.col("page_id"))).alias("previous_page_id"),
        F.max(F.when(F.col("newest"), F.col("n_kept"))).alias("newest_rows"),
        F.max(F.when(~F.col("newest"), F.col("n_kept"))).alias("previous_rows"),
        F.first(F.when(F.col("newest"), F.col("content")), ignorenulls=True).alias("new_c"),
        F.first(F.when(~F.col("newest"), F.col("content")), ignorenulls=True).alias("old_c"))
    changed = (F.when(F.col("new_c").isNull() & F.col("old_c").isNull(), F.lit(False))
               .when(F.col("new_c").isNull() | F.col("old_c").isNull(), F.lit(True))
               .otherwise(~F.col("new_c").eqNullSafe(F.col("old_c"))))
    return both.select("url", "newest_page_id", "previous_page_id",
                       F.col("newest_rows").cast("long"), F.col("previous_rows").cast("long"),
                       changed.alias("changed"))


# --- links ---------------------------------------------------------------------------------

def _team_cell_read(pages: DataFrame, *keep: str) -> DataFrame:
    return _read(pages, *keep, stats=("team",), comment_markers=(), want_tables=False)


def cell_links(spark: SparkSession, d: str) -> DataFrame:
    """Text and address of the first squad link in each team cell of every fetch."""
    read = _team_cell_read(_pages(spark, d))
    return read.select("page_id", F.explode(squad_links(F.col("page"))).alias("l")).select(
        "page_id", F.col("l.cell_pos").cast("int").alias("cell_pos"),
        F.col("l.text").alias("text"), F.col("l.href").alias("href"))


def extract_id(spark: SparkSession, d: str) -> DataFrame:
    """The eight-hex-digit team id of each squad link address."""
    return cell_links(spark, d).select("page_id", "cell_pos", "href",
                                       first_id(F.col("href")).alias("team_id"))


def valid_links(spark: SparkSession, d: str) -> DataFrame:
    """Squad links with a well-formed team id and a non-empty name."""
    read = _team_cell_read(_pages(spark, d))
    return read.select("page_id", F.explode(valid_squad_links(F.col("page"))).alias("l")).select(
        "page_id", F.col("l.cell_pos").cast("int").alias("cell_pos"),
        F.col("l.text").alias("text"), F.col("l.team_id").alias("team_id"))


def malformed_links(spark: SparkSession, d: str) -> DataFrame:
    """Squad links that give no usable id or name, with the reason."""
    read = _team_cell_read(_pages(spark, d))
    links = read.select("page_id", F.explode(squad_links(F.col("page"))).alias("l")).select(
        "page_id", F.col("l.cell_pos").cast("int").alias("cell_pos"),
        F.col("l.text").alias("text"), F.col("l.href").alias("href"),
        first_id(F.col("l.href")).alias("team_id"))
    return links.where(F.col("team_id").isNull() | (F.col("text") == "")).select(
        "page_id", "cell_pos", "text", "href",
        F.when(F.col("team_id").isNull(), "bad_id").otherwise("no_name").alias("reason"))


def team_ids(spark: SparkSession, d: str) -> DataFrame:
    """Per fetch, each squad name's team id (last link wins) and first position."""
    read = _team_cell_read(_pages(spark, d))
    return read.select("page_id", F.explode(name_to_id(F.col("page"))).alias("e")).select(
        "page_id", F.col("e.team_name").alias("team_name"), F.col("e.team_id").alias("team_id"),
        F.col("e.first_pos").cast("int").alias("first_pos"))


def _stored_link_read(spark: SparkSession, d: str, stats) -> DataFrame:
    pages = store.stored_pages(_pages(spark, d)).where(F.col("html").isNotNull())
    return _read(pages, "url", stats=stats, comment_markers=None, want_tables=False)


def opponent_links_query(spark: SparkSession, d: str) -> DataFrame:
    """Every opponent link in the match logs of stored pages: the match graph."""
    read = _stored_link_read(spark, d, ("opponent",))
    return read.select("url", "page_id", F.explode(opponent_links(F.col("page"))).alias("o")) \
        .select("url", "page_id", url_team_id(F.col("url")).alias("team_id"),
                F.col("o.opponent").alias("opponent"), F.col("o.opponent_id").alias("opponent_id"))


def player_links_query(spark: SparkSession, d: str) -> DataFrame:
    """Player ids and names from player-table links on every stored page."""
    read = _stored_link_read(spark, d, ("player",))
    return read.select("url", "page_id", F.explode(player_links(F.col("page"))).alias("p")) \
        .select("url", "page_id", F.col("p.table_id").alias("table_id"),
                F.col("p.player_id").alias("player_id"), F.col("p.player_name").alias("player_name"))


def approx_distinct_players(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct player ids in player links (1% rsd)."""
    return player_links_query(spark, d).agg(
        F.approx_count_distinct("player_id", 0.01).cast("double").alias("approx_players"))


def approx_distinct_opponents(spark: SparkSession, d: str) -> DataFrame:
    """Per team, an estimate of distinct opponent ids in its stored match log."""
    return (opponent_links_query(spark, d).where(F.col("team_id").isNotNull())
            .groupBy("team_id")
            .agg(F.approx_count_distinct("opponent_id", 0.01).cast("double")
                 .alias("approx_opponents")))


def _name_id_links(spark: SparkSession, d: str) -> DataFrame:
    """(name, team_id) from valid squad links and opponent links on stored pages.

    Both link kinds come out of the same read as one array, so each page is
    read once.
    """
    read = _stored_link_read(spark, d, ("team", "opponent"))
    squads = F.transform(valid_squad_links(F.col("page")), lambda l: F.struct(
        l.text.alias("name"), l.team_id.alias("team_id")))
    opps = F.transform(opponent_links(F.col("page")), lambda o: F.struct(
        o.opponent.alias("name"), o.opponent_id.alias("team_id")))
    return read.select(F.explode(F.concat(squads, opps)).alias("l")).select("l.name", "l.team_id")


def team_name_id_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Names that link to more than one team id anywhere on stored pages."""
    pairs = _name_id_links(spark, d).distinct()
    return (pairs.groupBy(F.col("name").alias("team_name"))
            .agg(F.sort_array(F.collect_list("team_id")).alias("ids"))
            .select("team_name", "ids", F.size("ids").cast("long").alias("n_ids"))
            .where(F.col("n_ids") >= 2))


def team_alias_groups(spark: SparkSession, d: str) -> DataFrame:
    """Team ids grouped by connected components of the shared-name graph."""
    return connected_ids(_name_id_links(spark, d))


# --- manifest team jobs ------------------------------------------------------------------------

def _team_run(spark: SparkSession, d: str, preset: Preset = MATCH,
              max_teams: int | None = None) -> teams.TeamRun:
    return teams.team_tables(_manifest(spark, d), _pages(spark, d), preset, max_teams)


def all_matches(spark: SparkSession, d: str) -> DataFrame:
    """Every manifest team's cleaned, tagged match log, stacked by label."""
    return _team_run(spark, d).rows


def all_matches_max_teams(spark: SparkSession, d: str, max_teams: int | None = 10) -> DataFrame:
    """all_matches over the first ``max_teams`` manifest lines (cap before extraction)."""
    return _team_run(spark, d, max_teams=max_teams).rows


def all_players(spark: SparkSession, d: str) -> DataFrame:
    """Every manifest team's standard player table, flattened, tagged and stacked."""
    return _team_run(spark, d, PLAYER).rows


def all_players_max_teams(spark: SparkSession, d: str, max_teams: int | None = 10) -> DataFrame:
    """all_players over the first ``max_teams`` manifest lines."""
    return _team_run(spark, d, PLAYER, max_teams).rows


def failed_teams(spark: SparkSession, d: str) -> DataFrame:
    """Manifest lines without a locatable match table, with the reason."""
    return _team_run(spark, d).failures


def row_counts(spark: SparkSession, d: str) -> DataFrame:
    """Stacked match rows per successful manifest line (zero for empty tables)."""
    return teams.row_counts(_team_run(spark, d))


def tag_rows(spark: SparkSession, d: str) -> DataFrame:
    """The team tag of every stacked match row."""
    return all_matches(spark, d).select("line_no", "row_pos", "team", "team_id")


def select_columns(spark: SparkSession, d: str) -> DataFrame:
    """Named columns of the stacked match rows, in a given order."""
    return all_matches(spark, d).select("line_no", "row_pos", "team", "`Date`", "`Comp`",
                                        "`Venue`", "`Opponent`", "`Result`")


def distinct_count(spark: SparkSession, d: str) -> DataFrame:
    """Exact number of distinct teams in the stacked match rows."""
    return all_matches(spark, d).agg(F.count_distinct("team").cast("long").alias("n_teams"))


def label_discovery(spark: SparkSession, d: str) -> DataFrame:
    """Column labels of the located match tables in first-seen order."""
    return teams.label_discovery(_team_run(spark, d))


def locate_method_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per preset, how many manifest lines' tables were found in a comment, visibly or not."""
    pages = _pages(spark, d)
    manifest = _manifest(spark, d).select("line_no", "url")
    lines = store.broadcast_if_small(teams.line_pages(manifest, pages), rows_bound_of=manifest)
    stored = pages.alias("p").join(lines.alias("w"),
                                   F.col("p.page_id") == F.col("w.club_page"), "left_semi")
    read = _read(stored, stats=(), comment_markers=(MATCH.comment_marker, PLAYER.comment_marker),
                 want_cells=False)
    per_page = read.select(
        F.col("page_id").alias("club_page"),
        locate_by(F.col("page"), MATCH).alias("match"),
        locate_by(F.col("page"), PLAYER).alias("player"))
    joined = lines.join(per_page, "club_page", "left")
    both = joined.select(F.explode(F.array(
        F.struct(F.lit("match").alias("preset"), F.col("match").alias("located_by")),
        F.struct(F.lit("player").alias("preset"), F.col("player").alias("located_by")))).alias("p"))
    return (both.select("p.preset", F.coalesce("p.located_by", F.lit("none")).alias("located_by"))
            .groupBy("preset", "located_by").agg(F.count(F.lit(1)).cast("long").alias("n_lines")))


def locate_by(page, preset: Preset):
    """'comment', 'columns' or NULL: how the preset's table is found on a read page."""
    return (F.when(table_in_comment(page, id_marker(preset.table_id)).isNotNull(), "comment")
            .when(table_with_keywords(page, preset.keywords).isNotNull(), "columns"))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _typed(cells: DataFrame, labels, keep, html: bool = True, hide=()) -> tuple[DataFrame, dict]:
    """Widen header-free rows and convert each label to its inferred type."""
    body = cells.where(~header_repeat(F.col("labels"), F.col("cells")))
    wide = stored(widen(body, labels, *keep, hide=hide), "untyped-rows")
    names = [column_name(x) for x in labels]
    types = collect_types(with_empty_labels(
        infer_label_types(label_pairs(wide, labels, names), html), labels))
    cols = [convert(F.col(f"`{n}`"), types[lab], html).alias(n) for lab, n in zip(labels, names)]
    return wide.select(*keep, *cols, "extra"), types


def infer_types(spark: SparkSession, d: str) -> DataFrame:
    """One type per match label over all stacked match rows."""
    run = _team_run(spark, d)
    body = run.cells.where(~header_repeat(F.col("labels"), F.col("cells")))
    wide = widen(body, MATCH.labels, "line_no", "row_pos")
    names = [column_name(x) for x in MATCH.labels]
    return with_empty_labels(infer_label_types(label_pairs(wide, MATCH.labels, names)),
                             MATCH.labels)


def match_log_typed(spark: SparkSession, d: str) -> DataFrame:
    """The stacked match rows, each label converted to its one inferred type."""
    run = _team_run(spark, d)
    typed, _ = _typed(run.cells, MATCH.labels, ("line_no", "row_pos", *teams.TAGS), hide=teams.TAGS)
    return typed


def player_stats_typed(spark: SparkSession, d: str) -> DataFrame:
    """The stacked player rows, standard labels only, each with its inferred type."""
    run = _team_run(spark, d, PLAYER)
    typed, _ = _typed(run.cells, PLAYER_LABELS, ("line_no", "row_pos", "team", "team_id"))
    return typed.drop("extra")


def match_result_check(spark: SparkSession, d: str) -> DataFrame:
    """Played matches whose result letter disagrees with the score, or with no score."""
    rows = all_matches(spark, d).where(F.col("Result").isNotNull())
    goals_for = (F.regexp_extract("GF", r"^\s*([0-9]+)", 1)).try_cast("bigint")
    goals_against = (F.regexp_extract("GA", r"^\s*([0-9]+)", 1)).try_cast("bigint")
    pens_for = (F.regexp_extract("GF", r"^\s*[0-9]+\s*\(([0-9]+)\)", 1)).try_cast("bigint")
    pens_against = (F.regexp_extract("GA", r"^\s*[0-9]+\s*\(([0-9]+)\)", 1)).try_cast("bigint")
    expected = (F.when(goals_for > goals_against, "W").when(goals_for < goals_against, "L")
                .when(pens_for.isNotNull() & pens_against.isNotNull() & (pens_for > pens_against), "W")
                .when(pens_for.isNotNull() & pens_against.isNotNull() & (pens_for < pens_against), "L")
                .otherwise("D"))
    problem = (F.when(goals_for.isNull() | goals_against.isNull(), "bad_score")
               .when(F.col("Result") != expected, "mismatch"))
    return rows.select("line_no", "row_pos", "Result", "GF", "GA", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def team_form_from_match_logs(spark: SparkSession, d: str) -> DataFrame:
    """Each manifest line's record from its own match log.

    Played matches are rows whose Result is W, D or L; goals are the leading
    integers of GF and GA (a shoot-out score in brackets is not a goal);
    points are 3 per win and 1 per draw.  Lines whose log has no played match
    are absent.
    """
    rows = all_matches(spark, d).where(F.col("Result").isin("W", "D", "L"))
    gf = F.regexp_extract("GF", r"^\s*([0-9]+)", 1).try_cast("bigint")
    ga = F.regexp_extract("GA", r"^\s*([0-9]+)", 1).try_cast("bigint")
    won = F.count(F.when(F.col("Result") == "W", 1))
    drawn = F.count(F.when(F.col("Result") == "D", 1))
    return (rows.groupBy("line_no", "team", "team_id")
            .agg(F.count(F.lit(1)).alias("played"), won.alias("won"), drawn.alias("drawn"),
                 F.count(F.when(F.col("Result") == "L", 1)).alias("lost"),
                 F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"))
            .select("line_no", "team", "team_id", *[F.col(c).cast("long") for c in
                    ("played", "won", "drawn", "lost", "goals_for", "goals_against")],
                    (3 * F.col("won") + F.col("drawn")).cast("long").alias("points")))


# --- league pages ----------------------------------------------------------------------------------

def _league(spark: SparkSession, d: str) -> lg.LeagueRun:
    return lg.standings(_comps(spark, d), _pages(spark, d))


def league_standings(spark: SparkSession, d: str) -> DataFrame:
    """Every competition's cleaned standings with team ids from the page's links."""
    return _league(spark, d).rows


def lookup_ids(spark: SparkSession, d: str) -> DataFrame:
    """Team id of each standings row by exact Squad-name match on the same page."""
    return lg.lookup_ids(_league(spark, d))


def league_standings_typed(spark: SparkSession, d: str) -> DataFrame:
    """The standings with each label typed by inference over all competitions."""
    return typed_standings(_league(spark, d))


def typed_standings(run: lg.LeagueRun) -> DataFrame:
    typed, _ = _typed(run.cells, LEAGUE.labels, ("comp_id", "row_pos", "team_id"))
    names = [column_name(x) for x in LEAGUE.labels]
    return typed.select("comp_id", "row_pos", *names, "team_id", "extra")


def standings_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    """Standings rows whose MP, GD or Pts disagree with W, D, L, GF and GA."""
    rows = league_standings_typed(spark, d)
    v = {c: (F.col(c)).try_cast("bigint") for c in ("MP", "W", "D", "L", "GF", "GA", "GD", "Pts")}
    seven = ("MP", "W", "D", "L", "GF", "GA", "GD", "Pts")
    rules = F.array(
        F.when(v["MP"] != v["W"] + v["D"] + v["L"], "mp"),
        F.when(v["GD"] != v["GF"] - v["GA"], "gd"),
        F.when(v["Pts"] != 3 * v["W"] + v["D"], "pts"),
        F.when(F.exists(F.array(*[v[c] for c in seven]), lambda x: x.isNull()), "null"))
    return rows.select("comp_id", "row_pos", F.col("Squad").alias("squad"),
                       F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def club_log_totals(pages: DataFrame) -> DataFrame:
    """Per club id and competition name: played, points and goals from stored match logs.

    Club ids come from the stored club page's own address; played matches are
    rows whose Result is W, D or L; goals are the leading integers of GF and GA.
    """
    stored = store.stored_pages(pages).where(F.col("html").isNotNull())
    rows = widen(_preset_rows(stored, MATCH, "url"), ("Comp", "Result", "GF", "GA"), "url")
    played = rows.where(F.col("Result").isin("W", "D", "L") & F.col("Comp").isNotNull())
    goals = {c: F.regexp_extract(c, r"^\s*([0-9]+)", 1).try_cast("bigint") for c in ("GF", "GA")}
    return (played.groupBy(url_team_id(F.col("url")).alias("team_id"), F.col("Comp").alias("comp"))
            .agg(F.count(F.lit(1)).alias("mp_log"),
                 F.sum(F.when(F.col("Result") == "W", 3).when(F.col("Result") == "D", 1)
                       .otherwise(0)).alias("pts_log"),
                 F.sum(goals["GF"]).alias("gf_log"), F.sum(goals["GA"]).alias("ga_log"))
            .where(F.col("team_id").isNotNull()))


def standings_vs_match_logs(spark: SparkSession, d: str) -> DataFrame:
    """Each standings row next to the totals of the club's own match log in that league.

    A standings page and a club page are fetched at different times, so the
    two can disagree; ``agrees`` is true when played, points and goals match.
    Rows whose club has no stored match log in that competition keep NULL
    totals.
    """
    pages = _pages(spark, d)
    comps = _comps(spark, d)
    table = lg.standings(comps, pages).rows.join(
        comps.select("comp_id", F.col("comp_name").alias("comp")), "comp_id")
    as_long = {c: F.regexp_replace(F.col(c), ",", "").try_cast("bigint")
               for c in ("MP", "Pts", "GF", "GA")}
    joined = table.select("comp_id", "row_pos", "team_id", "comp",
                          as_long["MP"].alias("mp_table"), as_long["Pts"].alias("pts_table"),
                          as_long["GF"].alias("gf_table"), as_long["GA"].alias("ga_table")) \
        .join(club_log_totals(pages), ["team_id", "comp"], "left")
    same = F.coalesce((F.col("mp_table") == F.col("mp_log")) & (F.col("pts_table") == F.col("pts_log"))
                      & (F.col("gf_table") == F.col("gf_log")) & (F.col("ga_table") == F.col("ga_log")),
                      F.lit(False))
    return joined.select("comp_id", "row_pos", "team_id", "mp_table",
                         F.col("mp_log").cast("long"), "pts_table", F.col("pts_log").cast("long"),
                         "gf_table", F.col("gf_log").cast("long"), "ga_table",
                         F.col("ga_log").cast("long"), same.alias("agrees"))


def team_manifest_build(spark: SparkSession, d: str) -> DataFrame:
    """The team manifest rebuilt from every competition's league page links."""
    return (lg.build_manifest(_comps(spark, d), _pages(spark, d), BASE_URL, SEASON)
            .orderBy("page_id", "first_pos"))


def league_to_match_logs(spark: SparkSession, d: str) -> DataFrame:
    """League pages -> built manifest -> every built team's match log."""
    pages = _pages(spark, d)
    built = _checkpointed(lg.build_manifest(_comps(spark, d), pages, BASE_URL, SEASON))
    run = teams.team_tables(built, pages, MATCH, keys=("page_id", "first_pos"))
    return run.rows


def manifest_vs_league_pages(spark: SparkSession, d: str) -> DataFrame:
    """Manifest lines checked against the manifest rebuilt from league pages."""
    built = team_manifest_build(spark, d)
    per_id = built.groupBy("team_id").agg(
        F.sort_array(F.collect_set("team_name")).alias("built_names"),
        F.collect_set("url").alias("urls"))
    lines = _manifest(spark, d).select("line_no", "team_id", "url")
    joined = lines.join(per_id, "team_id", "left")
    status = (F.when(F.col("team_id").isNull(), "no_id")
              .when(F.col("built_names").isNull(), "unknown")
              .when(~F.array_contains("urls", F.col("url")), "url_differs")
              .otherwise("same"))
    return joined.select("line_no", "team_id", status.alias("status"),
                         F.coalesce("built_names", F.array().cast("array<string>"))
                         .alias("built_names"))


# --- manifest and injury log -------------------------------------------------------------------------

def slugify_query(spark: SparkSession, d: str) -> DataFrame:
    """Each manifest name's URL slug (spaces to hyphens, nothing else)."""
    return _manifest(spark, d).select("line_no", "team_name",
                                      slugify(F.col("team_name")).alias("slug"))


def build_urls(spark: SparkSession, d: str) -> DataFrame:
    """Each manifest team's club page URL built from its id and name, checked."""
    m = _manifest(spark, d).where(F.col("team_id").isNotNull())
    built = club_url(BASE_URL, F.col("team_id"), SEASON, F.col("team_name"))
    return m.select("line_no", built.alias("built_url"),
                    (built == F.col("url")).alias("same_as_manifest"))


def manifest_problems(manifest: DataFrame) -> DataFrame:
    """Each manifest line with its first problem (no_id, bad_id, url_mismatch, repeat).

    The first line of each (name, id, url) comes from a partially aggregated
    group-by joined back null-safely, so a line repeated many times never
    gathers in a single window partition.
    """
    triple = ("team_name", "team_id", "url")
    lines = manifest.alias("m")
    firsts = manifest.groupBy(*triple).agg(F.min("line_no").alias("first_line")).alias("f")
    cond = [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in triple]
    joined = lines.join(firsts, cond, "left").select(
        "m.line_no", *[f"m.{c}" for c in triple], "f.first_line")
    problem = (F.when(F.col("team_id").isNull(), "no_id")
               .when(~F.col("team_id").rlike("^[0-9a-f]{8}$"), "bad_id")
               .when(~F.contains(F.col("url"), F.concat(F.lit("/en/squads/"), F.col("team_id"),
                                                        F.lit("/"))), "url_mismatch")
               .when(F.col("line_no") > F.col("first_line"), "repeat"))
    return joined.select("line_no", "team_name", "team_id", "url", problem.alias("problem")) \
        .withColumn("valid", F.col("problem").isNull())


def manifest_load(spark: SparkSession, d: str) -> DataFrame:
    """The manifest lines flagged with their first problem."""
    return manifest_problems(_manifest(spark, d))


def csv_sink(spark: SparkSession, d: str) -> DataFrame:
    """The manifest written as a CSV folder and read back as text (line_no as bigint)."""
    path = _scratch(spark, "manifest-csv")
    csvio.write_csv(_manifest(spark, d), path)
    back = csvio.read_csv_text(spark, path, ["line_no", "team_name", "team_id", "url"])
    return back.select(F.col("line_no").cast("bigint"), "team_name", "team_id", "url")


def injury_log_load(spark: SparkSession, d: str) -> DataFrame:
    """Typed injury rows: trimmed text, ids, dates, counts and a validity flag."""
    return inj.typed_injuries(_injuries(spark, d))


def injury_log_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Distinct injury records with their first line and number of copies."""
    return inj.dedup_injuries(_injuries(spark, d)).withColumn(
        "n_copies", F.col("n_copies").cast("long"))


def injury_records_per_league(spark: SparkSession, d: str) -> DataFrame:
    """Injury records, players and days per normalised league and season."""
    return inj.records_per_league(_injuries(spark, d))


def injuries_with_team_ids(spark: SparkSession, d: str) -> DataFrame:
    """Each injury line with its club's manifest id, ambiguous names flagged."""
    return inj.with_team_ids(_injuries(spark, d), _manifest(spark, d))


def injury_burden_per_club(spark: SparkSession, d: str) -> DataFrame:
    """Per manifest club id and season: injury records, injured players and days missed.

    Records are de-duplicated and typed first; a line's club id comes from
    its club name matched against the manifest (unmatched or ambiguous names
    are left out).  Each line joins on its own line number, so a club with a
    large share of the log never concentrates a join key; the final group-by
    is partially aggregated.
    """
    log = _injuries(spark, d)
    typed = inj.typed_injuries(inj.dedup_injuries(log))
    ids = inj.with_team_ids(log, _manifest(spark, d)).where(F.col("team_id").isNotNull())
    return (typed.join(ids.select("line_no", "team_id"), "line_no")
            .groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).cast("long").alias("n_records"),
                 F.count_distinct("player_name").cast("long").alias("n_players"),
                 F.sum("days_missed").cast("long").alias("total_days")))


def distinct_values(spark: SparkSession, d: str) -> DataFrame:
    """Distinct league values of the injury log in first-seen order."""
    return inj.first_seen_values(_injuries(spark, d), "league")


def limit_rows(spark: SparkSession, d: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` injury lines in file order (None or 0: every line)."""
    log = _injuries(spark, d)
    if n is None or n == 0:
        return log.orderBy("line_no")
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return log.orderBy("line_no").limit(n)


def trim_text(spark: SparkSession, d: str) -> DataFrame:
    """The injury log with every text field trimmed of Unicode white space."""
    return inj.trim_text_columns(_injuries(spark, d))


def players_with_injuries(spark: SparkSession, d: str) -> DataFrame:
    """Players of stored club pages joined with their de-duplicated injury records."""
    links = player_links_query(spark, d).where(F.col("table_id") == "stats_standard")
    players = (links.select("player_id", url_team_id(F.col("url")).alias("team_id"), "player_name")
               .where(F.col("team_id").isNotNull())
               .groupBy("player_id", "team_id").agg(F.min("player_name").alias("player_name")))
    log = _injuries(spark, d)
    typed = inj.typed_injuries(inj.dedup_injuries(log)).where(
        F.col("player_id").isNotNull())
    per_player = typed.groupBy("player_id").agg(F.count(F.lit(1)).alias("n_injuries"),
                                                F.sum("days_missed").alias("total_days"))
    return players.join(per_player, "player_id", "left").select(
        "player_id", "team_id", "player_name",
        F.coalesce("n_injuries", F.lit(0)).cast("long").alias("n_injuries"),
        F.col("total_days").cast("long"))


# --- incremental and streaming jobs ------------------------------------------------------------------

def merge_all_matches(spark: SparkSession, d: str, table_root: str) -> DataFrame:
    """Merge the current all_matches result into the stored table at ``table_root``.

    Keyed by (line_no, row_pos): new keys are inserted, changed rows updated
    and rows of failed, shrunk or removed lines deleted; only hash buckets
    whose contents changed are rewritten.
    """
    run = _team_run(spark, d)
    table = KeyedTable(spark, table_root, run.rows.schema, ["line_no", "row_pos"])
    done = table.replace_all(run.rows)
    # the lines that failed in this run, listed beside the table's version
    run.failures.write.mode("overwrite").parquet(
        os.path.join(table_root, "failures", f"v={done['version']}"))
    return table.read()


def all_matches_merge(spark: SparkSession, d: str) -> DataFrame:
    """all_matches kept up to date in a stored table by merging each run into it."""
    return merge_all_matches(spark, d, _scratch(spark, "all-matches-table"))


def _stream_run(spark: SparkSession, name: str) -> streams.StreamRun:
    root = _scratch(spark, name)
    return streams.StreamRun(table_root=os.path.join(root, "table"),
                             checkpoint=os.path.join(root, "checkpoint"))


def page_stream_latest(spark: SparkSession, d: str) -> DataFrame:
    """The latest fetch of each URL, upserted from the fetch log read as a stream."""
    return streams.page_stream_latest(spark, os.path.join(d, "web_pages.parquet"),
                                      _stream_run(spark, "page-latest"))


def match_logs_stream_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Per URL, the cleaned match log of its newest fetch, from a stream of pages."""
    return streams.match_logs_stream_upsert(spark, os.path.join(d, "web_pages.parquet"),
                                            _stream_run(spark, "match-logs"))


def fetches_per_day_stream(spark: SparkSession, d: str) -> DataFrame:
    """Running fetch counts per UTC day and HTTP status from the fetch log stream."""
    return streams.fetches_per_day_stream(spark, os.path.join(d, "web_pages.parquet"),
                                          _stream_run(spark, "fetches-per-day"))


def injury_log_stream_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Each injury record once (lowest line kept) from the injury log read as a stream."""
    return streams.injury_log_stream_dedup(spark, os.path.join(d, "injury_log.parquet"),
                                           _stream_run(spark, "injury-dedup"))


# --- injury analysis --------------------------------------------------------------------------

def injury_duration_model(spark: SparkSession, d: str) -> DataFrame:
    """Days missed predicted from injury type, league and player minutes (held-out scored).

    Every de-duplicated, valid record with known days is scored; ``split``
    marks the held-out fifth the model never saw.
    """
    from pitchtables.plans.injury_model import dealt, fit_duration_model, player_minutes, training_table

    table = stored(training_table(_injuries(spark, d), player_minutes(_pages(spark, d))), "injury-training")
    return fit_duration_model(_checkpointed(dealt(table))).scored
