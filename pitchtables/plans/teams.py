"""Team jobs: every manifest line's table from its stored club page, tagged and stacked.

Plan shape (one Python stage; HTML never passes through an aggregate)::

    manifest -- cap --+
                      +-- join url -- stored page ids -- semi-join pages -- read -- locate
    web_pages ids ----+                                                        |
                       lines --------------- join stored page id --------------+-- explode -- widen
                                                                                \\-- status / failures

Pages are read once per stored page, however many manifest lines point at it;
repeated lines then pick up the page's rows through the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtables.functions.pages import page_reader
from pitchtables.operators.tables import flat_labels, kept_row_count, locate, located_rows, widen
from pitchtables.plans.presets import MATCH, Preset
from pitchtables.session import stored
from pitchtables.sources.store import broadcast_if_small, spread, stored_ids

TAGS = ("team", "team_id")


@dataclass
class TeamRun:
    """A team job's outputs, all lazy.

    ``rows``     the stacked, tagged rows with one column per shown label and ``extra``;
    ``cells``    the same rows before widening (``labels``/``cells`` arrays);
    ``tables``   one row per line with a located table (``located`` struct);
    ``status``   one row per line: stored page, how its table was found, kept
                 row count and failure ``reason``;
    ``failures`` the lines without a located table, with ``reason``;
    ``found``    one row per stored page read.
    """

    rows: DataFrame
    cells: DataFrame
    tables: DataFrame
    status: DataFrame
    failures: DataFrame
    keys: tuple[str, ...]
    found: DataFrame | None = None


def cap_lines(manifest: DataFrame, max_teams: int | None, order: Sequence[str] = ("line_no",)
              ) -> DataFrame:
    """The first ``max_teams`` lines in ``order``; None or 0 means every line."""
    if max_teams is None or max_teams == 0:
        return manifest
    if max_teams < 0:
        raise ValueError(f"max_teams must not be negative, got {max_teams}")
    return manifest.orderBy(*order).limit(max_teams)


def read_and_locate(pages: DataFrame, preset: Preset, *keep: str,
                    table_id: Column | None = None, cell_stats: Sequence[str] = ()) -> DataFrame:
    """Read each page once and locate the preset's table.

    Returns ``page_id``, the ``keep`` columns, ``has_html``, ``page`` (when
    ``cell_stats`` asks for link cells), ``located``, ``located_by``,
    ``n_kept`` (rows left after cleaning) and the reader's ``error``.
    """
    # an exact comment id (not a per-row one) lets the reader stop at the
    # marked comment, since a commented table wins over visible ones
    reader = page_reader(stats=tuple(cell_stats), comment_markers=(preset.comment_marker,),
                         want_cells=bool(cell_stats),
                         comment_first=table_id is None and not cell_stats)
    src = spread(pages.select("page_id", *keep, "html"))
    read = src.select("page_id", *keep, F.col("html").isNotNull().alias("has_html"),
                      reader(F.col("html")).alias("page"))
    tid = table_id if table_id is not None else preset.marker_id()
    extra = ["page"] if cell_stats else []
    return locate(read, tid, preset.keywords).select(
        "page_id", *keep, "has_html", *extra, "located", "located_by",
        kept_row_count(F.col("located.rows")).alias("n_kept"), F.col("page.error").alias("error"))


def line_pages(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Each line with its URL's stored page as ``club_page`` (NULL when never fetched)."""
    ids = stored_ids(pages.select("url", "page_id")).select(
        "url", F.col("page_id").alias("club_page"))
    return lines.join(ids, "url", "left")


def team_tables(manifest: DataFrame, pages: DataFrame, preset: Preset = MATCH,
                max_teams: int | None = None, keys: Sequence[str] = ("line_no",),
                store_found: bool = False) -> TeamRun:
    """Locate, clean, tag and stack the preset's table for every manifest line.

    ``manifest`` needs ``keys`` plus ``team_name``, ``team_id`` and ``url``. A preset without
    labels gives rows with the line's ``url`` and the map ``cells`` from each label to its cell.
    ``store_found`` writes the located tables first, for runs with several outputs.
    """
    keys = tuple(keys)
    lines = cap_lines(manifest.select(*keys, "team_name", "team_id", "url"), max_teams, keys)
    # one row per manifest line: broadcast it (after a row count) so the page
    # side - the heavy one - is never shuffled or broadcast for these joins
    with_page = broadcast_if_small(line_pages(lines, pages), rows_bound_of=lines)
    # the same broadcast lines table serves the semi-join and the tagging join,
    # so its exchange (and the stored-id aggregate behind it) is built once
    club_pages = pages.alias("p").join(with_page.alias("w"),
                                       F.col("p.page_id") == F.col("w.club_page"), "left_semi")
    found = read_and_locate(club_pages, preset).withColumnRenamed("page_id", "club_page")
    if store_found:
        found = stored(found, "located-tables")

    status = (with_page.join(found.select("club_page", "has_html", "located_by", "n_kept"),
                             "club_page", "left")
              .select(*keys, "team_name", "team_id", "url", "club_page", "located_by", "n_kept",
                      F.when(F.col("club_page").isNull() | ~F.coalesce("has_html", F.lit(False)),
                             "no_page")
                      .when(F.col("located_by").isNull(), "no_table").alias("reason")))

    tags = TAGS if preset.labels else (*TAGS, "url")
    tables = found.select("club_page", "located").join(with_page, "club_page").select(
        "club_page", "located", *keys, F.col("team_name").alias("team"), *tags[1:])
    cells = located_rows(tables, *keys, *tags)
    if preset.labels:
        rows = widen(cells, preset.labels, *keys, "row_pos", *TAGS, hide=TAGS)
    else:
        rows = widen(cells, (), *keys, "row_pos", *tags).withColumnRenamed("extra", "cells")
    failures = status.where(F.col("reason").isNotNull()).select(
        *keys, "team_name", "team_id", "url", "reason")
    return TeamRun(rows=rows, cells=cells, tables=tables, status=status, failures=failures,
                   keys=keys, found=found)


def row_counts(run: TeamRun) -> DataFrame:
    """Rows per successful line, zero for located tables whose rows all dropped.

    The count is taken per page from the located table itself, so this needs
    no second pass over the stacked rows.
    """
    return run.status.where(F.col("reason").isNull()).select(
        *run.keys, F.col("team_name").alias("team"), "team_id",
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_rows"))


def run_summary(run: TeamRun) -> DataFrame:
    """One row: total stacked rows, successful lines and failed lines."""
    ok = F.col("reason").isNull()
    return run.status.agg(
        F.coalesce(F.sum(F.when(ok, F.coalesce("n_kept", F.lit(0)))), F.lit(0))
        .cast("long").alias("n_rows"),
        F.count(F.when(ok, F.lit(1))).cast("long").alias("n_ok"),
        F.count(F.when(~ok, F.lit(1))).cast("long").alias("n_failed"))


def label_discovery(run: TeamRun) -> DataFrame:
    """Labels of the located tables in first-seen order, with the tables carrying each.

    ``first_line_no``/``first_col`` give the first manifest line whose table
    has the label and its column there; ``n_tables`` counts lines, once each where
    several columns of a table have the same label.
    """
    key = run.keys[0]
    labels = flat_labels(F.col("located.header"))
    per_table = run.tables.select(key, labels.alias("labels")).select(
        key, "labels", F.explode(F.array_distinct("labels")).alias("label")).select(
        key, "label", (F.array_position("labels", F.col("label")) - 1).alias("col"))
    return (per_table.groupBy("label")
            .agg(F.min(F.struct(key, "col")).alias("first"), F.count(F.lit(1)).alias("n_tables"))
            .select("label", F.col("first")[key].alias("first_" + key),
                    F.col("first.col").cast("int").alias("first_col"),
                    F.col("n_tables").cast("long")))
