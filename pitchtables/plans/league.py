"""League jobs: standings from league pages, team ids from their squad links, the manifest.

A league page is read once; its standings table and its squad links come out
of the same read, and each standings row's team id is looked up in the
page's own name -> id map inside the row (no join).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.functions.pages import page_reader
from pitchtables.functions.text import club_url
from pitchtables.operators.links import lookup_id, name_to_id
from pitchtables.operators.tables import located_rows, widen
from pitchtables.plans.presets import LEAGUE, league_table_id
from pitchtables.plans.teams import read_and_locate
from pitchtables.session import stored
from pitchtables.sources.store import broadcast_if_small, spread, stored_ids

BASE_URL = "https://stats.example"
SEASON = "2025-2026"


@dataclass
class LeagueRun:
    """``rows`` (widened standings), ``cells`` (before widening), ``located``
    (one row per competition with a stored page) and ``failures``."""

    rows: DataFrame
    cells: DataFrame
    located: DataFrame
    failures: DataFrame


def competition_pages(comps: DataFrame, pages: DataFrame) -> DataFrame:
    """Each competition with its league page's stored page_id (NULL when never fetched)."""
    ids = stored_ids(pages.select("url", "page_id")).select("url", "page_id")
    return comps.select("comp_id", "season", "url").join(ids, "url", "left")


def read_league_pages(comps: DataFrame, pages: DataFrame) -> DataFrame:
    """Read every competition's stored league page once: standings located, links kept.

    The competition side is small (one row per league) and is joined to the
    fetch log on ``page_id``, so only league pages reach the reader.
    """
    cp = competition_pages(comps, pages).where(F.col("page_id").isNotNull())
    small = broadcast_if_small(cp.select("page_id", "comp_id", "season"), rows_bound_of=comps)
    league_html = pages.select("page_id", "html").join(small, "page_id")
    found = read_and_locate(league_html, LEAGUE, "comp_id", "season",
                            table_id=league_table_id(F.col("season"), F.col("comp_id")),
                            cell_stats=("team",))
    return found.withColumn("id_map", name_to_id(F.col("page"))).drop("page")


def standings(comps: DataFrame, pages: DataFrame, store_located: bool = False) -> LeagueRun:
    """Every competition's cleaned standings, with ids from the page's squad links.

    ``store_located`` writes the located tables first, for runs with several outputs.
    """
    located = read_league_pages(comps, pages)
    if store_located:
        located = stored(located, "located-standings")
    cells = located_rows(located, "comp_id", "page_id", "id_map")
    squad = F.get(F.col("cells"), (F.array_position("labels", F.lit("Squad")) - 1).cast("int"))
    cells = cells.withColumn("team_id", lookup_id(F.col("id_map"), squad)).drop("id_map")
    rows = widen(cells, LEAGUE.labels, "comp_id", "row_pos", "team_id")
    status = competition_pages(comps, pages).join(
        located.select("page_id", "comp_id", "has_html", "located_by"), ["page_id", "comp_id"],
        "left")
    failures = status.select(
        "comp_id", "url", "page_id",
        F.when(F.col("page_id").isNull() | ~F.coalesce("has_html", F.lit(False)), "no_page")
        .when(F.col("located_by").isNull(), "no_table").alias("reason")
    ).where(F.col("reason").isNotNull())
    return LeagueRun(rows=rows, cells=cells, located=located, failures=failures)


def lookup_ids(run: LeagueRun) -> DataFrame:
    """Standings rows with a Squad label, their cleaned Squad text and looked-up id."""
    pos = F.array_position("labels", F.lit("Squad"))
    return run.cells.where(pos > 0).select(
        "comp_id", "row_pos",
        F.get(F.col("cells"), (pos - 1).cast("int")).alias("squad"), "team_id")


def build_manifest(comps: DataFrame, pages: DataFrame, base: str = BASE_URL,
                   season: str = SEASON) -> DataFrame:
    """The team manifest rebuilt from every competition's league page links.

    One row per (league page, team name): the name's first link position,
    its last valid id and the club page URL built from them.
    """
    cp = competition_pages(comps, pages).where(F.col("page_id").isNotNull())
    small = broadcast_if_small(cp.select("page_id", "comp_id"), rows_bound_of=comps)
    league_html = spread(pages.select("page_id", "html").join(small, "page_id"))
    reader = page_reader(stats=("team",), comment_markers=(), want_tables=False)
    read = league_html.select("comp_id", "page_id", reader(F.col("html")).alias("page"))
    ids = read.select("comp_id", "page_id", F.explode(name_to_id(F.col("page"))).alias("e"))
    return ids.select(
        "comp_id", "page_id", F.col("e.first_pos").alias("first_pos"),
        F.col("e.team_name").alias("team_name"), F.col("e.team_id").alias("team_id"),
        club_url(base, F.col("e.team_id"), season, F.col("e.team_name")).alias("url"))
