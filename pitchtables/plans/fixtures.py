"""The season's matches, each once, from the match logs of both clubs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.functions.text import clean_cell, first_id, url_team_id
from pitchtables.operators.players import cell_under
from pitchtables.operators.tables import flat_labels
from pitchtables.plans.presets import MATCH
from pitchtables.plans.teams import read_and_locate
from pitchtables.sources import store


def _goals(label: str) -> Column:
    """The leading whole number of a score; what follows it is the shoot-out."""
    return F.regexp_extract(cell_under(label), "^[0-9]+", 0).try_cast("bigint")


def listings(pages: DataFrame) -> DataFrame:
    """Dated rows of match logs with a link to the opponent: ``page_id, row_pos, team_id,
    opponent_id, match_date, comp, scored, conceded``.

    The opponent is the club that the row's own cell links to; names alone are not unique.
    """
    clubs = pages.withColumn("team_id", url_team_id(F.col("url"))).where(F.col("team_id").isNotNull())
    found = read_and_locate(clubs, MATCH, "team_id", cell_stats=("opponent",))
    table = F.col("located")
    cells = F.filter("page.cells", lambda c: (c.tag == "td") & c.comment_pos.eqNullSafe(table.comment_pos)
                     & (c.table_pos == table.table_pos) & c.row_pos.isNotNull())
    rows = (found.select("page_id", "team_id", "located", flat_labels(table.header).alias("labels"), F.explode(cells).alias("c"))
            .select("page_id", "team_id", "labels", F.col("c.row_pos").alias("row_pos"),
                    first_id(F.get("c.anchors", F.lit(0)).href).alias("opponent_id"),
                    F.transform(F.get("located.rows", F.col("c.row_pos")), clean_cell).alias("cells")))
    date = cell_under("Date")
    return rows.select(
        "page_id", "row_pos", "team_id", "opponent_id",
        F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd")).alias("match_date"),
        cell_under("Comp").alias("comp"), _goals("GF").alias("scored"), _goals("GA").alias("conceded")
    ).where("match_date is not null and opponent_id != team_id")


def fixtures(listed: DataFrame) -> DataFrame:
    """One row for each match: two clubs on one date, whichever of them lists it.

    Of a club's repeated listings, that on the latest page counts, then the first row. ``agree``
    tells whether both clubs give the same goals, and is NULL where only one lists the match.
    """
    first = F.col("team_id") < F.col("opponent_id")

    def listing(own: Column, goals_a: str, goals_b: str) -> Column:
        return F.max(F.when(own, F.struct("page_id", (-F.col("row_pos")).alias("order"), "comp",
                                          F.col(goals_a).alias("goals_a"), F.col(goals_b).alias("goals_b"))))

    both = listed.groupBy("match_date", F.least("team_id", "opponent_id").alias("team_a"),
                          F.greatest("team_id", "opponent_id").alias("team_b")).agg(
        listing(first, "scored", "conceded").alias("a"), listing(~first, "conceded", "scored").alias("b"))
    two = F.col("a").isNotNull() & F.col("b").isNotNull()
    same = F.col("a.goals_a").eqNullSafe(F.col("b.goals_a")) & F.col("a.goals_b").eqNullSafe(F.col("b.goals_b"))
    return both.withColumn("m", F.coalesce("a", "b")).select(
        "match_date", "team_a", "team_b", "m.comp", "m.goals_a", "m.goals_b",
        F.when(two, 2).otherwise(1).alias("n_logs"), F.when(two, same).alias("agree"))


def season_fixtures(spark: SparkSession, d: str) -> DataFrame:
    """One row for each match in the stored match logs under the folder ``d``."""
    return fixtures(listings(store.stored_pages(store.web_pages(spark, os.path.join(d, "web_pages.parquet")))))
