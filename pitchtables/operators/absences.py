"""Injury records over time: whose they are, spells of absence, and players out on a day.

Everything that needs an order of days first sums up each day, so that one window holds at most
as many rows as there are days, however many records a club or player has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtables.functions.text import PLAYER_ID_PATTERN, first_id, trim_unicode, url_team_id

#: Stands for the end of an absence that has none yet.
NO_END = "9999-12-31"


def _one_or_several(rows: DataFrame, *keys: str) -> DataFrame:
    """The least and greatest ``player_id`` per key; they are equal if there is one candidate only."""
    return rows.where(F.col("player_id").isNotNull()).groupBy(*keys).agg(
        F.min("player_id").alias("low"), F.max("player_id").alias("high"))


def with_player_ids(records: DataFrame, log: DataFrame, links: DataFrame, manifest: DataFrame) -> DataFrame:
    """``records`` (rows of the injury log) with ``player_id`` and ``source``.

    The id in the record's own ``player_url`` comes first (source ``url``). Otherwise the ids known
    for the player's name at the club are looked up: those in other lines of ``log``, and those in
    ``links`` (``url, player_id, player_name``) on the pages of the club's manifest id. One id is
    taken (``name``), several are ``ambiguous``, and none is ``unknown``. Names are trimmed and then
    compared exactly.
    """
    player, club = trim_unicode(F.col("player_name")).alias("player"), trim_unicode(F.col("team_name")).alias("club")
    own_id = first_id(trim_unicode(F.col("player_url")), PLAYER_ID_PATTERN)
    by_log = _one_or_several(log.select(player, club, own_id.alias("player_id")), "player", "club")
    by_page = _one_or_several(links.select(player, url_team_id(F.col("url")).alias("team_id"), "player_id")
                              .where(F.col("team_id").isNotNull()), "player", "team_id")
    teams = (manifest.groupBy(club).agg(F.min("team_id").alias("team_id"), F.max("team_id").alias("other"))
             .where("team_id = other").drop("other"))

    # Each name at a club is settled once, then handed to its records.
    rows = records.select("*", own_id.alias("own_id"), player, club)
    names = rows.where(F.col("own_id").isNull()).select("player", "club").distinct()
    settled = (names.join(teams, "club", "left").join(by_log, ["player", "club"], "left")
               .join(by_page.select("player", "team_id", F.col("low").alias("page_low"), F.col("high").alias("page_high")),
                     ["player", "team_id"], "left")
               .select("player", "club", F.least("low", "page_low").alias("low"), F.greatest("high", "page_high").alias("high"))
               .where(F.col("low").isNotNull()))
    found = rows.join(settled, ["player", "club"], "left")
    return found.select(
        *records.columns,
        F.coalesce("own_id", F.when(F.col("low") == F.col("high"), F.col("low"))).alias("player_id"),
        F.when(F.col("own_id").isNotNull(), "url").when(F.col("low").isNull(), "unknown")
        .when(F.col("low") == F.col("high"), "name").otherwise("ambiguous").alias("source"))


def spells(records: DataFrame, *keys: str) -> DataFrame:
    """Overlapping records merged: the ``keys``, ``spell_start``, ``spell_end`` and ``n_records``.

    Takes ``date_from`` and ``date_until`` (NULL: no end yet, and so is the spell's end). A record
    that starts on or before the day an earlier one ends belongs to the same spell.
    """
    days = records.groupBy(*keys, "date_from").agg(
        F.max(F.coalesce("date_until", F.lit(NO_END).cast("date"))).alias("until"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*keys).orderBy("date_from")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = days.withColumn("new", F.when(before >= F.col("date_from"), 0).otherwise(1))
    return (new.withColumn("spell", F.sum("new").over(order)).groupBy(*keys, "spell")
            .agg(F.min("date_from").alias("spell_start"), F.max("until").alias("until"), F.sum("n").alias("n_records"))
            .select(*keys, "spell_start", F.nullif("until", F.lit(NO_END).cast("date")).alias("spell_end"), "n_records"))


def _steps(records: DataFrame, group: str, *player: str) -> DataFrame:
    """``group, day, step``: 1 for each player who is out from that day on, -1 for each who is back."""
    out = spells(records.where(F.col("date_until").isNull() | (F.col("date_until") > F.col("date_from"))), group, *player)
    return out.select(group, F.explode(F.array(
        F.struct(F.col("spell_start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("spell_end").alias("day"), F.lit(-1).alias("step")))).alias("s")).select(
        group, "s.*").where(F.col("day").isNotNull())


def out_by_day(records: DataFrame, group: str, *player: str) -> DataFrame:
    """``group, day, n_out``: players out from that day until the group's next row.

    Takes ``date_from`` and ``date_until`` (NULL: no end yet) of every record, and the columns that
    tell the players of a ``group`` apart. Days on which the number stays the same have no row.
    """
    changes = _steps(records, group, *player).groupBy(group, "day").agg(F.sum("step").alias("step")).where("step != 0")
    return changes.select(group, "day", F.sum("step").over(Window.partitionBy(group).orderBy("day")).alias("n_out"))


def out_on_days(records: DataFrame, days: DataFrame) -> DataFrame:
    """``team_id, day, n_absent`` for each of the given ``team_id, day``: players out on that day.

    Takes records with ``team_id, player_name, date_from, date_until``. A player is out from
    ``date_from`` up to, but not including, ``date_until``, and counts once per club and day.
    """
    both = (_steps(records, "team_id", "player_name").withColumn("asked", F.lit(0))
            .union(days.select("team_id", "day", F.lit(0), F.lit(1)))
            .groupBy("team_id", "day").agg(F.sum("step").alias("step"), F.max("asked").alias("asked")))
    running = F.sum("step").over(Window.partitionBy("team_id").orderBy("day"))
    return both.withColumn("n_absent", running).where("asked = 1").select("team_id", "day", "n_absent")


def match_load(matches: DataFrame, days: DataFrame, length: int = 28) -> DataFrame:
    """How busy a club was up to each of the given ``team_id, day``.

    Takes one row for each match, ``team_id, day``. Returns ``team_id, day, n_matches`` (those on
    the day and the ``length`` - 1 days before) and ``last_match``, for days from the club's first
    to its last match.
    """
    both = (matches.select("team_id", "day", F.lit(1).alias("n"), F.lit(0).alias("asked"))
            .union(days.select("team_id", "day", F.lit(0), F.lit(1)))
            .groupBy("team_id", "day").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
            .withColumn("number", F.unix_date("day")))
    played = F.when(F.col("n") > 0, F.col("day"))
    order = Window.partitionBy("team_id").orderBy("number")
    return (both.select("team_id", "day", "asked", F.sum("n").over(order.rangeBetween(1 - length, 0)).alias("n_matches"),
                        F.max(played).over(order).alias("last_match"), F.max(played).over(Window.partitionBy("team_id")).alias("end"))
            .where((F.col("asked") == 1) & F.col("last_match").isNotNull() & (F.col("day") <= F.col("end")))
            .select("team_id", "day", "n_matches", "last_match"))
