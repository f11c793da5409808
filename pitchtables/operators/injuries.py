"""Injury log operators: typing, de-duplication, per-league counts, club ids.

The injury log is a CSV kept as text.  Typing is a single projection of
built-in expressions; de-duplication and counts are aggregates whose map-side
partial step keeps a club or league holding a third of the rows from landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtables.functions.text import PLAYER_ID_PATTERN, first_id, trim_unicode
from pitchtables.sources.store import INJURY_FIELDS

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_MDY = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"
_COUNT = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)"
_SHORT_SEASON = r"^([0-9]{2})/([0-9]{2})$"


def blank_to_null(c: Column) -> Column:
    t = trim_unicode(c)
    return F.when(t != "", t)


def parse_date(c: Column) -> Column:
    """``YYYY-MM-DD``, ``DD/MM/YYYY`` or ``Mon D, YYYY``; anything else NULL."""
    return (F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(_DMY), F.try_to_date(c, "dd/MM/yyyy"))
            .when(c.rlike(_MDY), F.try_to_date(
                F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2)),
                         F.substring(c, 4, 100)), "MMM d, yyyy")))


def parse_count(c: Column) -> Column:
    """Leading whole number, thousands commas removed; other text NULL."""
    lead = F.regexp_extract(c, _COUNT, 1)
    return F.when(lead != "", (F.regexp_replace(lead, ",", "")).try_cast("bigint"))


def normalise_season(c: Column) -> Column:
    """``YY/YY`` becomes ``20YY-20YY``; other text is kept."""
    return F.when(c.rlike(_SHORT_SEASON),
                  F.regexp_replace(c, _SHORT_SEASON, "20$1-20$2")).otherwise(c)


def typed_injuries(log: DataFrame) -> DataFrame:
    """One typed row per injury line, with ``valid`` for usable rows."""
    t = {f: blank_to_null(F.col(f)) for f in INJURY_FIELDS}
    date_from = parse_date(t["date_from"])
    date_until = parse_date(t["date_until"])
    out = log.select(
        "line_no",
        t["player_name"].alias("player_name"),
        first_id(t["player_url"], PLAYER_ID_PATTERN).alias("player_id"),
        t["team_name"].alias("team_name"),
        t["league"].alias("league"),
        normalise_season(t["season"]).alias("season"),
        t["injury"].alias("injury"),
        date_from.alias("date_from"),
        date_until.alias("date_until"),
        parse_count(t["days_missed"]).alias("days_missed"),
        parse_count(t["games_missed"]).alias("games_missed"))
    valid = F.col("date_from").isNotNull() & ~F.coalesce(
        F.col("date_until") < F.col("date_from"), F.lit(False))
    return out.withColumn("valid", valid)


def dedup_injuries(log: DataFrame) -> DataFrame:
    """One row per distinct record (all fields but line_no, NULL equal to NULL).

    Keeps the lowest line_no and counts the copies.
    """
    return (log.groupBy(*INJURY_FIELDS)
            .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n_copies"))
            .select("line_no", *INJURY_FIELDS, "n_copies"))


def records_per_league(log: DataFrame) -> DataFrame:
    """Counts per normalised league and season over de-duplicated, typed records."""
    typed = typed_injuries(dedup_injuries(log))
    return (typed.groupBy(F.lower(F.col("league")).alias("league_key"), "season")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("player_name").alias("n_players"),
                 F.sum("days_missed").alias("total_days"))
            .select("league_key", "season", F.col("n_records").cast("long"),
                    F.col("n_players").cast("long"), F.col("total_days").cast("long")))


def with_team_ids(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each injury line with the manifest id of its club, matched on trimmed names.

    The manifest side is reduced to one row per trimmed name first, so
    repeated manifest lines never duplicate injury rows; names whose lines
    disagree on the id are flagged ``ambiguous``.
    """
    names = (manifest.groupBy(trim_unicode(F.col("team_name")).alias("key"))
             .agg(F.count_distinct("team_id").alias("n_ids"), F.min("team_id").alias("one_id")))
    joined = log.select("line_no", "team_name", trim_unicode(F.col("team_name")).alias("key")) \
        .join(names, "key", "left")
    return joined.select(
        "line_no", "team_name",
        F.when(F.col("n_ids") == 1, F.col("one_id")).alias("team_id"),
        F.coalesce(F.col("n_ids") > 1, F.lit(False)).alias("ambiguous"))


def first_seen_values(log: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column as written (NULL included) in first-seen order."""
    return (log.groupBy(column)
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_rows"))
            .select(column, "first_line_no", F.col("n_rows").cast("long"))
            .orderBy("first_line_no"))


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Every string column trimmed of Unicode white space; others untouched."""
    return df.select(*[trim_unicode(F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])
