"""Injury analysis: minutes, matches and absences side by side.

Each query takes ``(spark, data_dir)``, where the folder holds ``web_pages``, ``competitions``,
``team_manifest`` and ``injury_log`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.operators import absences, players, recovery
from pitchtables.operators.injuries import dedup_injuries, typed_injuries, with_team_ids
from pitchtables.plans import dataset as ds
from pitchtables.session import stored
from pitchtables.sources import store


def _tables(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fetch log, the team manifest and the injury log."""
    return (store.web_pages(spark, os.path.join(d, "web_pages.parquet")),
            store.team_manifest(spark, os.path.join(d, "team_manifest.parquet")),
            store.injury_log(spark, os.path.join(d, "injury_log.parquet")))


def player_season_profile(spark: SparkSession, d: str) -> DataFrame:
    """Every player's statistics from all tables of a stored club page, in one row."""
    return players.season_profiles(store.stored_pages(_tables(spark, d)[0]))


def injury_player_ids(spark: SparkSession, d: str) -> DataFrame:
    """Each injury line's player id, from its own link or by the player's name at the club."""
    _, manifest, log = _tables(spark, d)
    links = ds.player_links_query(spark, d)
    return absences.with_player_ids(log, log, links, manifest).select("line_no", "player_id", "source")


def _players_records(spark: SparkSession, d: str) -> DataFrame:
    """De-duplicated, typed injury records with a known player id, stored: finding the ids takes a read of all stored pages."""
    _, manifest, log = _tables(spark, d)
    records = dedup_injuries(log)
    named = absences.with_player_ids(records, log, ds.player_links_query(spark, d), manifest)
    typed = typed_injuries(records).drop("player_id")
    known = named.where(F.col("player_id").isNotNull()).select("line_no", "player_id")
    return stored(typed.join(known, "line_no"), "player-records")


def _clubs_records(spark: SparkSession, d: str) -> DataFrame:
    """De-duplicated, valid injury records with the manifest id of their club."""
    _, manifest, log = _tables(spark, d)
    records = dedup_injuries(log)
    ids = with_team_ids(records, manifest).where(F.col("team_id").isNotNull()).select("line_no", "team_id")
    return typed_injuries(records).where("valid").join(ids, "line_no")


def player_minutes_vs_injuries(spark: SparkSession, d: str) -> DataFrame:
    """Per player: minutes played next to injuries and days missed."""
    played = (players.player_minutes(store.stored_pages(_tables(spark, d)[0]))
              .groupBy("player_id").agg(F.sum("minutes").alias("minutes")))
    injured = _players_records(spark, d).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_injuries"), F.sum("days_missed").alias("days_missed"))
    return played.join(injured, "player_id", "full").select(
        "player_id", "minutes", F.coalesce("n_injuries", F.lit(0)).cast("long").alias("n_injuries"), "days_missed")


def absence_spells(spark: SparkSession, d: str) -> DataFrame:
    """Each player's overlapping injury records as one spell."""
    out = absences.spells(_players_records(spark, d).where("valid"), "player_id")
    return out.select("*", F.date_diff("spell_end", "spell_start").alias("days_out"))


def _played(spark: SparkSession, d: str) -> DataFrame:
    """Rows of all match logs with a result and a real date, as ``match_date``."""
    day = F.when(F.col("Date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("Date", "yyyy-MM-dd"))
    return ds.all_matches(spark, d).withColumn("match_date", day).where(
        F.col("match_date").isNotNull() & F.col("Result").isNotNull())


def match_day_absences(spark: SparkSession, d: str) -> DataFrame:
    """Every played match with the number of the club's players who were out injured."""
    matches = _played(spark, d).select("line_no", "row_pos", "team_id", "match_date", F.col("Result").alias("result"))
    days = matches.where(F.col("team_id").isNotNull()).select("team_id", F.col("match_date").alias("day")).distinct()
    out = absences.out_on_days(_clubs_records(spark, d), days).withColumnRenamed("day", "match_date")
    return matches.join(out, ["team_id", "match_date"], "left").select(
        "line_no", "row_pos", "team_id", "match_date", "result", F.col("n_absent").cast("long").alias("n_absent"))


def fixture_load_before_injury(spark: SparkSession, d: str) -> DataFrame:
    """For each injury, how many matches the club had just played."""
    records = _clubs_records(spark, d).select("line_no", "team_id", "date_from")
    matches = (_played(spark, d).where(F.col("team_id").isNotNull())
               .select("team_id", F.col("match_date").alias("day"), "Time").distinct())
    load = absences.match_load(matches, records.select("team_id", F.col("date_from").alias("day")), length=28)
    return records.join(load.withColumnRenamed("day", "date_from"), ["team_id", "date_from"]).select(
        "line_no", "team_id", "date_from", F.col("n_matches").alias("matches_28d"),
        F.date_diff("date_from", "last_match").alias("days_since_match"))


def injury_rate_per_competition(spark: SparkSession, d: str) -> DataFrame:
    """Injuries per 1,000 hours played in each competition."""
    pages, _, _ = _tables(spark, d)
    comps = store.competitions(spark, os.path.join(d, "competitions.parquet"))
    minutes = (players.player_minutes(store.stored_pages(pages), "url", "fetched_at").groupBy("url", "fetched_at")
               .agg(F.sum("minutes").alias("minutes")).where("minutes > 0"))
    clubs = (ds.team_manifest_build(spark, d).select("comp_id", "team_id", "url").distinct().join(minutes, "url")
             .join(comps.select("comp_id", "season"), "comp_id"))
    hours = clubs.select("comp_id", "url", "minutes").distinct().groupBy("comp_id").agg((F.sum("minutes") / 60).alias("hours"))
    members = clubs.groupBy("comp_id", "season", "team_id").agg(F.max(F.to_date("fetched_at")).alias("until"))
    starts = _clubs_records(spark, d).groupBy("team_id", "season", "date_from").agg(F.count(F.lit(1)).alias("n"))
    counts = members.join(starts, ["team_id", "season"], "left").groupBy("comp_id").agg(
        F.count_distinct("team_id").alias("n_clubs"),
        F.sum(F.when(F.col("date_from") <= F.col("until"), F.col("n")).otherwise(0)).alias("n_injuries"))
    none = F.lit(0).cast("long")
    return (comps.select("comp_id").join(hours, "comp_id", "left").join(counts, "comp_id", "left")
            .select("comp_id", F.coalesce("n_clubs", none).alias("n_clubs"), F.coalesce("hours", F.lit(0.0)).alias("hours"),
                    F.coalesce("n_injuries", none).alias("n_injuries"),
                    (1000 * F.col("n_injuries") / F.col("hours")).alias("per_1000_hours")))


def _distinct_records(spark: SparkSession, d: str) -> DataFrame:
    """De-duplicated, valid injury records, whether or not the player or club is known."""
    return typed_injuries(dedup_injuries(_tables(spark, d)[2])).where("valid")


def injured_players_curve(spark: SparkSession, d: str) -> DataFrame:
    """How many players of each league are out injured, for every day on which that changes."""
    records = _distinct_records(spark, d).withColumn("league_key", F.lower("league"))
    return absences.out_by_day(records, "league_key", "player_name", "team_name")


def return_to_play_curve(spark: SparkSession, d: str) -> DataFrame:
    """The share of players still out after so many days, for each type of injury."""
    return recovery.share_out(_distinct_records(spark, d).withColumn("injury_key", F.lower("injury")), "injury_key")


def recurrent_injuries(spark: SparkSession, d: str) -> DataFrame:
    """How often a player had the same injury before, and how soon after recovery it came back."""
    records = _players_records(spark, d).where("valid").withColumn("injury", F.lower("injury"))
    return recovery.recurrences(records)


def player_exposure_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Minutes played between two fetches of a club page, next to the injuries that began meanwhile."""
    minutes = stored(players.player_minutes(_tables(spark, d)[0], "url", "fetched_at"), "player-minutes")
    return recovery.exposure(minutes, _players_records(spark, d).where("valid"))
