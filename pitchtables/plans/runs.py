"""Job runs that write their outputs: the entry points a scheduler calls.

Each run reads its inputs with declared schemas, writes its tables (CSV
folders with a header, Parquet for typed tables), lists what failed, and
raises ``NoSuccessError`` when not a single team or competition succeeded.
The located tables are stored before a run writes several outputs from them,
so each page is read once per run.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtables.operators.injuries import typed_injuries
from pitchtables.operators.tables import with_missing_text
from pitchtables.plans import league as lg
from pitchtables.plans import teams
from pitchtables.plans.dataset import manifest_problems, typed_standings
from pitchtables.plans.presets import MATCH, PLAYER, Preset
from pitchtables.session import checkpoint_root, stored
from pitchtables.sources import csv as csvio
from pitchtables.sources import store


class NoSuccessError(RuntimeError):
    """Raised when a run produced no located table at all."""


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The team manifest from Parquet, or from a CSV whose lines are numbered in file order."""
    if path.endswith(".parquet"):
        return store.team_manifest(spark, path)
    text = csvio.read_csv_text(spark, path, ["team_name", "team_id", "url"])
    # unique and increasing in file order (a single file is split in offset order)
    return text.select(F.monotonically_increasing_id().alias("line_no"), "*")


def unread_pages(found: DataFrame) -> DataFrame:
    """``page_id, error`` of the stored pages that the reader failed on."""
    return found.where(F.col("error").isNotNull()).select("page_id", "error")


def _write_team_run(run: teams.TeamRun, out_dir: str, strict: bool) -> dict:
    summary = teams.run_summary(run).first().asDict()
    if strict and summary["n_ok"] == 0:  # before anything written earlier is replaced
        raise NoSuccessError(f"no manifest line had a locatable table: {summary}")
    csvio.write_csv(run.rows, os.path.join(out_dir, "rows"))
    csvio.write_csv(run.failures, os.path.join(out_dir, "failures"))
    csvio.write_csv(teams.row_counts(run), os.path.join(out_dir, "row_counts"))
    csvio.write_csv(unread_pages(run.found.withColumnRenamed("club_page", "page_id")),
                    os.path.join(out_dir, "unread_pages"))
    return summary


def run_team_tables(spark: SparkSession, pages_path: str, manifest_path: str, out_dir: str,
                    preset: str = "match", max_teams: int | None = None,
                    strict: bool = True) -> dict:
    """Every manifest team's match log (or player table) written as CSV, with failures."""
    chosen = {"match": MATCH, "player": PLAYER}[preset]
    run = teams.team_tables(read_manifest(spark, manifest_path),
                            store.web_pages(spark, pages_path), chosen, max_teams, store_found=True)
    return _write_team_run(run, out_dir, strict)


def run_league_standings(spark: SparkSession, pages_path: str, comps_path: str,
                         out_dir: str) -> dict:
    """Every competition's standings as CSV, with the competitions lacking page or table."""
    run = lg.standings(store.competitions(spark, comps_path), store.web_pages(spark, pages_path), store_located=True)
    csvio.write_csv(run.rows, os.path.join(out_dir, "standings"))
    csvio.write_csv(run.failures, os.path.join(out_dir, "failures"))
    csvio.write_csv(unread_pages(run.located), os.path.join(out_dir, "unread_pages"))
    return {"failed_competitions": run.failures.count()}


# Columns of exported standings that hold text; all others but the team id hold numbers.
STANDINGS_TEXT = ("Squad", "Top_Team_Scorer", "Goalkeeper", "Notes")


def export_standings(comps: DataFrame, pages: DataFrame, out_dir: str, missing_text: str = "nan") -> T.StructType:
    """Typed standings as a CSV folder, missing text written as ``missing_text``; returns the columns' types.

    Missing numbers and team ids are empty fields.
    """
    typed = typed_standings(lg.standings(comps, pages)).drop("extra")
    # A column without any value has been taken for numbers.
    text = typed.withColumns({c: F.col(c).cast("string") for c in STANDINGS_TEXT})
    csvio.write_csv(with_missing_text(text, STANDINGS_TEXT, missing_text), out_dir)
    return text.schema


def run_export_standings(spark: SparkSession, pages_path: str, comps_path: str, out_dir: str,
                         missing_text: str = "nan") -> dict:
    """Every competition's typed standings as one CSV folder."""
    export_standings(store.competitions(spark, comps_path), store.web_pages(spark, pages_path), out_dir, missing_text)
    return {"written": out_dir}


def standings_export(spark: SparkSession, d: str) -> DataFrame:
    """The exported standings of all competitions under the folder ``d``, read back."""
    out = os.path.join(checkpoint_root(spark), f"standings-{uuid.uuid4().hex}")
    schema = export_standings(store.competitions(spark, os.path.join(d, "competitions.parquet")),
                              store.web_pages(spark, os.path.join(d, "web_pages.parquet")), out)
    return spark.read.options(**csvio.READ_OPTIONS).schema(schema).csv(out)


def run_build_manifest(spark: SparkSession, pages_path: str, comps_path: str,
                       out_path: str, base: str = lg.BASE_URL, season: str = lg.SEASON) -> DataFrame:
    """The manifest rebuilt from league pages, written as one ordered CSV file."""
    built = lg.build_manifest(store.competitions(spark, comps_path),
                              store.web_pages(spark, pages_path), base, season)
    csvio.write_csv(built.orderBy("page_id", "first_pos").select("team_name", "team_id", "url"),
                    out_path, single_file=True)
    return built


def run_season(spark: SparkSession, pages_path: str, comps_path: str, out_dir: str,
               strict: bool = True, base: str = lg.BASE_URL, season: str = lg.SEASON, preset: Preset = MATCH) -> dict:
    """League pages -> manifest -> every team's match log (or the preset's table), all written out."""
    return write_season(store.competitions(spark, comps_path), store.web_pages(spark, pages_path), out_dir,
                        strict, base, season, preset)


def write_season(comps: DataFrame, pages: DataFrame, out_dir: str, strict: bool = True, base: str = lg.BASE_URL,
                 season: str = lg.SEASON, preset: Preset = MATCH) -> dict:
    """As ``run_season``, for tables at hand."""
    built = stored(lg.build_manifest(comps, pages, base, season), "built-manifest")
    csvio.write_csv(built.orderBy("page_id", "first_pos").select("team_name", "team_id", "url"),
                    os.path.join(out_dir, "manifest"), single_file=True)
    run = teams.team_tables(built, pages, preset, keys=("page_id", "first_pos"), store_found=True)
    return _write_team_run(run, out_dir, strict)


def run_manifest_load(spark: SparkSession, manifest_path: str, out_dir: str) -> dict:
    """Valid manifest lines as the manifest table; the rest quarantined with the problem."""
    checked = manifest_problems(read_manifest(spark, manifest_path))
    checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("valid").drop("problem", "valid").write.mode("overwrite").parquet(
            os.path.join(out_dir, "manifest"))
        checked.where("NOT valid").write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine"))
        return {r["problem"]: r["count"] for r in
                checked.groupBy("problem").count().collect()}
    finally:
        checked.unpersist()


def run_injury_load(spark: SparkSession, injuries_path: str, out_dir: str) -> dict:
    """The typed injury table, with unusable rows quarantined."""
    typed = typed_injuries(store.injury_log(spark, injuries_path))
    typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed.where("valid").write.mode("overwrite").parquet(os.path.join(out_dir, "injuries"))
        typed.where("NOT valid").write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine"))
        return {"valid": typed.where("valid").count(), "quarantined": typed.where("NOT valid").count()}
    finally:
        typed.unpersist()
