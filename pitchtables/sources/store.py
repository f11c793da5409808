"""The fetch store: reading stored pages and resolving one stored page per URL.

``web_pages`` is a fetch log (``page_id, url, fetched_at, status, html``); a
URL may be fetched many times and the row with the highest ``page_id`` is its
stored page, whatever its status or fetch time.

Scale notes: the resolution aggregates only ``(url, page_id)`` - partial
aggregation collapses a hot URL on the map side - and the HTML of stored pages
is then selected with a semi-join on ``page_id``.  The id side is small (one
row per URL); adaptive execution broadcasts it when its measured size is under
the broadcast threshold and falls back to a sort-merge join otherwise, so the
HTML column itself never travels through an aggregate or a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

COMPETITIONS_SCHEMA = T.StructType([
    T.StructField("comp_id", T.LongType()),
    T.StructField("comp_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("url", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("url", T.StringType()),
])

INJURY_FIELDS = ("player_name", "player_url", "team_name", "league", "season", "injury",
                 "date_from", "date_until", "days_missed", "games_missed")

INJURY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in INJURY_FIELDS])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference, pruned scan)."""
    return spark.read.schema(schema).parquet(path)


def web_pages(spark: SparkSession, path: str) -> DataFrame:
    """The fetch log."""
    return read_table(spark, path, WEB_PAGES_SCHEMA)


def competitions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COMPETITIONS_SCHEMA)


def team_manifest(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MANIFEST_SCHEMA)


def injury_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INJURY_SCHEMA)


def stored_ids(pages: DataFrame) -> DataFrame:
    """``url, page_id, n_fetches``: each URL's highest page_id."""
    return pages.groupBy("url").agg(F.max("page_id").alias("page_id"),
                                    F.count(F.lit(1)).alias("n_fetches"))


def stored_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The stored fetch of every URL (optionally only of the given ``urls``)."""
    ids = stored_ids(pages.select("url", "page_id")).select("url", "page_id")
    if urls is not None:
        ids = ids.join(urls.select("url").distinct(), "url", "left_semi")
    return pages.join(ids.select("page_id"), "page_id", "left_semi")


def page_scan(pages: DataFrame) -> DataFrame:
    """One row per URL with its stored fetch and the number of fetches."""
    ids = stored_ids(pages.select("url", "page_id"))
    chosen = pages.select("page_id", "fetched_at", "status",
                          F.col("html").isNotNull().alias("has_html"),
                          F.length("html").cast("long").alias("html_chars"))
    return (ids.join(chosen, "page_id")
            .select("url", "page_id", "fetched_at", "status", "has_html", "html_chars",
                    "n_fetches"))


# Broadcast a side only when its row count is at most this (rows of a few
# hundred bytes: tens of MB per executor at most).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows_bound_of: DataFrame | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when a counted bound on its rows is small.

    ``rows_bound_of`` is a cheap DataFrame with at least as many rows as
    ``df`` (for example the manifest scan behind a one-row-per-line join);
    beyond the bound the planner keeps a shuffle join.
    """
    n = (rows_bound_of if rows_bound_of is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


# Groups that pages are dealt into; adaptive execution joins small ones to even tasks and splits large ones.
PAGE_GROUPS = 512


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out by their id, directly before they are read, however few files hold them.

    Reading a page costs far more than moving it. Adaptive execution chooses the number of
    partitions by the bytes that are left after all filters, and keeps all cores busy.
    """
    return pages.hint("rebalance", PAGE_GROUPS, "page_id")
