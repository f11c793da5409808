"""Table operators over read pages: listing, locating, flattening, cleaning, widening.

Everything here is a Spark expression over the ``page`` struct produced by
``functions.pages.page_reader``; nothing leaves the JVM after the read.  The
locate step works inside one row (``filter`` + ``get`` over the page's table
array), so choosing a table never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtables.functions.text import clean_cell, column_name, missing_tokens


# --- header labels ------------------------------------------------------------

def flat_labels(header: Column) -> Column:
    """One label per column from its header levels.

    Blank texts become ``Unnamed: <i>`` (one level) or
    ``Unnamed: <i>_level_<l>`` (several); a column whose full header repeats
    an earlier one gains ``.1``, ``.2`` on its last level; several levels are
    joined with ``_`` and outer underscores removed; no header gives
    ``0``, ``1``, ...
    """
    filled = F.transform(header, lambda col, i: F.transform(
        col, lambda t, lvl: F.coalesce(
            F.nullif(t, F.lit("")),
            F.when(F.size(col) == 1, F.concat(F.lit("Unnamed: "), i.cast("string")))
            .otherwise(F.concat(F.lit("Unnamed: "), i.cast("string"), F.lit("_level_"),
                                lvl.cast("string"))))))

    def dedup(col, i):
        repeats = F.size(F.filter(F.slice(filled, 1, i), lambda prev: prev == col))
        last = F.size(col) - 1
        return F.when(repeats > 0, F.transform(
            col, lambda t, lvl: F.when(lvl == last, F.concat(t, F.lit("."), repeats.cast("string")))
            .otherwise(t))).otherwise(col)

    unique = F.transform(filled, dedup)
    return F.transform(unique, lambda col, i: F.when(F.size(col) == 0, i.cast("string"))
                       .when(F.size(col) == 1, col[0])
                       .otherwise(F.btrim(F.array_join(col, "_"), F.lit("_"))))


# --- listing ------------------------------------------------------------------

def page_comments(read: DataFrame, *keep: str) -> DataFrame:
    return read.select(*keep, F.posexplode("page.comments").alias("comment_pos", "text")) \
        .withColumn("comment_pos", F.col("comment_pos").cast("int"))


# --- locating -----------------------------------------------------------------

def _keyword_hit(keywords: Sequence[str]):
    kws = F.array(*[F.lit(k) for k in keywords])
    return lambda t: F.exists(t.header, lambda col: F.exists(
        col, lambda text: F.exists(kws, lambda k: F.contains(text, k))))


def table_in_comment(page: Column, marker: Column) -> Column:
    """First table of the first comment containing ``marker`` that yields a table."""
    return F.get(F.filter(page.tables, lambda t: t.comment_pos.isNotNull()
                          & (t.table_pos == 0)
                          & F.contains(F.get(page.comments, t.comment_pos), marker)), 0)


def table_with_keywords(page: Column, keywords: Sequence[str]) -> Column:
    """First visible table with any keyword inside any header text."""
    hit = _keyword_hit(keywords)
    return F.get(F.filter(page.tables, lambda t: t.comment_pos.isNull() & hit(t)), 0)


def id_marker(table_id: str | Column) -> Column:
    """The literal ``id="<table_id>"`` a comment must contain."""
    tid = F.lit(table_id) if isinstance(table_id, str) else table_id
    return F.concat(F.lit('id="'), tid, F.lit('"'))


def locate(read: DataFrame, table_id: str | Column, keywords: Sequence[str]) -> DataFrame:
    """Add ``located`` (the target table struct) and ``located_by``.

    The commented table carrying ``id="<table_id>"`` wins; otherwise the first
    visible table whose header mentions a keyword; otherwise NULL.
    """
    by_comment = table_in_comment(F.col("page"), id_marker(table_id))
    by_columns = table_with_keywords(F.col("page"), keywords)
    return (read.withColumn("_c", by_comment).withColumn("_v", by_columns)
            .withColumn("located", F.coalesce("_c", "_v"))
            .withColumn("located_by", F.when(F.col("_c").isNotNull(), "comment")
                        .when(F.col("_v").isNotNull(), "columns"))
            .drop("_c", "_v"))


# --- cleaning -----------------------------------------------------------------

def located_rows(located: DataFrame, *keep: str, drop_empty: bool = True) -> DataFrame:
    """Explode the located table into cleaned rows.

    ``row_pos`` counts body and footer rows before empty rows go; cells equal
    to a missing token become NULL and the rest is trimmed; rows with no
    value left are dropped.  A NULL ``located`` explodes to nothing, so no
    filter on the reader's output is needed (such a filter would be pushed
    below the read and run the reader twice).  Labels are computed once per
    table, before the explode.
    """
    per_table = located.select(*keep, flat_labels(F.col("located.header")).alias("labels"),
                               F.col("located.rows").alias("_rows"))
    rows = per_table.select(*keep, "labels", F.posexplode("_rows").alias("row_pos", "_cells"))
    if drop_empty:
        rows = rows.where(F.exists("_cells", has_value))
    return rows.select(*keep, F.col("row_pos").cast("int").alias("row_pos"), "labels",
                       F.transform("_cells", clean_cell).alias("cells"))


def has_value(c: Column) -> Column:
    """True when a raw cell survives cleaning (not NULL, not a missing token)."""
    return c.isNotNull() & ~F.array_contains(missing_tokens(), c)


def row_count(rows: Column) -> Column:
    """Number of rows of a table; NULL when there is no table."""
    return F.when(rows.isNotNull(), F.size(rows)).cast("long")


def kept_row_count(rows: Column) -> Column:
    """Rows of a located table that keep at least one value after cleaning."""
    return row_count(F.filter(rows, lambda r: F.exists(r, has_value)))


def widen(rows: DataFrame, labels: Sequence[str], *keep: str,
          hide: Sequence[str] = ()) -> DataFrame:
    """Project named labels to string columns plus an ``extra`` map.

    Each label's column holds the cell whose label equals it exactly (first
    occurrence), NULL when the table lacks it; ``extra`` maps every other
    label to its non-NULL cell, leaving out ``hide`` (labels the caller
    overwrites).  Names are the labels with each run of non-alphanumerics
    made one underscore.
    """
    shown = F.array(*[F.lit(x) for x in tuple(labels) + tuple(hide)])
    cols = [F.get(F.col("cells"), (F.array_position("labels", F.lit(x)) - 1).cast("int"))
            .alias(column_name(x)) for x in labels]
    pairs = F.zip_with("labels", "cells", lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    extra = F.map_from_entries(F.filter(
        pairs, lambda e, i: ~F.array_contains(shown, e.k) & e.v.isNotNull()
        & (F.array_position(F.col("labels"), e.k) == i + 1)))
    return rows.select(*keep, *cols, F.coalesce(extra, F.create_map().cast("map<string,string>"))
                       .alias("extra"))


def with_missing_text(df: DataFrame, columns: Sequence[str], text: str = "nan") -> DataFrame:
    """Render NULL cells of the given text columns as ``text``.

    Cleaned tables keep missing cells as NULL; some consumers of CSV output
    expect the literal ``nan`` that pandas writes for missing text.
    """
    chosen = set(columns)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(text)).alias(c) if c in chosen
                       else F.col(f"`{c}`") for c in df.columns])
