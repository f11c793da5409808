"""Type inference over text cells: one Spark type per label for a whole run.

A label is ``bigint`` when every non-NULL value is an optionally signed
integer, ``double`` when every value is a decimal number (exponent allowed),
``boolean`` when every value is True or False, and ``string`` otherwise; a
label without values is ``double``.  Numbers read from HTML lose thousands
commas and a leading ``+`` first (``41,233`` is 41233, ``+18`` is 18); CSV
values keep their commas.

Inference is one aggregate over ``(label, value)`` pairs - partial
aggregation leaves one row per label and partition before the shuffle, so a
label holding every row never lands whole in one task - and only the small
label -> type summary is collected to build the typed projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOL = ("True", "False")

TYPE_ORDER = ("bigint", "double", "boolean", "string")


def number_text(value: Column, html: bool = True) -> Column:
    """The text a number is read from: HTML drops commas and a leading '+'."""
    if not html:
        return value
    return F.regexp_replace(F.regexp_replace(value, ",", ""), r"^\+", "")


def header_repeat(labels: Column, cells: Column) -> Column:
    """True when every non-NULL cell equals its column's label."""
    return F.forall(F.zip_with(labels, cells, lambda lab, c: c.isNull() | (c == lab)),
                    lambda ok: ok)


def infer_label_types(pairs: DataFrame, html: bool = True) -> DataFrame:
    """``(label, value)`` pairs -> ``label, data_type, n_values``."""
    v = F.col("value")
    num = number_text(v, html)
    agg = (pairs.where(v.isNotNull()).groupBy("label")
           .agg(F.count(F.lit(1)).alias("n_values"),
                F.bool_and(num.rlike(_INT)).alias("all_int"),
                F.bool_and(num.try_cast("bigint").isNotNull()).alias("all_fit"),
                F.bool_and(num.rlike(_NUM)).alias("all_num"),
                F.bool_and(v.isin(*_BOOL)).alias("all_bool")))
    return agg.select(
        "label",
        F.when(F.col("all_int") & F.col("all_fit"), "bigint")
        .when(F.col("all_int"), "string")  # too long for a bigint: digits would be lost
        .when(F.col("all_num"), "double")
        .when(F.col("all_bool"), "boolean").otherwise("string").alias("data_type"),
        F.col("n_values").cast("long"))


def with_empty_labels(types: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add labels that had no values at all, typed ``double``."""
    spark = types.sparkSession
    every = spark.createDataFrame([(x,) for x in labels], "label string")
    return every.join(types, "label", "left").select(
        "label", F.coalesce("data_type", F.lit("double")).alias("data_type"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))


def convert(value: Column, data_type: str, html: bool = True) -> Column:
    """Convert a text value to the inferred type (NULL if it does not parse)."""
    if data_type in ("bigint", "double"):
        return (number_text(value, html)).try_cast(data_type)
    if data_type == "boolean":
        return F.when(value.isNotNull(), value == "True")
    return value


def label_pairs(rows: DataFrame, labels: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns of ``rows`` into ``(label, value)`` pairs."""
    pairs = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"`{n}`").alias("value"))
                      for lab, n in zip(labels, names)])
    return rows.select(F.explode(pairs).alias("p")).select("p.label", "p.value")


def collect_types(types: DataFrame) -> dict[str, str]:
    """The small label -> type summary, on the driver."""
    return {r["label"]: r["data_type"] for r in types.collect()}
