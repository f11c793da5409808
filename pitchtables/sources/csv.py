"""CSV in and out: minimal quoting, empty NULLs, values that survive a round trip.

Writing produces a folder of part files (one ordered file only on request).
Reading keeps every field as text first; ``infer_csv_types`` then nulls the
missing-value tokens and types each column with one aggregate, so a column is
never typed from a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtables.functions.text import null_if_missing
from pitchtables.operators.infer import collect_types, convert, infer_label_types, label_pairs

# Options that write fields exactly: quote only when needed, double inner
# quotes, NULL as an empty field, keep leading/trailing spaces.
WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",   # a file with another header is an error, not shifted values
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by=None) -> None:
    """Write ``df`` as a CSV folder; ``single_file`` gives one part in row order.

    Map and array columns are written as JSON text.
    """
    cols = [F.to_json(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    out = df.select(*cols)
    if order_by is not None:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV with a header, every field as text, values exactly as written.

    ``columns`` picks fields by their names in the header, whatever their order in the file; a
    missing one is an error. Files of one folder need the same header.
    """
    text = spark.read.options(**READ_OPTIONS).csv(path)
    if columns is None:
        return text
    missing = [c for c in columns if c not in text.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {', '.join(text.columns)}")
    return text.select(*[F.col(f"`{c}`") for c in columns])


def infer_csv_types(df: DataFrame) -> DataFrame:
    """Null the missing tokens, then type each column by its values.

    bigint when every value is an optionally signed integer, double when every
    value is a number, boolean when every value is True/False, else string;
    commas stay, so ``1,234 days`` is text.  A column without values is double.
    """
    names = df.columns
    nulled = df.select(*[null_if_missing(F.col(f"`{c}`")).alias(c) for c in names])
    pairs = label_pairs(nulled, names, names)
    found = collect_types(infer_label_types(pairs, html=False))
    types = {c: found.get(c, "double") for c in names}
    return nulled.select(*[convert(F.col(f"`{c}`"), types[c], html=False).alias(c)
                           for c in names])


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header into typed columns."""
    return infer_csv_types(read_csv_text(spark, path))
