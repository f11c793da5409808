"""Type inference and CSV round trips."""

import os

from pyspark.sql import functions as F

from pitchtables.operators.infer import convert, infer_label_types
from pitchtables.sources import csv as csvio
from pitchtables.sources.store import MANIFEST_SCHEMA


def types_of(spark, pairs, html=True):
    df = spark.createDataFrame(pairs, "label string, value string")
    return {r.label: r.data_type for r in infer_label_types(df, html).collect()}


def test_html_numbers_lose_commas_and_plus(spark):
    got = types_of(spark, [("att", "1,234"), ("att", "+45"), ("gf", "1 (4)"), ("gf", "2"),
                           ("id", "1234567d"), ("flag", "y"), ("xg", "1.5"), ("xg", "2"),
                           ("b", "True"), ("b", "False")])
    assert got == {"att": "bigint", "gf": "string", "id": "string", "flag": "string",
                   "xg": "double", "b": "boolean"}


def test_csv_keeps_commas(spark):
    assert types_of(spark, [("d", "1,234 days"), ("n", "-3")], html=False) == {
        "d": "string", "n": "bigint"}


def test_convert_reads_numbers_after_cleanup(spark):
    df = spark.createDataFrame([("41,233",), ("+18",)], "v string")
    assert [r[0] for r in df.select(convert(F.col("v"), "bigint")).collect()] == [41233, 18]


def test_manifest_csv_round_trip_keeps_values(spark, scratch):
    # made-up manifest lines with awkward values
    rows = [(1, "  Padded, Name ", "00123456", "https://x/a"),
            (2, 'Quote "Q" & Ünï', None, "https://x/b"),
            (3, "St Anne's  Park", "8602292d", "https://x/c")]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    path = os.path.join(scratch, "manifest")
    csvio.write_csv(df, path)
    back = csvio.read_csv_text(spark, path, ["line_no", "team_name", "team_id", "url"])
    got = sorted(tuple(r) for r in back.select(F.col("line_no").cast("bigint"), "team_name",
                                                "team_id", "url").collect())
    assert got == rows


def test_csv_columns_go_by_their_names(spark, scratch):
    import pytest

    for name, header in (("a.csv", "team_id,url,team_name"), ("b.csv", "url,team_id,team_name")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(header + "\n1,u,Made Up Town\n")
    one = os.path.join(scratch, "a.csv")
    assert [tuple(r) for r in csvio.read_csv_text(spark, one, ["team_name", "team_id"]).collect()] == [("Made Up Town", "1")]
    with pytest.raises(ValueError, match="no column captain"):
        csvio.read_csv_text(spark, one, ["captain"])
    with pytest.raises(Exception, match="CSV header does not conform"):
        csvio.read_csv_text(spark, scratch, ["team_name", "team_id", "url"]).collect()


def test_csv_scan_types_columns(spark, scratch):
    path = os.path.join(scratch, "scan.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b,c,d\n1,1.5,x,NA\n-2,,\"y, z\",\n")
    df = csvio.csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "double", "string", "double"]
    assert sorted(df.collect(), key=lambda r: r.a)[0].c == "y, z"


def test_csv_types_agree_with_pandas(spark, scratch):
    import pandas as pd

    path = os.path.join(scratch, "diff.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("i,f,b,s,n\n1,1.5,True,a,\n-2,2,False,\"b, c\",NA\n30,-0.25,True,nan,\n")
    ours = csvio.csv_scan(spark, path)
    theirs = pd.read_csv(path)
    kinds = {"int64": "bigint", "float64": "double", "bool": "boolean", "object": "string"}
    assert [f.dataType.simpleString() for f in ours.schema.fields] == [
        kinds[str(t)] for t in theirs.dtypes]
    got = [tuple(r) for r in ours.collect()]
    want = [tuple(None if (isinstance(v, float) and v != v) else v for v in row)
            for row in theirs.itertuples(index=False)]
    assert got == want
