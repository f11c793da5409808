"""Locating, flattening, cleaning and widening tables on small pages built here."""

from conftest import pages_df
from pyspark.sql import functions as F

from pitchtables.operators.tables import flat_labels, located_rows, widen
from pitchtables.plans.presets import MATCH, PLAYER
from pitchtables.plans.teams import read_and_locate

# pages in these tests are made up for the cases they cover
URL = "https://stats.example/en/squads/0000000a/2025-2026/A-Stats"


def labels_of(spark, header):
    df = spark.createDataFrame([(header,)], "header array<array<string>>")
    return df.select(flat_labels(F.col("header"))).first()[0]


def test_flat_labels_single_level_duplicates_and_blanks(spark):
    assert labels_of(spark, [["a"], ["a"], [""], ["a"]]) == ["a", "a.1", "Unnamed: 2", "a.2"]


def test_flat_labels_two_levels_and_no_header(spark):
    header = [["", "Player"], ["Totals", "Min"], ["Performance", "Gls"], ["Per 90", "Gls"]]
    assert labels_of(spark, header) == [
        "Unnamed: 0_level_0_Player", "Totals_Min", "Performance_Gls", "Per 90_Gls"]
    assert labels_of(spark, [[], []]) == ["0", "1"]


def located(spark, html, preset=MATCH):
    found = read_and_locate(pages_df(spark, [(1, URL, html)]), preset)
    return found.select("located_by", F.col("located.comment_pos").alias("c"),
                        F.col("located.table_pos").alias("t"),
                        F.col("located.table_id").alias("id")).first()


MATCH_TABLE = "<table{attr}><tr><th>Date</th><th>Result</th></tr><tr><td>d{n}</td><td>W</td></tr></table>"


def test_commented_table_wins_over_visible_one(spark):
    html = (MATCH_TABLE.format(attr="", n=1)
            + "<!-- " + MATCH_TABLE.format(attr=' id="matchlogs_for"', n=2) + " -->")
    row = located(spark, html)
    assert (row.located_by, row.c, row.t) == ("comment", 0, 0)


def test_first_table_of_comment_even_if_the_id_is_on_the_second(spark):
    html = ("<!-- <table><tr><th>X</th></tr><tr><td>1</td></tr></table>"
            + MATCH_TABLE.format(attr=' id="matchlogs_for"', n=2) + " -->")
    row = located(spark, html)
    assert (row.located_by, row.c, row.t, row.id) == ("comment", 0, 0, None)


def test_comment_without_table_is_skipped_and_ids_must_match_exactly(spark):
    html = ('<!-- id="matchlogs_for" no table here -->'
            '<!-- ' + MATCH_TABLE.format(attr=" id='matchlogs_for'", n=1) + ' -->'
            '<!-- ' + MATCH_TABLE.format(attr=' id="matchlogs_for_2"', n=1) + ' -->'
            '<!-- ' + MATCH_TABLE.format(attr=' data-id="matchlogs_for"', n=3) + ' -->')
    row = located(spark, html)
    assert (row.located_by, row.c) == ("comment", 3)


def test_keyword_substring_selects_possession_table(spark):
    html = ("<table><tr><th>Poss</th></tr><tr><td>55</td></tr></table>"
            "<table><tr><th>Player</th></tr><tr><td>p</td></tr></table>")
    row = located(spark, html, PLAYER)
    assert (row.located_by, row.t) == ("columns", 0)


def test_nothing_located(spark):
    html = "<table><tr><th>Key</th><th>Value</th></tr><tr><td>a</td><td>b</td></tr></table>"
    assert located(spark, html).located_by is None


def test_cleaning_drops_blank_and_missing_rows_but_keeps_repeated_headers(spark):
    html = ("<table><thead><tr><th>Date</th><th>Result</th></tr></thead><tbody>"
            "<tr><td>\t2025-01-01 </td><td>W</td></tr><tr><td></td><td></td></tr>"
            "<tr><td>N/A</td><td>nan</td></tr><tr><th>Date</th><th>Result</th></tr>"
            "<tr><td>x</td></tr></tbody></table>")
    found = read_and_locate(pages_df(spark, [(1, URL, html)]), MATCH)
    rows = located_rows(found, "page_id").orderBy("row_pos").collect()
    assert [(r.row_pos, r.cells) for r in rows] == [
        (0, ["2025-01-01", "W"]), (3, ["Date", "Result"]), (4, ["x", None])]


def test_widen_is_case_sensitive_and_keeps_other_labels_in_extra(spark):
    df = spark.createDataFrame([(["xG", "XG", "Opp Formation", "team"], ["1", "2", "4-4-2", "t"])],
                               "labels array<string>, cells array<string>")
    row = widen(df, ["xG", "Opp Formation"], hide=("team",)).first()
    assert row.xG == "1" and row.Opp_Formation == "4-4-2" and row.extra == {"XG": "2"}


def test_missing_text_can_be_rendered_as_nan(spark):
    from pitchtables.operators.tables import with_missing_text

    df = spark.createDataFrame([("a", None, 1), (None, "b", 2)], "x string, y string, n int")
    got = with_missing_text(df, ["x"]).collect()
    assert [tuple(r) for r in got] == [("a", None, 1), ("nan", "b", 2)]


def test_flat_labels_agree_with_pandas_header_rules(spark, scratch):
    import os

    import pandas as pd

    one = os.path.join(scratch, "one.csv")
    with open(one, "w", encoding="utf-8") as fh:
        fh.write("a,a,,a,b\n1,2,3,4,5\n")
    want_one = list(pd.read_csv(one).columns)
    assert labels_of(spark, [["a"], ["a"], [""], ["a"], ["b"]]) == want_one

    two = os.path.join(scratch, "two.csv")
    with open(two, "w", encoding="utf-8") as fh:
        fh.write(",,Playing Time,Playing Time,Per 90\nPlayer,Pos,MP,Min,Gls\n1,2,3,4,5\n")
    cols = pd.read_csv(two, header=[0, 1]).columns
    want_two = ["_".join(level for level in col).strip("_") for col in cols]
    header = [["", "Player"], ["", "Pos"], ["Playing Time", "MP"], ["Playing Time", "Min"],
              ["Per 90", "Gls"]]
    assert labels_of(spark, header) == want_two
