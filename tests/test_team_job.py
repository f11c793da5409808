"""Team job over a tiny manifest and pages built here: tagging, failures, caps."""

import pytest
from conftest import pages_df
from pyspark.sql import functions as F

from pitchtables.plans.presets import PLAYER
from pitchtables.plans.teams import row_counts, run_summary, team_tables
from pitchtables.sources.store import MANIFEST_SCHEMA

BASE = "https://stats.example/en/squads/{}/2025-2026/{}-Stats"
LOG = ('<!-- <table id="matchlogs_for"><thead><tr><th>Date</th><th>Result</th><th>team</th>'
       '<th>Touches</th></tr></thead><tbody>{}</tbody></table> -->')
ROW = "<tr><td>{}</td><td>{}</td><td>ignored</td><td>{}</td></tr>"


def url(i):
    return BASE.format(f"{i:08x}", f"T{i}")


def setup(spark):
    # made-up club pages and manifest lines covering each outcome
    pages = pages_df(spark, [
        (1, url(1), LOG.format("")),                      # older fetch of url 1
        (2, url(1), LOG.format(ROW.format("2025-08-01", "W", "5") + "<tr><td></td></tr>")),
        (3, url(2), None),                                # stored page without body
        (4, url(3), "<table><tr><th>Key</th></tr><tr><td>v</td></tr></table>"),
        (5, url(4), LOG.format("")),                      # header-only table
        (6, url(5), "<table><tr><th>Date</th><th>Result</th></tr>"
                    "<tr><td>2025-09-01</td><td>L</td></tr></table>"),
    ])
    manifest = spark.createDataFrame([
        (10, "  Club One ", f"{1:08x}", url(1)),
        (11, "  Club One ", f"{1:08x}", url(1)),          # repeated line
        (12, "Club Two", f"{2:08x}", url(2)),
        (13, "Club Three", None, url(3)),
        (14, "Club Four", f"{4:08x}", url(4)),
        (15, "Club Five", f"{5:08x}", url(5)),
        (16, "Club Six", f"{6:08x}", url(6)),            # never fetched
    ], MANIFEST_SCHEMA)
    return manifest, pages


def test_rows_are_tagged_stacked_and_repeated_lines_repeat(spark):
    manifest, pages = setup(spark)
    run = team_tables(manifest, pages)
    rows = run.rows.orderBy("line_no", "row_pos").collect()
    assert [(r.line_no, r.row_pos, r.team, r.team_id, r.Date, r.Result) for r in rows] == [
        (10, 0, "  Club One ", "00000001", "2025-08-01", "W"),
        (11, 0, "  Club One ", "00000001", "2025-08-01", "W"),
        (15, 0, "Club Five", "00000005", "2025-09-01", "L")]
    assert rows[0].extra == {"Touches": "5"}
    assert rows[0].Time is None


def test_failures_reasons_and_empty_table_is_success(spark):
    manifest, pages = setup(spark)
    run = team_tables(manifest, pages)
    got = {(r.line_no, r.reason) for r in run.failures.collect()}
    assert got == {(12, "no_page"), (13, "no_table"), (16, "no_page")}
    counts = {r.line_no: r.n_rows for r in row_counts(run).collect()}
    assert counts == {10: 1, 11: 1, 14: 0, 15: 1}
    summary = run_summary(run).first()
    assert (summary.n_rows, summary.n_ok, summary.n_failed) == (3, 4, 3)


@pytest.mark.parametrize("cap,lines", [(None, 7), (0, 7), (1, 1), (3, 3)])
def test_cap_applies_before_extraction(spark, cap, lines):
    manifest, pages = setup(spark)
    run = team_tables(manifest, pages, max_teams=cap)
    assert run.status.count() == lines


def test_negative_cap_is_rejected(spark):
    manifest, pages = setup(spark)
    with pytest.raises(ValueError):
        team_tables(manifest, pages, max_teams=-1)


def test_player_preset_falls_back_to_keyword_tables(spark):
    manifest, pages = setup(spark)
    run = team_tables(manifest, pages, PLAYER)
    # "Result" contains no player keyword and "Date" neither: nothing is located here
    assert run.rows.count() == 0
    assert run.failures.where(F.col("reason") == "no_table").count() == 5


def test_one_python_evaluation_and_no_cartesian_product(spark):
    manifest, pages = setup(spark)
    plan = team_tables(manifest, pages).rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_successes_and_failures_cover_every_manifest_line(spark, small_dir):
    import os

    from pitchtables.sources.store import team_manifest, web_pages

    manifest = team_manifest(spark, os.path.join(small_dir, "team_manifest.parquet"))
    run = team_tables(manifest, web_pages(spark, os.path.join(small_dir, "web_pages.parquet")))
    ok = {r.line_no for r in row_counts(run).collect()}
    failed = {r.line_no for r in run.failures.collect()}
    assert not ok & failed
    assert ok | failed == {r.line_no for r in manifest.collect()}
