"""Write runs: CSV outputs, failure lists, and the error when nothing succeeded."""

import os

import pytest

from pitchtables.plans import runs
from pitchtables.sources import csv as csvio


def test_team_run_writes_rows_failures_and_counts(spark, small_dir, scratch):
    out = os.path.join(scratch, "teams")
    summary = runs.run_team_tables(spark, os.path.join(small_dir, "web_pages.parquet"),
                                   os.path.join(small_dir, "team_manifest.parquet"), out)
    rows = csvio.read_csv_text(spark, os.path.join(out, "rows"))
    failures = csvio.read_csv_text(spark, os.path.join(out, "failures"))
    assert rows.count() == summary["n_rows"] and failures.count() == summary["n_failed"]
    assert rows.columns[:4] == ["line_no", "row_pos", "team", "team_id"]


def test_runs_list_pages_the_reader_failed_on(spark):
    found = spark.createDataFrame([(1, None), (2, "ValueError: x")], "page_id bigint, error string")
    assert [tuple(r) for r in runs.unread_pages(found).collect()] == [(2, "ValueError: x")]


def test_season_and_address_are_parameters(spark, small_dir, scratch):
    built = runs.run_build_manifest(spark, os.path.join(small_dir, "web_pages.parquet"),
                                    os.path.join(small_dir, "competitions.parquet"),
                                    os.path.join(scratch, "built"), "https://other.example", "2030-2031")
    urls = [r.url for r in built.select("url").collect() if r.url]
    assert urls and all(u.startswith("https://other.example/") and "/2030-2031/" in u for u in urls)


def test_run_fails_when_no_line_succeeds(spark, small_dir, scratch):
    # a made-up manifest whose only page was never fetched
    manifest = os.path.join(scratch, "manifest.csv")
    with open(manifest, "w", encoding="utf-8") as fh:
        fh.write("team_name,team_id,url\nNobody FC,00000000,https://stats.example/en/squads/00000000/x\n")
    with pytest.raises(runs.NoSuccessError):
        runs.run_team_tables(spark, os.path.join(small_dir, "web_pages.parquet"), manifest,
                             os.path.join(scratch, "out"))


def test_manifest_load_quarantines_problem_lines(spark, small_dir, scratch):
    out = os.path.join(scratch, "manifest")
    counts = runs.run_manifest_load(spark, os.path.join(small_dir, "team_manifest.parquet"), out)
    good = spark.read.parquet(os.path.join(out, "manifest")).count()
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert good == counts.get(None, 0) and good + bad == sum(counts.values())


def test_standings_run_writes_standings_and_failures(spark, small_dir, scratch):
    out = os.path.join(scratch, "standings")
    summary = runs.run_league_standings(spark, os.path.join(small_dir, "web_pages.parquet"),
                                        os.path.join(small_dir, "competitions.parquet"), out)
    rows = csvio.read_csv_text(spark, os.path.join(out, "standings"))
    assert rows.count() > 0 and "Pts_MP" in rows.columns
    assert csvio.read_csv_text(spark, os.path.join(out, "failures"),
                               ["comp_id", "url", "page_id", "reason"]).count() == \
        summary["failed_competitions"]


def test_season_run_writes_manifest_and_rows(spark, small_dir, scratch):
    out = os.path.join(scratch, "season")
    summary = runs.run_season(spark, os.path.join(small_dir, "web_pages.parquet"),
                              os.path.join(small_dir, "competitions.parquet"), out)
    manifest = csvio.read_csv_text(spark, os.path.join(out, "manifest"))
    assert manifest.columns == ["team_name", "team_id", "url"] and manifest.count() > 0
    assert csvio.read_csv_text(spark, os.path.join(out, "rows")).count() == summary["n_rows"]


def test_season_run_takes_any_table(spark, scratch):
    """Made-up pages: one league with two clubs, of which one has the wanted table."""
    from conftest import pages_df

    from pitchtables.plans.presets import own_preset
    from pitchtables.sources.store import COMPETITIONS_SCHEMA

    club = "https://other.example/en/squads/{}/2030-2031/{}-Stats"
    squads = "".join(f"<tr><td data-stat='team'><a href='/en/squads/{i}/x'>{n}</a></td></tr>"
                     for i, n in (("0000000a", "Old Town"), ("0000000b", "Spa")))
    shots = ('<!--<table id="shots"><tr><th>Player</th><th>SoT</th><th>url</th></tr><tr><td>Ann, "A"</td><td>3</td><td>u</td></tr>'
             "<tr><td></td><td></td></tr><tr><td>Bo</td><td>n/a</td></tr></table>-->")
    pages = pages_df(spark, [(1, "league", f"<table>{squads}</table>"), (2, club.format("0000000a", "Old-Town"), shots),
                             (3, club.format("0000000b", "Spa"), "<table><tr><th>Date</th></tr><tr><td>1</td></tr></table>")])
    comps = spark.createDataFrame([(1, "C", "X", 1, "M", "2030-2031", "league")], COMPETITIONS_SCHEMA)
    out = os.path.join(scratch, "season")
    runs.write_season(comps, pages, out, base="https://other.example", season="2030-2031", preset=own_preset("shots", ("SoT",)))
    rows = csvio.read_csv_text(spark, os.path.join(out, "rows"))
    found = rows.selectExpr("page_id", "first_pos", "row_pos", "team", "team_id", "url", "from_json(cells, 'map<string,string>') c")
    line = ("1", "0"), ("Old Town", "0000000a", club.format("0000000a", "Old-Town"))
    assert sorted(map(tuple, found.collect())) == [
        (*line[0], "0", *line[1], {"Player": 'Ann, "A"', "SoT": "3", "url": "u"}), (*line[0], "2", *line[1], {"Player": "Bo"})]
    failures = csvio.read_csv_text(spark, os.path.join(out, "failures")).collect()
    assert [(r.team_id, r.reason) for r in failures] == [("0000000b", "no_table")]
    with pytest.raises(runs.NoSuccessError):
        runs.write_season(comps, pages, os.path.join(scratch, "none"), base="https://other.example", season="2030-2031",
                          preset=own_preset("passes", ("Cmp",)))
    assert not os.path.exists(os.path.join(scratch, "none", "rows"))


def test_standings_export_marks_missing_text(spark, scratch):
    """Made-up standings: notes are missing everywhere, one goalkeeper and one number are."""
    from conftest import pages_df

    from pitchtables.sources.store import COMPETITIONS_SCHEMA

    rows = (("0000000a", 'Spa, "S"', "1,200", "", "Zoë → 3"), ("00000012", "Old Town", "", "0.5", ""))
    table = "<tr><th>Squad</th><th>Attendance</th><th>xG</th><th>Goalkeeper</th><th>Notes</th></tr>" + "".join(
        f"<tr><td data-stat='team'><a href='/en/squads/{i}/x'>{n}</a></td><td>{a}</td><td>{x}</td><td>{g}</td><td></td></tr>"
        for i, n, a, x, g in rows)
    folder = os.path.join(scratch, "tables")
    pages_df(spark, [(1, "league", f"<table>{table}</table>")]).write.parquet(f"{folder}/web_pages.parquet")
    spark.createDataFrame([(7, "C", "X", 1, "M", "2025-2026", "league")], COMPETITIONS_SCHEMA).write.parquet(
        f"{folder}/competitions.parquet")
    found = runs.standings_export(spark, folder).orderBy("row_pos")
    assert [tuple(r) for r in found.select("comp_id", "Squad", "Attendance", "xG", "Goalkeeper", "Notes", "team_id").collect()] == [
        (7, 'Spa, "S"', 1200, None, "Zoë → 3", "nan", "0000000a"), (7, "Old Town", None, 0.5, "nan", "nan", "00000012")]
