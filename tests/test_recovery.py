"""Injury histories and fixtures against plain loops over the same rows. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pitchtables.operators.absences import out_by_day
from pitchtables.operators.recovery import exposure, recurrences, share_out
from pitchtables.plans.fixtures import fixtures, listings

DAY = dt.timedelta(1)
START = dt.date(2025, 8, 1)
SCHEMA = "line_no bigint, player_id string, team string, injury string, date_from date, date_until date"


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        begin = START + DAY * rng.randrange(60)
        until = rng.choice([begin + DAY * rng.choice([0, 0, 1, 3, 12]), begin + DAY * rng.randrange(40), None])
        rows.append((i, rng.choice("abcdef"), rng.choice(["x", "y", None]), rng.choice(["knee", "hip", None]), begin, until))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_players_out_by_day(records):
    rows, frame = records
    expected = []
    for team in ("x", "y", None):
        before = 0
        for day in (START + DAY * i for i in range(120)):
            out = len({r[1] for r in rows if r[2] == team and r[4] <= day and (r[5] is None or day < r[5])})
            if out != before:
                expected.append((team, day, out))
            before = out
    assert sorted(map(tuple, out_by_day(frame, "team", "player_id").collect()), key=str) == sorted(expected, key=str)


def test_share_still_out(records):
    rows, frame = records
    latest = max(r[4] for r in rows)
    found = {(r.injury, r.days): tuple(r)[2:] for r in share_out(frame, "injury").collect()}
    expected = {}
    for injury in ("knee", "hip", None):
        lasted = [(((r[5] or latest) - r[4]).days, r[5] is not None) for r in rows if r[3] == injury]
        share = 1.0
        for days in sorted({d for d, ended in lasted if ended}):
            at_risk, returned = sum(d >= days for d, _ in lasted), sum(ended and d == days for d, ended in lasted)
            share *= 1 - returned / at_risk
            expected[injury, days] = (at_risk, returned, pytest.approx(share))
    assert found == expected


def test_only_open_injuries_give_no_curve(spark):
    assert share_out(spark.createDataFrame([(1, "a", "x", "knee", START, None)], SCHEMA), "injury").collect() == []
    assert share_out(spark.createDataFrame([], SCHEMA), "injury").collect() == []


def test_recurrences(records):
    rows, frame = records
    expected = []
    for r in rows:
        before = [o[5] for o in rows if r[3] and o[1] == r[1] and o[3] == r[3] and o[4] < r[4] and o[5] and o[5] <= r[4]]
        expected.append((r[0], r[1], r[4], len(before), (r[4] - max(before)).days if before else None))
    assert sorted(map(tuple, recurrences(frame).collect())) == expected


def test_exposure_between_fetches(spark, records):
    rows, frame = records
    rng = random.Random(3)
    fetches = [(f"u{rng.randrange(3)}", i, dt.datetime(2025, 8, 1) + dt.timedelta(hours=6 * rng.randrange(200)),
                p, rng.choice([None, rng.randrange(3000), rng.randrange(3000)])) for i in range(60) for p in "abg"]
    expected = []
    by_page = defaultdict(list)
    for url, page, at, player, minutes in fetches:
        if minutes is not None:
            by_page[url, player].append((at, page, minutes))
    for (url, player), own in by_page.items():
        own.sort()
        for (a, _, m), (b, page, n) in zip(own, own[1:]):
            hurt = sum(r[1] == player and a.date() < r[4] <= b.date() for r in rows)
            expected.append((url, player, page, a.date(), b.date(), n - m, hurt))
    seen = spark.createDataFrame(fetches, "url string, page_id bigint, fetched_at timestamp_ntz, player_id string, minutes bigint")
    assert sorted(map(tuple, exposure(seen, frame).collect())) == sorted(expected)


def log_page(rows, commented):
    """A match log; rows are (date, opponent id or None, GF, GA)."""
    body = "".join(f"<tr><td>{d}</td><td data-stat='opponent'>" + (f"<a href='/en/squads/{o}/x'>Town</a>" if o else "Town")
                   + f"</td><td>{gf}</td><td>{ga}</td><td>Cup</td></tr>" for d, o, gf, ga in rows)
    table = ('<table id="matchlogs_for"><tr><th>Date</th><th>Opponent</th><th>GF</th><th>GA</th><th>Comp</th></tr>'
             f"{body}</table>")
    return "<p>x</p>" + (f"<!--{table}-->" if commented else table)


def test_each_match_once(spark):
    from conftest import pages_df

    a, b, c = "0000000a", "0000000b", "0000000c"
    url = "https://stats.example/en/squads/{}/2025-2026/Town-Stats"
    pages = pages_df(spark, [
        (1, url.format(a), log_page([("2025-08-01", b, "1 (4)", "1 (2)"), ("2025-08-08", c, "2", "0"), ("2025-08-15", b, "", ""),
                                     ("2025-02-30", b, "1", "0"), ("soon", b, "1", "0"), ("2025-08-22", None, "1", "0"),
                                     ("2025-08-22", a, "1", "0")], True)),
        (2, url.format(b), log_page([("2025-08-01", a, "1", "1"), ("2025-08-15", a, "", ""), ("2025-08-01", a, "9", "9")], False)),
        (3, url.format(c), log_page([("2025-08-08", a, "0", "3"), ("2025-09-01", b, "4", "5")], False)),
        (4, "https://stats.example/en/comps/1", log_page([("2025-10-01", a, "0", "3")], False))])
    day = dt.date
    assert sorted(map(tuple, fixtures(listings(pages)).collect())) == [
        (day(2025, 8, 1), a, b, "Cup", 1, 1, 2, True), (day(2025, 8, 8), a, c, "Cup", 2, 0, 2, False),
        (day(2025, 8, 15), a, b, "Cup", None, None, 2, True), (day(2025, 9, 1), b, c, "Cup", 5, 4, 1, None)]
