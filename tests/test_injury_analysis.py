"""Injury analysis against plain loops over the same rows. All clubs, players and injuries are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pitchtables.plans import injury_analysis as ia
from pitchtables.sources import store

DAY = dt.timedelta(1)
START = dt.date(2025, 8, 1)
CLUBS = {f"{i:08x}": f"Club {i}" for i in range(10, 15)}
NAMES = ["Ann Ba", "Bo Ce", "Cy De", "ann ba", "Di É"]
ADDRESS = "https://stats.example/en/squads/{}/2025-2026/{}-Stats"


def table(table_id, labels, rows):
    """Rows are (player id or None, name, cells)."""
    head = "".join(f"<th>{x}</th>" for x in ["Player", *labels])
    body = "".join("<tr><th data-stat='player'>" + (f"<a href='/en/players/{i}/x'>{n}</a>" if i else n) + "</th>"
                   + "".join(f"<td>{c}</td>" for c in cells) + "</tr>" for i, n, cells in rows)
    group = "<tr><th></th><th colspan=9>Playing Time</th></tr>" if table_id == "stats_standard" else ""
    return f"<table id='{table_id}'><thead>{group}<tr>{head}</tr></thead>{body}</table>"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    rng = random.Random(4)
    folder = str(tmp_path_factory.mktemp("injuries"))
    squads, matches, pages = {}, {}, []
    for n, (team, name) in enumerate(CLUBS.items()):
        squad = [(f"{rng.randrange(12) + 100:08x}", rng.choice(NAMES)) for _ in range(6)]
        standard = [(i, p, [rng.choice(["90", "1,250", "", "x", "NaN"]), rng.randrange(9)]) for i, p in squad] + [(None, "Squad Total", ["9", 9])]
        shooting = [(i, p, [rng.randrange(9), rng.choice(["", "0.5"])]) for i, p in squad[2:]]
        played = [(START + DAY * rng.randrange(200), rng.choice(["18:00", "20:00", ""]), rng.choice("WDL")) for _ in range(12)]
        log = "".join(f"<tr><td>{d}</td><td>{t}</td><td>{r}</td></tr>" for d, t, r in played + [("soon", "", "W"), (START, "", "")])
        html = (table("stats_standard", ["Min", "Gls"], standard) + "<!--" + table("shots", ["Sh", "SoT"], shooting) + "-->"
                + table("shots", ["Sh", "SoT"], shooting[:1]) + "<table><tr><th>x</th></tr></table>"
                + "<!--<table id=\"matchlogs_for\"><tr><th>Date</th><th>Time</th><th>Result</th></tr>" + log + "</table>-->")
        squads[team], matches[team] = (standard, shooting), played
        fetched = dt.datetime(2025, 12, 1 + n)
        pages += [(n * 2, ADDRESS.format(team, name.replace(" ", "-")), fetched, 200, "<p>old</p>"),
                  (n * 2 + 1, ADDRESS.format(team, name.replace(" ", "-")), fetched, 200, html)]
    for comp, members in ((1, list(CLUBS)[:3]), (2, list(CLUBS)[2:]), (3, [])):
        rows = "".join(f"<tr><td data-stat='team'><a href='/en/squads/{t}/'>{CLUBS[t]}</a></td></tr>" for t in members)
        pages.append((100 + comp, f"comp{comp}", dt.datetime(2026, 1, 1), 200, f"<table><tr><th>Squad</th></tr>{rows}</table>"))

    manifest = [(i, n, t, ADDRESS.format(t, n.replace(" ", "-"))) for i, (t, n) in enumerate([*CLUBS.items(), *list(CLUBS.items())[:1]])]
    manifest += [(50, "Twice", "0000000a", "u"), (51, "Twice", "0000000b", "u"), (52, "Club 12 ", None, ADDRESS.format("0000000c", "Club-12"))]
    injuries = []
    for i in range(260):
        begin = START + DAY * rng.randrange(200)
        until = rng.choice([str(begin + DAY * rng.randrange(-1, 25)), str(begin + DAY * rng.randrange(25)), ""])
        injuries.append((i, rng.choice(NAMES) + rng.choice(["", " "]), rng.choice([None, None, f"/en/players/{rng.randrange(12) + 100:08x}/"]),
                         rng.choice([*CLUBS.values(), "Twice", "Nowhere"]), "L", rng.choice(["2025-2026", "25/26", "2024-2025"]), "knee",
                         str(begin), until, rng.choice(["5", "", "1,234 days"]), "1"))
    injuries += [(300 + i, *r[1:]) for i, r in enumerate(injuries[::9])]
    comps = [(c, f"C{c}", "X", 1, "M", "2025-2026", f"comp{c}") for c in (1, 2, 3, 4)]
    for name, rows, schema in (("web_pages", pages, store.WEB_PAGES_SCHEMA), ("team_manifest", manifest, store.MANIFEST_SCHEMA),
                               ("injury_log", injuries, store.INJURY_SCHEMA), ("competitions", comps, store.COMPETITIONS_SCHEMA)):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, squads, matches, manifest, injuries


def minutes(standard):
    """Most minutes per player of one page."""
    out = {}
    for player, _, cells in standard:
        if player:
            number = int(cells[0].replace(",", "")) if cells[0].replace(",", "").isdigit() else None
            out[player] = max((x for x in (out.get(player), number) if x is not None), default=None)
    return out


def club_id(name):
    return {n: t for t, n in CLUBS.items()}.get(name.strip())


def player_of(record, injuries, squads):
    """(player id, source) of one record."""
    own = [r[2][-9:-1] for r in injuries if r[2] and (r[1].strip(), r[3]) == (record[1].strip(), record[3])]
    linked = [i for i, n, _ in sum(squads.get(club_id(record[3]), ([], [])), []) if i and n == record[1].strip()]
    if record[2]:
        return record[2][-9:-1], "url"
    ids = set(own + linked)
    return (ids.pop(), "name") if len(ids) == 1 else (None, "ambiguous" if ids else "unknown")


def distinct_records(injuries):
    """(line_no, player, club, season, from, until, days, record) of valid and invalid distinct records."""
    first = {}
    for r in sorted(injuries):
        first.setdefault(r[1:], r)
    day = dt.date.fromisoformat
    return [(r[0], r[1].strip(), r[3], "2025-2026" if r[5] == "25/26" else r[5], day(r[7]), day(r[8]) if r[8] else None,
             {"5": 5, "": None}.get(r[9], 1234), r) for r in first.values()]


def valid_records(injuries):
    return [r for r in distinct_records(injuries) if r[5] is None or r[5] >= r[4]]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_player_ids(spark, made_up):
    folder, squads, _, _, injuries = made_up
    expected = sorted(((r[0], *player_of(r, injuries, squads)) for r in injuries), key=str)
    assert rows(ia.injury_player_ids(spark, folder)) == expected
    assert {r[2] for r in expected} == {"url", "name", "ambiguous", "unknown"}


def test_profiles(spark, made_up):
    folder, squads, *_ = made_up
    found = {(r.url.split("/")[5], r.player_id): (r.player_name, r.n_tables, r.stats) for r in ia.player_season_profile(spark, folder).collect()}
    expected = {}
    for team, (standard, shooting) in squads.items():
        for player in {r[0] for r in standard} - {None}:
            own, shots = ([r for r in part if r[0] == player] for part in (standard, shooting))
            stats = {"stats_standard/Unnamed: 0_level_0_Player": own[0][1], "stats_standard/Playing Time_Min": own[0][2][0],
                     "stats_standard/Playing Time_Gls": str(own[0][2][1])}
            if shots:
                stats |= {"shots/Player": shots[0][1], "shots/Sh": str(shots[0][2][0]), "shots/SoT": shots[0][2][1]}
            expected[team, player] = (min(r[1] for r in own + shots), 1 + bool(shots), {k: v for k, v in stats.items() if v not in ("", "NaN")})
    assert found == expected


def test_minutes_next_to_injuries(spark, made_up):
    folder, squads, _, _, injuries = made_up
    played, hurt = defaultdict(list), defaultdict(list)
    for standard, _ in squads.values():
        for player, number in minutes(standard).items():
            played[player].append(number)
    for r in distinct_records(injuries):
        hurt[player_of(r[7], injuries, squads)[0]].append(r[6])

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    hurt.pop(None, None)
    assert rows(ia.player_minutes_vs_injuries(spark, folder)) == sorted(
        ((p, total(played.get(p, [])), len(hurt.get(p, [])), total(hurt.get(p, []))) for p in played.keys() | hurt.keys()), key=str)


def test_spells(spark, made_up):
    folder, squads, _, _, injuries = made_up
    own = defaultdict(list)
    for r in valid_records(injuries):
        own[player_of(r[7], injuries, squads)[0]].append([r[4], r[5] or dt.date.max, 1])
    own.pop(None, None)
    expected = []
    for player, spells in own.items():
        merged = True
        while merged:       # join any two that overlap until none do
            merged = False
            for a in spells:
                for b in spells:
                    if a is not b and a[0] <= b[0] <= a[1] and not merged:
                        a[1], a[2], merged = max(a[1], b[1]), a[2] + b[2], True
                        spells = [s for s in spells if s is not b]
        expected += [(player, a, None if b == dt.date.max else b, n, None if b == dt.date.max else (b - a).days) for a, b, n in spells]
    assert rows(ia.absence_spells(spark, folder)) == sorted(expected, key=str)


def test_players_out_on_match_days(spark, made_up):
    folder, _, matches, manifest, injuries = made_up
    expected = []
    for line, name, team, url in manifest:
        for pos, (day, _, result) in enumerate(matches.get(url.split("/")[5], []) if "/" in url else []):
            out = {r[1] for r in valid_records(injuries) if club_id(r[2]) == team and r[4] <= day and (r[5] is None or day < r[5])}
            expected.append((line, pos, team, day, result, len(out) if team else None))
    assert rows(ia.match_day_absences(spark, folder)) == sorted(expected, key=str)


def test_matches_before_injuries(spark, made_up):
    folder, _, matches, _, injuries = made_up
    expected = []
    for r in valid_records(injuries):
        days = [d for d, _ in {m[:2] for m in matches.get(club_id(r[2]), [])}]
        if days and min(days) <= r[4] <= max(days):
            expected.append((r[0], club_id(r[2]), r[4], sum(0 <= (r[4] - d).days < 28 for d in days), min((r[4] - d).days for d in days if d <= r[4])))
    assert rows(ia.fixture_load_before_injury(spark, folder)) == sorted(expected, key=str)


def test_rates_of_competitions(spark, made_up):
    folder, squads, _, _, injuries = made_up
    expected = []
    for comp, members in ((1, list(CLUBS)[:3]), (2, list(CLUBS)[2:]), (3, []), (4, [])):
        total = {t: sum(m or 0 for m in minutes(squads[t][0]).values()) for t in members}
        clubs = [t for t in members if total[t]]
        n = sum(r[3] == "2025-2026" and r[4] <= dt.date(2025, 12, 1 + list(CLUBS).index(t)) for t in clubs
                for r in valid_records(injuries) if club_id(r[2]) == t)
        hours = sum(total.values()) / 60
        expected.append((comp, len(clubs), hours, n, pytest.approx(1000 * n / hours) if hours else None))
    assert sorted(map(tuple, ia.injury_rate_per_competition(spark, folder).collect())) == expected
