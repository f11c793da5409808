"""Connected components against a brute-force union-find; injury typing cases."""

import random

from pitchtables.operators.graph import connected_ids
from pitchtables.operators.injuries import typed_injuries, with_team_ids
from pitchtables.sources.store import INJURY_SCHEMA, MANIFEST_SCHEMA


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_name = {}
    for name, tid in pairs:
        find(tid)
        by_name.setdefault(name, []).append(tid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for tid in parent:
        groups.setdefault(find(tid), []).append(tid)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    pairs = [(f"n{rng.randrange(40)}", f"{rng.randrange(120):08x}") for _ in range(150)]
    pairs += [("chain", f"{i:08x}") for i in (200, 201)] + [("chain2", f"{i:08x}") for i in (201, 202)]
    df = spark.createDataFrame(pairs, "name string, team_id string")
    got = {r.team_id: (r.group_id, r.group_size) for r in connected_ids(df).collect()}
    assert got == brute_force(pairs)


def test_typed_injury_fields(spark):
    # made-up injury lines covering each accepted and rejected format
    rows = [(1, " Ann ", "https://stats.example/en/players/0a1b2c3d/", "Club", " LEAGUE ", "21/22",
             "Knee ", "2021-08-01", "05/09/2021", "1,234 days", "-"),
            (2, "Bo", None, "Club", None, "2021-2022", "Ankle", "Sep 3, 2021", "", "?", "3"),
            (3, "Cy", None, "Club", "L", "2021-2022", "Ankle", "31/02/2021", "2021-01-01", "n/a", ""),
            (4, "Di", None, "Club", "L", "2021-2022", "Ankle", "2021-05-05", "2021-05-01", "4", "1")]
    df = spark.createDataFrame(rows, INJURY_SCHEMA)
    got = {r.line_no: r for r in typed_injuries(df).collect()}
    assert (got[1].player_name, got[1].player_id, got[1].league, got[1].season) == (
        "Ann", "0a1b2c3d", "LEAGUE", "2021-2022")
    assert (str(got[1].date_until), got[1].days_missed, got[1].games_missed, got[1].valid) == (
        "2021-09-05", 1234, None, True)
    assert (str(got[2].date_from), got[2].date_until, got[2].days_missed, got[2].valid) == (
        "2021-09-03", None, None, True)
    assert got[3].date_from is None and got[3].valid is False
    assert got[4].valid is False


def test_club_ids_from_trimmed_names_and_ambiguity(spark):
    manifest = spark.createDataFrame([(1, " A ", "aaaaaaaa", "u1"), (2, "A", "aaaaaaaa", "u1"),
                                      (3, "B", "bbbbbbbb", "u2"), (4, "B", "cccccccc", "u3"),
                                      (5, "C", None, "u4")], MANIFEST_SCHEMA)
    log = spark.createDataFrame([(i, "p", None, name, None, "s", "i", "2020-01-01", None, None, None)
                                 for i, name in enumerate(["A", "B ", "C", "D", "a"])],
                                INJURY_SCHEMA)
    got = {r.line_no: (r.team_id, r.ambiguous) for r in with_team_ids(log, manifest).collect()}
    assert got == {0: ("aaaaaaaa", False), 1: (None, True), 2: (None, False), 3: (None, False),
                   4: (None, False)}
