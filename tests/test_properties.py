"""Property tests: rendered tables read back exactly; results do not depend on partitioning."""

import html as htmlmod
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchtables.functions.html_reader import read_page
from pitchtables.plans import dataset as ds

WORD = st.text(alphabet="abcXYZ019 &<>\"'é-", min_size=0, max_size=8)


def normalise(text):
    return " ".join(text.split())


@st.composite
def tables(draw):
    n_cols = draw(st.integers(1, 5))
    header = [draw(WORD.filter(lambda w: w.strip() != "")) for _ in range(n_cols)]
    rows = draw(st.lists(st.lists(WORD, min_size=n_cols, max_size=n_cols), min_size=1, max_size=6))
    return header, rows


def render(header, rows, thead, close_cells, comment):
    end_cell = "</td>" if close_cells else ""
    end_row = "</tr>" if close_cells else ""
    head = "<tr>" + "".join(f"<th>{htmlmod.escape(h)}</th>" for h in header) + "</tr>"
    if thead:
        head = f"<thead>{head}</thead>"
    body = "".join("<tr>" + "".join(f"<td> {htmlmod.escape(c)} {end_cell}" for c in r) + end_row
                   for r in rows)
    table = f'<table id="t">{head}<tbody>{body}</tbody></table>'
    return f"<div><!-- {table} --></div>" if comment else f"<div>{table}</div>"


@settings(max_examples=150, deadline=None)
@given(tables(), st.booleans(), st.booleans(), st.booleans())
def test_rendered_tables_read_back(table, thead, close_cells, comment):
    header, rows = table
    found = read_page(render(header, rows, thead, close_cells, comment))[0]
    assert len(found) == 1
    comment_pos, pos, table_id, cols, got_rows = found[0][:5]
    assert (comment_pos, pos, table_id) == ((0 if comment else None), 0, "t")
    assert cols == [[normalise(h)] for h in header]
    assert got_rows == [[normalise(c) for c in r] for r in rows]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = sorted(tuple(r) for r in ds.match_log(spark, small_dir).drop("extra").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in ds.match_log(spark, small_dir).drop("extra").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again and len(base) > 0


def test_team_form_matches_a_count_in_python(spark, small_dir):
    import re

    rows = ds.all_matches(spark, small_dir).select("line_no", "Result", "GF", "GA").collect()
    want = {}
    for r in rows:
        if r.Result not in ("W", "D", "L"):
            continue
        rec = want.setdefault(r.line_no, [0, 0, 0, 0, 0, 0])
        rec[0] += 1
        rec[1 + "WDL".index(r.Result)] += 1
        for i, cell in ((4, r.GF), (5, r.GA)):
            m = re.match(r"\s*([0-9]+)", cell or "")
            rec[i] += int(m.group(1)) if m else 0
    got = {r.line_no: [r.played, r.won, r.drawn, r.lost, r.goals_for, r.goals_against]
           for r in ds.team_form_from_match_logs(spark, small_dir).collect()}
    assert got == want
    assert all(r.points == 3 * r.won + r.drawn
               for r in ds.team_form_from_match_logs(spark, small_dir).collect())


def test_club_log_totals_match_a_count_in_python(spark, small_dir):
    import re

    from pitchtables.sources.store import web_pages

    rows = ds.union_by_name(spark, small_dir).select("url", "Comp", "Result", "GF", "GA").collect()
    want = {}
    for r in rows:
        m = re.search(r"/en/squads/([0-9a-f]{8})/", r.url)
        if not m or r.Comp is None or r.Result not in ("W", "D", "L"):
            continue
        rec = want.setdefault((m.group(1), r.Comp), [0, 0, 0, 0])
        rec[0] += 1
        rec[1] += {"W": 3, "D": 1, "L": 0}[r.Result]
        for i, cell in ((2, r.GF), (3, r.GA)):
            g = re.match(r"\s*([0-9]+)", cell or "")
            rec[i] += int(g.group(1)) if g else 0
    pages = web_pages(spark, os.path.join(small_dir, "web_pages.parquet"))
    got = {(r.team_id, r.comp): [r.mp_log, r.pts_log, r.gf_log, r.ga_log]
           for r in ds.club_log_totals(pages).collect()}
    assert got == want


def test_locate_matches_the_rules_applied_in_python(spark):
    import random

    from conftest import pages_df
    from pyspark.sql import functions as F

    from pitchtables.functions.html_reader import read_page
    from pitchtables.plans.presets import MATCH
    from pitchtables.plans.teams import read_and_locate

    # made-up pages mixing decoys, marker variants, hidden tables and scripts
    rng = random.Random(11)
    headers = [["Key", "Value"], ["Poss"], ["Date", "Result"], ["Player", "Round"], ["x", "y"]]
    ids = ['id="matchlogs_for"', 'id="matchlogs_for_2"', "id='matchlogs_for'",
           'data-id="matchlogs_for"', 'id="other"', ""]

    def table(attr=""):
        head = "".join(f"<th>{h}</th>" for h in rng.choice(headers))
        return f"<table {attr}><tr>{head}</tr><tr><td>{rng.randint(0, 9)}</td></tr></table>"

    pages = []
    for pid in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            kind = rng.randrange(5)
            if kind == 0:
                parts.append(table())
            elif kind == 1:
                parts.append(f"<!-- {table(rng.choice(ids))} -->")
            elif kind == 2:
                parts.append(f"<!-- {rng.choice(ids)} no table -->")
            elif kind == 3:
                parts.append(f'<div style="display:none">{table()}</div>')
            else:
                parts.append('<script>var s = "<!-- id=\\"matchlogs_for\\" <table>";</script>')
        pages.append((pid, "https://stats.example/x", "<html>" + "".join(parts) + "</html>"))

    def python_rule(html):
        tables, comments, _ = read_page(html, stats=())
        for t in tables:
            if t[0] is not None and t[1] == 0 and 'id="matchlogs_for"' in comments[t[0]]:
                return ("comment", t[0], t[1])
        for t in tables:
            if t[0] is None and any(k in (text or "") for col in t[3] for text in col
                                    for k in MATCH.keywords):
                return ("columns", None, t[1])
        return (None, None, None)

    found = read_and_locate(pages_df(spark, pages), MATCH).select(
        "page_id", "located_by",
        F.when(F.col("located_by") == "comment", F.col("located.comment_pos")).alias("c"),
        F.col("located.table_pos").alias("t")).collect()
    got = {r.page_id: (r.located_by, r.c, r.t) for r in found}
    assert got == {pid: python_rule(html) for pid, _, html in pages}
