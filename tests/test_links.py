"""Squad-link extraction and the per-page name -> id map."""

from conftest import pages_df
from pyspark.sql import functions as F

from pitchtables.functions.pages import page_reader
from pitchtables.operators.links import name_to_id, opponent_links, player_links, squad_links

# pages in these tests are made up for the cases they cover
LEAGUE = "https://stats.example/en/comps/1/2025-2026/x"


def read(spark, html):
    reader = page_reader(stats=("team", "opponent", "player"), comment_markers=None,
                         want_tables=False)
    return pages_df(spark, [(1, LEAGUE, html)]).select(reader(F.col("html")).alias("page"))


def test_only_td_team_cells_outside_comments_count(spark):
    html = ('<table><tr><th data-stat="team"><a href="/en/squads/aaaaaaaa/x">In th</a></th></tr>'
            '<tr><td data-stat="team"><a href="/en/x">no squad</a></td></tr>'
            '<tr><td data-stat="team"><a href="/en/squads/AAAAAAAA/x">Upper</a></td></tr>'
            '<tr><td data-stat="team"><a href="/en/squads/abc1234/x">Short</a></td></tr>'
            '<tr><td data-stat="team"><a href="/en/squads/bbbbbbbb/x"> </a></td></tr>'
            '<tr><td data-stat="team"><a href="/en/squads/cccccccc/x">Good</a></td></tr></table>'
            '<!-- <table><tr><td data-stat="team"><a href="/en/squads/dddddddd/x">Hidden</a>'
            '</td></tr></table> -->')
    page = read(spark, html)
    links = page.select(F.explode(squad_links(F.col("page"))).alias("l")).select("l.*").collect()
    assert [(r.cell_pos, r.text) for r in links] == [(1, "Upper"), (2, "Short"), (3, ""), (4, "Good")]
    ids = page.select(F.explode(name_to_id(F.col("page"))).alias("e")).select("e.*").collect()
    assert [(r.team_name, r.team_id, r.first_pos) for r in ids] == [("Good", "cccccccc", 4)]


def test_last_id_wins_first_position_kept(spark):
    html = ('<p><td data-stat="team"><a href="/en/squads/11111111/old/x">Club</a></td></p>'
            '<table><tr><td data-stat="team"><a href="/en/squads/22222222/x">Club</a></td></tr>'
            '</table>')
    ids = read(spark, html).select(F.explode(name_to_id(F.col("page"))).alias("e")) \
        .select("e.*").collect()
    assert [(r.team_name, r.team_id, r.first_pos) for r in ids] == [("Club", "22222222", 0)]


def test_opponent_and_player_links(spark):
    html = ('<table id="matchlogs_for"><tr><td data-stat="opponent">'
            '<a href="/en/squads/0a0a0a0a/x">Rival FC</a></td></tr></table>'
            '<!-- <table id="stats_standard"><tr><th data-stat="player">'
            '<a href="/en/players/12345678/">Ann Lee</a></th></tr></table> -->'
            '<td data-stat="player"><a href="/en/players/87654321/">Outside</a></td>')
    page = read(spark, html)
    opp = page.select(F.explode(opponent_links(F.col("page"))).alias("o")).select("o.*").collect()
    assert [(r.opponent, r.opponent_id) for r in opp] == [("Rival FC", "0a0a0a0a")]
    ply = page.select(F.explode(player_links(F.col("page"))).alias("p")).select("p.*").collect()
    assert [(r.table_id, r.player_id, r.player_name) for r in ply] == [
        ("stats_standard", "12345678", "Ann Lee")]
