"""Link operators: squad, opponent and player links from ``data-stat`` cells.

All work happens on the ``page.cells`` array of a read page.  Per-page maps
(a league page's name -> id map) are built inside the row with higher-order
functions, so a page's standings can be matched against its own links
without a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchtables.functions.text import PLAYER_ID_PATTERN, TEAM_ID_PATTERN, first_id


def team_cells(page: Column) -> Column:
    """``td data-stat="team"`` cells outside comments, in document order."""
    return F.filter(page.cells, lambda c: c.comment_pos.isNull() & (c.stat == "team")
                    & (c.tag == "td"))


def squad_links(page: Column) -> Column:
    """array<struct<cell_pos, text, href>>: each team cell's first squad anchor.

    ``cell_pos`` is the cell's position among all team cells; cells without
    an anchor whose href contains ``/en/squads`` are left out.
    """
    firsts = F.transform(team_cells(page), lambda c, i: F.struct(
        i.alias("cell_pos"),
        F.get(F.filter(c.anchors, lambda a: F.contains(a.href, F.lit("/en/squads"))), 0)
        .alias("a")))
    kept = F.filter(firsts, lambda x: x.a.isNotNull())
    return F.transform(kept, lambda x: F.struct(
        x.cell_pos.alias("cell_pos"), x.a.text.alias("text"), x.a.href.alias("href")))


def valid_squad_links(page: Column) -> Column:
    """array<struct<cell_pos, text, team_id>>: links with a well-formed id and a name."""
    with_id = F.transform(squad_links(page), lambda x: F.struct(
        x.cell_pos.alias("cell_pos"), x.text.alias("text"),
        first_id(x.href, TEAM_ID_PATTERN).alias("team_id")))
    return F.filter(with_id, lambda x: x.team_id.isNotNull() & (x.text != ""))


def name_to_id(page: Column) -> Column:
    """array<struct<team_name, team_id, first_pos>>: the page's name -> id map.

    The last valid link of a name gives its id (so a stale id earlier on the
    page is replaced); the first gives its position.
    """
    valid = valid_squad_links(page)
    names = F.array_distinct(F.transform(valid, lambda x: x.text))

    def entry(name):
        same = F.filter(valid, lambda x: x.text == name)
        return F.struct(name.alias("team_name"),
                        F.get(same, F.size(same) - 1).team_id.alias("team_id"),
                        F.get(same, 0).cell_pos.alias("first_pos"))

    return F.transform(names, entry)


def lookup_id(id_map: Column, name: Column) -> Column:
    """Team id of ``name`` in a page's name -> id map; NULL on a miss."""
    return F.get(F.filter(id_map, lambda e: e.team_name == name), 0).team_id


def opponent_links(page: Column) -> Column:
    """array<struct<opponent, opponent_id>> from ``td data-stat="opponent"`` cells.

    Visible or commented cells count; the cell's first anchor must point at a
    club page with a well-formed id.
    """
    cells = F.filter(page.cells, lambda c: (c.stat == "opponent") & (c.tag == "td"))
    firsts = F.transform(cells, lambda c: F.get(c.anchors, 0))
    pairs = F.transform(firsts, lambda a: F.struct(
        a.text.alias("opponent"), first_id(a.href, TEAM_ID_PATTERN).alias("opponent_id")))
    return F.filter(pairs, lambda p: p.opponent_id.isNotNull())


def player_links(page: Column) -> Column:
    """array<struct<table_id, player_id, player_name>> from player cells in tables.

    ``th`` or ``td`` cells with ``data-stat="player"`` inside a table,
    visible or commented, whose first anchor points at a player page.
    """
    cells = F.filter(page.cells, lambda c: (c.stat == "player") & c.in_table)
    rows = F.transform(cells, lambda c: F.struct(
        c.table_id.alias("table_id"),
        first_id(F.get(c.anchors, 0).href, PLAYER_ID_PATTERN).alias("player_id"),
        F.get(c.anchors, 0).text.alias("player_name")))
    return F.filter(rows, lambda r: r.player_id.isNotNull())
