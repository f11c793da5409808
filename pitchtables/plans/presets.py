"""Table presets: where each kind of table lives on a page and which labels to show."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Preset:
    """How to find and project one kind of table.

    ``table_id`` is the id carried by the commented copy of the table (a
    string, or a Column for ids that depend on the row, as league standings'
    ids do); ``keywords`` select the first visible table whose header
    contains any of them; ``labels`` are the flattened labels shown as
    columns (everything else goes to ``extra``); ``comment_marker`` is a
    substring every matching comment contains, so the reader can skip the
    others.
    """

    name: str
    table_id: str | None
    keywords: tuple[str, ...]
    labels: tuple[str, ...]
    comment_marker: str

    def marker_id(self) -> Column:
        return F.lit(self.table_id)


# Match-log labels in page order.
MATCH_LABELS = (
    "Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent",
    "xG", "xGA", "Poss", "Attendance", "Captain", "Formation", "Opp Formation", "Referee",
    "Match Report", "Notes",
)

# Standard player table labels after flattening its two header rows.
PLAYER_LABELS = (
    "Unnamed: 0_level_0_Player", "Unnamed: 1_level_0_Nation", "Unnamed: 2_level_0_Pos",
    "Unnamed: 3_level_0_Age", "Playing Time_MP", "Playing Time_Starts", "Playing Time_Min",
    "Playing Time_90s", "Performance_Gls", "Performance_Ast", "Performance_G+A",
    "Performance_G-PK", "Performance_PK", "Performance_PKatt", "Performance_CrdY",
    "Performance_CrdR", "Per 90 Minutes_Gls", "Per 90 Minutes_Ast",
)

# League standings labels in page order.
LEAGUE_LABELS = (
    "Rk", "Squad", "MP", "W", "D", "L", "GF", "GA", "GD", "Pts", "Pts/MP", "xG", "xGA",
    "xGD", "xGD/90", "Attendance", "Top Team Scorer", "Goalkeeper", "Notes",
)

MATCH = Preset(
    name="match", table_id="matchlogs_for",
    keywords=("Date", "Comp", "Round", "Venue", "Result"),
    labels=MATCH_LABELS, comment_marker='id="matchlogs_for"')

# The player keywords also hit a visible match log or possession table (``Pos``
# is inside ``Poss``), whose labels then fill the match-log columns.
PLAYER = Preset(
    name="player", table_id="stats_standard",
    keywords=("Player", "Nation", "Pos", "Age", "Starts"),
    labels=PLAYER_LABELS + MATCH_LABELS, comment_marker='id="stats_standard"')

LEAGUE = Preset(
    name="league", table_id=None,
    keywords=("Rk", "Squad", "Attendance", "Top Team Scorer", "Goalkeeper"),
    labels=LEAGUE_LABELS, comment_marker='id="results')


def own_preset(table_id: str, keywords: tuple[str, ...]) -> Preset:
    """Any other table: found by its id or header keywords, all its cells kept in one map."""
    return Preset(name=table_id, table_id=table_id, keywords=tuple(keywords), labels=(),
                  comment_marker=f'id="{table_id}"')


def league_table_id(season: Column, comp_id: Column) -> Column:
    """Standings id of a competition: ``results<season><comp_id>1_overall``."""
    return F.concat(F.lit("results"), season, comp_id.cast("string"), F.lit("1_overall"))
