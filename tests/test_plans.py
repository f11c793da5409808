"""Plan checks over the ready-made queries: one Python pass, no cross products."""

import re

import pytest

from pitchtables.plans import dataset as ds
from pitchtables.plans import injury_analysis as ia

QUERIES = [
    "html_tables", "html_comments", "table_from_comment", "table_by_columns", "table_locate",
    "table_catalog", "all_table_cells", "clean_table", "drop_empty_rows", "flatten_headers",
    "match_log", "player_stats", "union_by_name", "refetch_changes", "cell_links", "extract_id",
    "valid_links", "malformed_links", "team_ids", "opponent_links_query", "player_links_query",
    "team_name_id_conflicts", "all_matches", "all_players", "failed_teams", "row_counts",
    "label_discovery", "locate_method_counts", "infer_types", "match_result_check",
    "league_standings", "lookup_ids", "team_manifest_build", "manifest_vs_league_pages",
    "players_with_injuries", "team_form_from_match_logs", "standings_vs_match_logs",
    "page_scan", "page_status_report", "manifest_load", "injury_burden_per_club",
]


# Queries that read two different sets of pages (league pages and club pages)
# with two differently configured reads.
TWO_READS = {"standings_vs_match_logs"}


@pytest.mark.parametrize("name", QUERIES)
def test_plan_reads_pages_once_without_cross_products(spark, small_dir, name):
    plan = getattr(ds, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") <= (2 if name in TWO_READS else 1)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window \[.*\], \[\]", plan)


@pytest.mark.parametrize("name", ["absence_spells", "recurrent_injuries", "player_exposure_intervals"])
def test_pages_are_not_read_again_for_each_use_of_the_records(spark, small_dir, name):
    plan = getattr(ia, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan
