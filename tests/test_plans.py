"""Physical-plan checks for the scale-sensitive queries."""

from __future__ import annotations

from pitwall.operators.dashboards import dashboard_cube
from pitwall.operators.league import player_round_scores, round_leaderboard, season_standings
from pitwall.operators.scoring import extended_facts
from pitwall.plans.league import League


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_and_never_pairs_rows(spark, small):
    plan = _plan(League(spark, small).facts)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


def test_picks_are_scored_with_broadcast_joins_and_pruned_columns(spark, small):
    lg = League(spark, small)
    plan = _plan(lg.scored)
    assert plan.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
    scan = [line for line in plan.splitlines() if "pick_sheets" in line and "ReadSchema" in line]
    assert scan and all("submitted_at" not in line for line in scan)


def test_ranked_tables_score_the_picks_once(spark, small):
    """Ranks come from written totals, so no plan that ranks them scans the picks again."""
    scored = League(spark, small).scored
    assert "pick_sheets" in _plan(player_round_scores(scored))
    for ranked in (season_standings(scored), round_leaderboard(player_round_scores(scored))):
        assert "pick_sheets" not in _plan(ranked)


def test_standings_windows_never_cover_a_whole_season_of_picks(spark, small):
    plan = _plan(League(spark, small).facts)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        per_player = spec.startswith("season#") and "name#" in spec.split(",")[1]
        # Ranks are windows over score histograms: they sum the count column n, one row per score.
        over_histogram = line.split("Window [", 1)[1].startswith("sum(n#")
        assert per_player or over_histogram, line


def test_picks_of_a_large_league_are_shuffled_once_and_never_joined_to_standings(spark, small):
    plan = _plan(extended_facts(League(spark, small).scored, broadcast_keys=0))
    by_player = [line for line in plan.splitlines() if ", name#" in line]
    assert sum("Exchange hashpartitioning" in line for line in by_player) == 1
    assert not any("SortMergeJoin" in line for line in by_player)


def test_picks_are_not_repeated_for_every_total_of_the_dashboards(spark, small):
    plan = _plan(dashboard_cube(League(spark, small).scored))
    assert "pick_sheets" in plan and "Expand" not in plan
