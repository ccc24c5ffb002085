"""Scoring and standings on a small hand-built league, and properties on landed data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators import scoring as scoring_ops
from pitwall.operators.flatten import RESULT_DDL, SPRINT_DDL
from pitwall.operators.scoring import basic_facts, extended_facts, facts_of_picks, score_picks
from pitwall.plans.league import League

D = dt.date(2025, 3, 1)

# Made-up league: two races, three drivers, three players.
SCORING = [(1, 25, 8, 1), (2, 18, 7, 0), (3, 15, 6, 0), (21, 0, 0, 0)]
RESULTS = [
    # race, round, driver, position, fastest-lap rank, grid
    ("A", 1, "Ada", 1, 2, 2), ("A", 1, "Bé", 2, 1, 1), ("A", 1, "Cy", 3, None, 0),
    ("B", 2, "Bé", 1, 1, 3), ("B", 2, "Ada", 2, 2, 1), ("B", 2, "Cy", 4, 3, 2),
]
SPRINT = [("B", 2, "Bé", 2), ("B", 2, "Ada", 1), ("B", 2, "Cy", 3)]
PICKS = [("p1", "A", "Ada"), ("p1", "B", "Bé"), ("p1", "G", "Ada"), ("p2", "A", "Ada"),
         ("p2", "B", "Ada"), ("p2", "B", "Cy"), ("p3", "A", "Cy"), ("p3", "B", "Be")]

# name, race, driver -> round, expected, gp, sprint, fastest lap, total, variance, W1, W2, W3, W4
EXPECTED = {
    ("p1", "A", "Ada"): (1, 18, 25, None, 0, 25, 7, 25, 3, 1, 19.333333),
    ("p1", "B", "Bé"): (2, 15, 25, 7, 1, 33, 18, 58, 1, 1, 19.333333),
    ("p1", "G", "Ada"): (None, None, None, None, None, 0, 0, 58, 7, 1, 19.333333),
    ("p2", "A", "Ada"): (1, 18, 25, None, 0, 25, 7, 25, 3, 1, 19.0),
    ("p2", "B", "Ada"): (2, 25, 18, 8, 0, 26, 1, 57, 2, 2, 19.0),
    ("p2", "B", "Cy"): (2, 18, None, 6, 0, 6, -12, 57, 6, 3, 19.0),
    ("p3", "A", "Cy"): (1, None, 15, None, None, 15, 15, 15, 5, 3, 7.5),
    ("p3", "B", "Be"): (None, None, None, None, None, 0, 0, 15, 7, 1, 7.5),
}


def _league(spark, remap_grid=None):
    results = spark.createDataFrame(
        [(race, D, 2025, rnd, pos, 0, fl, drv, drv.lower(), "T", "t",
          (remap_grid if (grid == 0 and remap_grid) else grid), "Finished", 2025)
         for race, rnd, drv, pos, fl, grid in RESULTS], RESULT_DDL)
    sprint = spark.createDataFrame(
        [(race, D, 2025, rnd, pos, 0, drv, drv.lower(), "T", "t", 1, "Finished", 2025)
         for race, rnd, drv, pos in SPRINT], SPRINT_DDL)
    picks = spark.createDataFrame([(2025, "1", n, D, r, d) for n, r, d in PICKS],
                                  "season INT, sheet STRING, name STRING, race_date DATE, race_name STRING, "
                                  "driver STRING")
    scoring = spark.createDataFrame(SCORING, "position INT, gp INT, sprint INT, fastest_lap INT")
    return picks, results, sprint, scoring


@pytest.mark.parametrize("broadcast_keys", [1_000_000, 0])
def test_worked_example(spark, broadcast_keys):
    facts = extended_facts(score_picks(*_league(spark)), broadcast_keys=broadcast_keys)
    rows = facts.collect()
    assert len(rows) == len(PICKS)
    for r in rows:
        exp = EXPECTED[(r["name"], r["race_name"], r["driver"])]
        got = (r["round_number"], r["expected_points"], r["gp_points"], r["sprint_points"],
               r["fastest_lap_points"], r["total_points"], r["points_variance"], r["cumulative_points"],
               r["rank_best_week"], r["rank_individual_gp"])
        assert got == exp[:10], (r["name"], r["race_name"], r["driver"])
        assert r["avg_individual_points_gp"] == pytest.approx(exp[10], abs=1e-6)


def test_pit_lane_grid_remap_changes_expected_points(spark):
    facts = extended_facts(score_picks(*_league(spark, remap_grid=21)))
    row = facts.where((F.col("name") == "p3") & (F.col("race_name") == "A")).first()
    assert row["grid"] == 21 and row["expected_points"] == 0


def test_basic_facts_keep_duplicates_and_unmatched(spark):
    picks, results, sprint, scoring = _league(spark)
    doubled = picks.unionByName(picks.where(F.col("name") == "p1"))
    facts = basic_facts(score_picks(doubled, results, sprint, scoring))
    assert facts.count() == len(PICKS) + 3
    unmatched = facts.where(F.col("round_number").isNull())
    assert unmatched.where(F.col("total_points") != 0).count() == 0


def test_duplicate_results_row_multiplies_the_pick(spark):
    picks, results, sprint, scoring = _league(spark)
    twice = results.unionByName(results.where((F.col("race_name") == "A") & (F.col("driver") == "Cy")))
    facts = basic_facts(score_picks(picks, twice, sprint, scoring))
    assert facts.where((F.col("name") == "p3") & (F.col("race_name") == "A")).count() == 2


def test_histogram_ranks_and_running_totals_match_window_functions(spark, small):
    facts = League(spark, small).facts.cache()
    season = Window.partitionBy("season").orderBy(F.desc("total_points"))
    by_round = Window.partitionBy("season", "round_number").orderBy(F.desc("total_points"))
    running = (Window.partitionBy("season", "name").orderBy(F.asc_nulls_last("round_number"))
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    player = Window.partitionBy("season", "name")
    checked = facts.select(
        (F.col("rank_best_week") == F.rank().over(season)).alias("w2"),
        (F.col("rank_individual_gp") == F.rank().over(by_round)).alias("w3"),
        (F.col("cumulative_points") == F.sum("total_points").over(running)).alias("w1"),
        (F.abs(F.col("avg_individual_points_gp") - F.avg("total_points").over(player)) < 1e-9).alias("w4"))
    bad = checked.where(~(F.col("w1") & F.col("w2") & F.col("w3") & F.col("w4"))).count()
    assert bad == 0
    # A player's last running total is their season sum.
    last = facts.groupBy("season", "name").agg(F.max("cumulative_points").alias("m"),
                                               F.sum("total_points").alias("s"))
    assert last.where(F.col("m") != F.col("s")).count() == 0
    facts.unpersist()


def test_one_fact_row_per_pick_when_result_keys_are_unique(spark, small):
    lg = League(spark, small)
    dup_keys = lg.results.groupBy("season", "driver", "race_name").count().where("count > 1").count()
    dup_sprint = lg.sprint.groupBy("season", "driver", "race_name").count().where("count > 1").count()
    assert dup_keys == 0 and dup_sprint == 0
    assert lg.facts.count() == lg.picks.count()


def test_salting_hot_standings_keys_changes_nothing(spark, small):
    lg = League(spark, small)
    plain = extended_facts(lg.scored)
    salted = extended_facts(lg.scored, hot_key_rows=1, broadcast_keys=0)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_identical_picks_of_one_hot_key_are_spread_over_salts(spark):
    picks, results, sprint, scoring = _league(spark)
    # Made-up hot player: 40 identical picks in one round.
    hot = picks.where((F.col("name") == "p1") & (F.col("race_name") == "A"))
    for _ in range(6):
        hot = hot.unionByName(hot)
    many = picks.unionByName(hot.limit(40))
    facts = extended_facts(score_picks(many, results, sprint, scoring), hot_key_rows=4, broadcast_keys=0)
    p1 = facts.where((F.col("name") == "p1") & (F.col("race_name") == "A"))
    assert p1.count() == 41
    assert {r["cumulative_points"] for r in p1.collect()} == {41 * 25}


@pytest.mark.parametrize("limits", [{}, {"max_choices": 1}, {"hot_key_rows": 2}])
def test_choices_scored_once_give_the_facts_of_every_pick(spark, limits):
    picks, results, sprint, scoring = _league(spark)
    # Made-up gaps and repeats: picks without a player, driver or race, a repeated pick and a repeated results row.
    odd = spark.createDataFrame([(2025, "1", n, D, r, d) for n, r, d in [
        (None, "A", "Ada"), ("p1", None, "Ada"), ("p1", "A", None), (None, None, None), ("p1", "A", "Ada")]], picks.schema)
    picks, results = picks.union(odd), results.union(results.where("race_name = 'A' and driver = 'Ada'"))
    found = facts_of_picks(picks, results, sprint, scoring, broadcast_keys=0, **limits)
    want = extended_facts(score_picks(picks, results, sprint, scoring))
    assert found.count() == want.count() == len(PICKS) + 5 + 4
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_the_shuffle_by_player_carries_no_columns_of_results(spark):
    plan = facts_of_picks(*_league(spark), broadcast_keys=0)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [k for k, line in enumerate(plan) if "Exchange hashpartitioning(season#" in line and ", name#" in line]
    assert len(shuffles) == 1
    shuffled = plan[shuffles[0] + 1]
    assert "Project [" in shuffled and "outcome#" in shuffled
    assert "driver" not in shuffled and "constructor" not in shuffled


def test_the_tasks_that_work_out_standings_follow_the_number_of_picks(spark, monkeypatch):
    monkeypatch.setattr(scoring_ops, "PICKS_PER_TASK", 1)
    facts = facts_of_picks(*_league(spark), broadcast_keys=0)
    assert facts.rdd.getNumPartitions() == len(PICKS) > spark.sparkContext.defaultParallelism


def test_standings_are_sorted_by_a_hash_before_the_name(spark):
    plan = facts_of_picks(*_league(spark), broadcast_keys=0)._jdf.queryExecution().executedPlan().toString().splitlines()
    window = next(k for k, line in enumerate(plan) if "Window [" in line)
    keys = plan[window + 1].split("Sort [")[1].split(", ")
    assert keys[0].startswith("season#") and keys[1].startswith("_w") and keys[2].startswith("name#")
