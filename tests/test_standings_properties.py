"""Standings columns on generated leagues match a plain-Python definition, including NULL names and rounds."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators.scoring import EXTENDED_COLUMNS, extended_facts

SCORED_DDL = ("season INT, name STRING, race_date DATE, race_year INT, race_name STRING, round_number INT, "
              "driver STRING, driver_id STRING, constructor STRING, constructor_id STRING, grid INT, "
              "expected_points INT, gp_position INT, sprint_position INT, fastest_lap_rank INT, gp_points INT, "
              "sprint_points INT, fastest_lap_points INT, total_points INT, points_variance INT")

# Generated picks: a few seasons, players (some NULL), rounds (some NULL) and small scores with many ties.
PICK = st.tuples(st.sampled_from([2024, 2025]), st.sampled_from(["a", "b", "c", None]),
                 st.sampled_from([1, 2, 3, None]), st.integers(min_value=0, max_value=6))


def _expected(rows):
    out = []
    for season, name, rnd, total in rows:
        same = [r for r in rows if r[0] == season]
        player = [r for r in same if r[1] == name]
        if rnd is None:
            cumulative = sum(r[3] for r in player)
        else:
            cumulative = sum(r[3] for r in player if r[2] is not None and r[2] <= rnd)
        best_week = 1 + sum(1 for r in same if r[3] > total)
        in_round = [r for r in same if r[2] == rnd]
        gp_rank = 1 + sum(1 for r in in_round if r[3] > total)
        avg = sum(r[3] for r in player) / len(player)
        out.append((season, name, rnd, total, cumulative, best_week, gp_rank, round(avg, 9)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("broadcast_keys,hot_rows", [(1_000_000, 2_000_000), (0, 2)])
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(PICK, min_size=1, max_size=25))
def test_standings_match_definition(spark, rows, broadcast_keys, hot_rows):
    scored = spark.createDataFrame(
        [(s, n, None, s, "R", r, "D", None, None, None, None, None, None, None, None, None, None, None, t, t)
         for s, n, r, t in rows], SCORED_DDL)
    facts = extended_facts(scored, hot_key_rows=hot_rows, broadcast_keys=broadcast_keys)
    assert facts.columns == EXTENDED_COLUMNS
    got = sorted(((r["season"], r["name"], r["round_number"], r["total_points"], r["cumulative_points"],
                   r["rank_best_week"], r["rank_individual_gp"], round(r["avg_individual_points_gp"], 9))
                  for r in facts.collect()), key=repr)
    assert got == _expected(rows)


def test_definition_helper_counts_ties_and_null_rounds():
    rows = [(2025, "a", 1, 5), (2025, "a", None, 0), (2025, "b", 1, 5)]
    exp = {(r[1], r[2]): r for r in _expected(rows)}
    assert exp[("a", None)][4] == 5 and exp[("a", 1)][5] == 1 and exp[("a", None)][5] == 3
