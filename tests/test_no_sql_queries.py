"""Queries plain SQL cannot state, checked against brute force, stated guarantees or held-out accuracy."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pitwall.plans import queries
from pitwall.plans.league import League


@pytest.fixture(scope="module")
def league(spark, odd):
    return League(spark, odd)


def test_distinct_players_estimate_within_five_percent(spark, odd, league):
    got = {(r["season"], r["round_number"]): (r["players"], r["rows"])
           for r in queries.approx_distinct_players(spark, odd).collect()}
    exact = Counter()
    players = defaultdict(set)
    for r in league.picks.where(F.col("name").isNotNull()).select("season", "sheet", "name").collect():
        key = (r["season"], int(r["sheet"]))
        exact[key] += 1
        players[key].add(r["name"])
    assert set(got) == set(exact)
    for key, (est, rows) in got.items():
        assert rows == exact[key]
        assert abs(est - len(players[key])) <= 0.05 * len(players[key])


def test_total_quantiles_are_totals_with_ranks_close_to_target(spark, odd, league):
    from pitwall.operators.league import season_standings

    totals = defaultdict(list)
    for r in season_standings(league.facts).select("season", "total_points").collect():
        totals[r["season"]].append(r["total_points"])
    for r in queries.approx_player_total_quantiles(spark, odd).collect():
        values = sorted(totals[r["season"]])
        n = len(values)
        assert r["players"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r["season"], col)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_drivers_meet_the_sketch_guarantee(spark, odd, league):
    counts = defaultdict(Counter)
    for r in league.picks.where(F.col("driver").isNotNull()).select("season", "driver").collect():
        counts[r["season"]][r["driver"]] += 1
    got = {(r["season"], r["driver"]): r["picks"] for r in queries.approx_top_drivers(spark, odd).collect()}
    for season, c in counts.items():
        n = sum(c.values())
        for driver, true in c.items():
            if true >= 0.05 * n:
                assert (season, driver) in got
            if true < 0.04 * n:
                assert (season, driver) not in got
            if (season, driver) in got:
                assert true - 0.01 * n <= got[(season, driver)] <= true


def test_heavy_drivers_guarantee_holds_with_a_tiny_summary(spark):
    from pitwall.operators.sketches import heavy_drivers

    # Made-up picks: one very popular driver, a few common ones, a long tail.
    rows = [(2025, "Hot Driver")] * 400 + [(2025, f"Common {i}") for i in range(5) for _ in range(60)]
    rows += [(2025, f"Tail {i}") for i in range(300)]
    df = spark.createDataFrame(rows, "season INT, driver STRING").repartition(7)
    got = {r["driver"]: r["picks"] for r in heavy_drivers(df, k=20).collect()}
    n = len(rows)
    assert "Hot Driver" in got and 400 - n / 21 <= got["Hot Driver"] <= 400
    assert not any(d.startswith("Tail") for d in got)


def _elo_by_hand(rows, start=1500.0, k=32.0):
    ratings = {}
    out = {}
    races = defaultdict(list)
    for season, rnd, driver, pos in rows:
        races[(season, rnd)].append((driver, pos))
    for key in sorted(races):
        field = races[key]
        pre = {d: ratings.get(d, start) for d, _ in field}
        m = len(field)
        for d, p in field:
            delta = 0.0
            for o, q in field:
                if o == d:
                    continue
                score = 1.0 if p < q else (0.5 if p == q else 0.0)
                delta += score - 1.0 / (1.0 + 10 ** ((pre[o] - pre[d]) / 400.0))
            ratings[d] = pre[d] + (k / (m - 1) * delta if m >= 2 else 0.0)
            out[(key[0], key[1], d)] = ratings[d]
    return out


def _fold(text):
    bare = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def _score_by_hand(picks, results, sprint, scoring):
    """Total points per (season, name) under the league's left-join rules, in plain Python."""
    res = defaultdict(list)
    for r in results:
        res[(r["season"], r["driver"], r["race_name"])].append(r)
    spr = defaultdict(list)
    for r in sprint:
        spr[(r["season"], r["driver"], r["race_name"])].append(r)
    totals = Counter()
    for p in picks:
        key = (p["season"], p["driver"], p["race_name"])
        rs = res.get(key) or [None]
        ss = spr.get(key) or [None]
        for r in rs:
            for s in ss:
                pts = 0
                if r is not None:
                    pts += scoring.get(r["position"], {}).get("gp", 0)
                    pts += scoring.get(r["fastest_lap_rank"], {}).get("fastest_lap", 0)
                if s is not None:
                    pts += scoring.get(s["position"], {}).get("sprint", 0)
                totals[(p["season"], p["name"])] += pts
    return totals
