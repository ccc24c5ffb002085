"""Title chances against exact ones, pick advice that sees only the past, field profiles, and names held over time.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import Counter

import numpy as np
import pytest

from feedkit import UTC
from pitwall.operators.field_profile import feed_field_profile, fields_of
from pitwall.operators.title_odds import title_odds

SCORED = "season int, sheet string, name string, total_points int"


def _exact_chances(points: dict, past: list[int], remaining: int) -> dict:
    wins = Counter()
    for ending in itertools.product(past, repeat=remaining):
        totals = {name: sum(own.values()) + sum(own.get(r, 0) for r in ending) for name, own in points.items()}
        wins.update(name for name, total in totals.items() if total == max(totals.values()))
    return {name: wins[name] / len(past) ** remaining for name in points}


@pytest.mark.parametrize("remaining", [0, 1, 4])
def test_title_chances_are_close_to_exact_ones(spark, remaining):
    points = {"Ann": {1: 25, 2: 0, 3: 10}, "Bo": {1: 5, 2: 30}, None: {1: 12, 3: 23}, "ann": {1: 12, 3: 23}, "Cy": {2: 1}, "Di": {9: 33}}
    rows = [(2030, str(r), name, p) for name, own in points.items() for r, p in own.items()] + [(2029, "1", "Cy", 900), (2030, "2", "Bo", 0)]
    found = {r.name: r for r in title_odds(spark.createDataFrame(rows, SCORED), 2030, [1, 2, 3], remaining).collect()}
    exact = _exact_chances(points, [1, 2, 3], remaining)
    assert found.keys() == exact.keys()
    for name, row in found.items():
        assert row.win_chance == pytest.approx(exact[name], abs=0.02 if remaining else 0)
        assert row.total_points == sum(points[name].values())
        assert row.expected_total == pytest.approx(row.total_points + remaining * sum(points[name].get(r, 0) for r in (1, 2, 3)) / 3)


def test_title_chances_of_a_season_without_picks(spark):
    assert title_odds(spark.createDataFrame([], SCORED), 2030, [1], 2).isEmpty()


PAYLOADS = ['{"a": {"b": [1, 2.5, "x", null, [true]]}, "a.b": {}}', '{"a": 1, "a": "last"}', '{"a": [', "[NaN]", "", None, "5", '[{"new": 1}, {"new": {}}]',
            f'{{"long": {"9" * 5000}}}', "[" * 200_000 + "]" * 200_000, '{"\\ud800": false} ', '{"a": 1} x']


def test_fields_are_counted_whatever_their_shape(spark):
    at = [dt.datetime(2030, 1, 1 + k, tzinfo=UTC) for k in range(len(PAYLOADS) + 1)]
    feed = spark.createDataFrame([(p, at[k], 7) for k, p in enumerate([*PAYLOADS, PAYLOADS[0]])], "payload string, fetched_at timestamp, path int").repartition(3)
    found = {(r.feed, r.path, r.type): (r.documents, r.occurrences, r.first_seen.day, r.last_seen.day)
             for r in feed_field_profile({"one": feed, "none": feed.limit(0)}).collect()}
    twice = {("a", "object"): 1, ("a.b", "array"): 1, ("a.b[]", "number"): 2, ("a.b[]", "string"): 1, ("a.b[]", "null"): 1, ("a.b[]", "array"): 1,
             ("a.b[][]", "boolean"): 1, ("a.b", "object"): 1}
    once = {("a", "string"): (1, 1, 2, 2), ("[]", "object"): (1, 2, 8, 8), ("[].new", "number"): (1, 1, 8, 8), ("[].new", "object"): (1, 1, 8, 8),
            ("long", "number"): (1, 1, 9, 9), ("?", "boolean"): (1, 1, 11, 11)}
    assert found == {("one", *k): (2, 2 * n, 1, 13) for k, n in twice.items()} | {("one", *k): v for k, v in once.items()}


def test_fields_of_a_nested_payload():
    assert fields_of(json.dumps({"x": [{"y": [1, 2]}, {"y": []}]})) == {("x", "array"): 1, ("x[]", "object"): 2, ("x[].y", "array"): 2, ("x[].y[]", "number"): 2}
