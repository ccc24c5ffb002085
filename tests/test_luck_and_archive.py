"""Chances of random picks against exact ones, and the compact archive of responses.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from feedkit import FEED_DDL, UTC, feed_row
from pitwall.operators.luck import RandomPicks, skill_or_luck
from pitwall.plans.compaction import FeedArchive

POINTS = {(2030, 1): [25, 18, 0, 0], (2030, 2): [10, -2, 7], (2031, 1): [5]}


def _exact(races: list, total: int) -> float:
    endings = list(itertools.product(*(POINTS[race] for race in races)))
    return sum(sum(e) >= total for e in endings) / len(endings)


def test_chances_of_random_picks_are_exact(spark):
    picks = {(2030, "Ann"): [(1, 25), (1, 18), (2, 7)], (2030, "Bo"): [(2, -2)], (2030, None): [(1, 0), (2, 10), (2, 10)], (2031, "Ann"): [(1, 5), (1, 5)]}
    scored = [(season, name, r, p) for (season, name), own in picks.items() for r, p in own] + [(2030, "Ann", None, 0), (2030, "Cy", None, 0)]
    drivers = [(season, r, str(k), p) for (season, r), points in POINTS.items() for k, p in enumerate(points)]
    found = skill_or_luck(spark.createDataFrame(scored, "season int, name string, round_number int, total_points int"),
                          spark.createDataFrame(drivers + drivers[:1], "season int, round_number int, driver_id string, points int"))
    rows = {(r.season, r.name): (r.picks, r.total_points, r.chance) for r in found.collect()}
    assert rows == {(season, name): (len(own), sum(p for _, p in own), pytest.approx(_exact([(season, r) for r, _ in own], sum(p for _, p in own)), abs=1e-9))
                    for (season, name), own in picks.items()}


def test_chances_of_very_many_picks_stay_within_the_error():
    random, picks = RandomPicks(POINTS), (((2030, 1), 4000), ((2030, 2), 3000))
    draws = np.random.default_rng(1)
    totals = draws.multinomial(4000, [1 / 4] * 4, 200_000) @ POINTS[2030, 1] + draws.multinomial(3000, [1 / 3] * 3, 200_000) @ POINTS[2030, 2]
    asked = [int(t) for t in np.quantile(totals, [0.01, 0.3, 0.5, 0.9, 0.999])]
    chances = [random.chance(picks, t) for t in asked]
    assert chances == pytest.approx([(totals >= t).mean() for t in asked], abs=0.005)
    assert chances == sorted(chances, reverse=True)
    assert random.chance(picks, -10**9) == 1 and random.chance(picks, 10**9) == 0


def test_players_with_different_races_are_worked_out_together(monkeypatch):
    transforms, inverse = [], np.fft.irfft
    monkeypatch.setattr(np.fft, "irfft", lambda *a, **b: transforms.append(1) or inverse(*a, **b))
    counts = list(itertools.product(range(4), repeat=2))[1:]
    picks = np.array([(a, b, 0) for a, b in counts])
    found = RandomPicks(POINTS).chances(picks, np.full(len(picks), 25))
    assert len(transforms) < len(picks) / 2
    assert found == pytest.approx([_exact([(2030, 1)] * a + [(2030, 2)] * b, 25) for a, b in counts], abs=1e-9)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2030, 1, day, tzinfo=UTC)


FETCHED = [feed_row(1, '{"a": 1}', fetched=_at(2)), feed_row(2, '{"a": 1}', fetched=_at(1)), feed_row(3, '{"a":1}', fetched=_at(3)),
           feed_row(4, "", fetched=_at(4)), feed_row(5, None, fetched=_at(5)), feed_row(3, '{"a":1}', fetched=_at(3))]
LATER = [feed_row(6, '{"a": 1}', fetched=_at(6)), feed_row(7, "\u00e9", fetched=_at(7))]


def test_responses_are_kept_whole_with_each_payload_once(spark, scratch):
    before, grown = (spark.createDataFrame(rows, FEED_DDL) for rows in (FETCHED, FETCHED + LATER))
    archive = FeedArchive(spark, scratch, "polls")
    for fetched in (before, before, grown, grown):
        archive.store(fetched)
        archive.check(fetched)
        assert archive.restore().select(*fetched.columns).exceptAll(fetched).isEmpty()
    assert sorted(r.payload for r in archive.payloads().collect()) == ["", '{"a": 1}', '{"a":1}', "\u00e9"]
    summary = {r.first_doc: (r.first_fetched.day, r.last_fetched.day, r.responses, r.payload_bytes) for r in archive.summary().collect()}
    assert summary == {2: (1, 6, 3, 8), 3: (3, 3, 2, 7), 4: (4, 4, 1, 0), 5: (5, 5, 1, None), 7: (7, 7, 1, 2)}


def test_an_archive_cut_short_is_found_and_completed(spark, scratch):
    fetched = spark.createDataFrame(FETCHED, FEED_DDL)
    archive = FeedArchive(spark, scratch, "polls")
    archive.store(fetched.where("doc_id < 3"))
    with pytest.raises(ValueError, match="4 responses of polls"):
        archive.check(fetched)
    archive.store(fetched)
    archive.check(fetched)
