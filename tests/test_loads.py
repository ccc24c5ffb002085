"""Loads against a warehouse: gates, gap filling, sprint rule, replays, retries and season isolation.

Apart from the landed test tables, responses, calendars and picks here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from feedkit import (CALENDAR_DDL, FEED_DDL, UTC, at, calendar_payload, calendar_race, feed_row, race_payload,
                     three_entries)
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.landing import PICK_SHEETS, Landing

SCORING = [(1, 25, 8, 1), (2, 18, 7, 0), (3, 15, 6, 0)]


def _calendar(spark, season=2025, rounds=6, sprint_round=4):
    races = [calendar_race(r, f"Race {r}", date=f"{season}-04-{r:02d}",
                           sprint={"date": f"{season}-04-{r - 1:02d}", "time": "10:00:00Z"}
                           if r == sprint_round else None)
             for r in range(1, rounds + 1)]
    return spark.createDataFrame([(1, season, dt.datetime(season, 1, 1, tzinfo=UTC), calendar_payload(races))],
                                 CALENDAR_DDL)


def _round(doc_id, r, fetched, season=2025, requested="last", kind="results"):
    payload = race_payload(season, r, f"Race {r}", f"{season}-04-{r:02d}", three_entries(), kind=kind)
    return feed_row(doc_id, payload, kind=kind, season=season, requested=requested, fetched=fetched)


def _landing(spark, feed_rows, season=2025, picks=()):
    empty_roster = spark.createDataFrame([], CALENDAR_DDL)
    return Landing(
        race_feed=spark.createDataFrame(feed_rows, FEED_DDL),
        calendar_feed=_calendar(spark, season),
        roster_feed=empty_roster,
        pick_sheets=spark.createDataFrame(list(picks), PICK_SHEETS),
        scoring=spark.createDataFrame(SCORING, "position INT, gp INT, sprint INT, fastest_lap INT"),
    )


def _stored_rounds(wh, table="results"):
    return sorted({(r["season"], r["round_number"]) for r in wh.read(table).select("season", "round_number").collect()})


def _pick(name, r, driver="Ada Ames", season=2025, exported=None):
    exported = exported or dt.datetime(season, 4, r, tzinfo=UTC)
    # Made-up player picks.
    return (season, str(r), exported, name, f"{season}-04-{r:02d}", f"Race {r}", driver, None)


def test_reset_empties_a_table_or_some_seasons_and_keeps_the_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(2024, "1", "Kim", None, "Race 1", "Ada Ames"),
                                  (2025, "1", "Kim", None, "Race 1", "Ada Ames")], wh.schema("picks"))
    wh.append("picks", rows)
    wh.reset("picks", seasons=[2024])
    assert [r["season"] for r in wh.read("picks").collect()] == [2025]
    wh.reset("picks")
    back = wh.read("picks")
    assert back.count() == 0 and back.schema == wh.schema("picks")
