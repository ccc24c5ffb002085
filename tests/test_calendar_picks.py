"""Calendar flattening with US Eastern sessions, driver rosters, and worksheet tab handling.

Calendars, driver lists and worksheet rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedkit import CALENDAR_DDL, UTC, calendar_payload, calendar_race
from pitwall.functions.columns import eastern_wall_clock, iso_date, plain_round
from pitwall.operators.calendar import calendar_revisions, roster, schedule
from pitwall.operators.picks import picks_to_load, sheet_catalogue, sheet_gate
from pitwall.sources.landing import PICK_SHEETS

# date, time, Eastern date, Eastern time
ZONE_CASES = [
    ("2024-03-02", "15:00:00Z", "2024-03-02", "10:00:00"),
    ("2024-07-07", "14:00:00Z", "2024-07-07", "10:00:00"),
    ("2024-11-22", "02:30:00Z", "2024-11-21", "21:30:00"),
    ("2024-03-10", "06:59:59Z", "2024-03-10", "01:59:59"),
    ("2024-03-10", "07:00:00Z", "2024-03-10", "03:00:00"),
    ("2024-11-03", "05:30:00Z", "2024-11-03", "01:30:00"),
    ("2024-11-03", "06:30:00Z", "2024-11-03", "01:30:00"),
    ("2024-07-07", "14:00:00+02:00", "2024-07-07", "10:00:00"),
    ("2024-07-07", None, None, None),
    ("2024-07-07", "", None, None),
    ("2024-07-07", "25:00:00Z", None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "Europe/London"])
def test_sessions_convert_to_eastern_whatever_the_session_zone(spark, zone):
    races = [calendar_race(i + 1, f"Race {i}", date=d, time=t) for i, (d, t, _, _) in enumerate(ZONE_CASES)]
    feed = spark.createDataFrame([(1, 2024, dt.datetime(2024, 1, 1, tzinfo=UTC), calendar_payload(races))],
                                 CALENDAR_DDL)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r["round"]: (r["race_date"], r["race_time"]) for r in schedule(feed).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for i, (_, _, day, clock) in enumerate(ZONE_CASES):
        want = (dt.date.fromisoformat(day) if day else None, clock)
        assert got[i + 1] == want, ZONE_CASES[i]


def test_latest_usable_calendar_wins_and_missing_parts_read_none(spark):
    old = calendar_payload([calendar_race(1, "Alpha"), calendar_race(2, "Cancelled"), calendar_race(3, "Gamma")])
    new = calendar_payload([
        calendar_race(1, "Alpha"),
        calendar_race(2, "Gamma", sprint={"date": "2025-03-29"}, Circuit={"circuitName": "G"}),
        calendar_race(3, "Delta", sprint={"date": "2025-04-05", "time": "10:00:00Z"}),
    ])
    rows = [(1, 2025, dt.datetime(2025, 1, 1, tzinfo=UTC), old),
            (2, 2025, dt.datetime(2025, 2, 1, tzinfo=UTC), new),
            (3, 2025, dt.datetime(2025, 3, 1, tzinfo=UTC), '{"MRData": {"RaceTable": {"Races": [{"round"')]
    feed = spark.createDataFrame(rows, CALENDAR_DDL)
    got = {r["round"]: r for r in schedule(feed).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[2]["race"] == "Gamma" and got[2]["location"] == "None, None"
    assert got[2]["sprint_date"] is None and got[3]["sprint_date"] is not None
    changes = {(r["race"], r["change"]) for r in calendar_revisions(feed).collect()}
    assert changes == {("Cancelled", "dropped"), ("Gamma", "renumbered"), ("Delta", "added")}


def test_roster_names_and_repeats(spark):
    payload = json.dumps({"MRData": {"DriverTable": {"Drivers": [
        {"driverId": "ames", "givenName": "Ada", "familyName": "Ames"},
        {"driverId": "ames", "givenName": "Ada", "familyName": "Ames"},
        {"driverId": "solo", "givenName": "Solo"}]}}})
    feed = spark.createDataFrame([(1, 2025, dt.datetime(2025, 1, 1, tzinfo=UTC), payload)], CALENDAR_DDL)
    rows = sorted((r["driver_id"], r["driver"]) for r in roster(feed).collect())
    assert rows == [("ames", "Ada Ames"), ("ames", "Ada Ames"), ("solo", None)]


def test_tab_titles_must_be_plain_round_numbers(spark):
    titles = ["3", "03", " 3", "3 (copy)", "notes", "11", "0", "３"]
    df = spark.createDataFrame([(t,) for t in titles], "sheet STRING")
    got = {r["sheet"]: r["r"] for r in df.select("sheet", plain_round(F.col("sheet")).alias("r")).collect()}
    assert got == {"3": 3, "03": None, " 3": None, "3 (copy)": None, "notes": None, "11": 11, "0": None,
                   "３": None}


def test_dates_and_form_times_are_read_strictly(spark):
    df = spark.createDataFrame([("2025-03-16", "03/14/2025 09:05:00"), ("3/16/2025", "3/14/2025 09:05:00"),
                                ("2025-02-30", "02/30/2025 10:00:00"), (None, None)], "d STRING, s STRING")
    got = df.select(iso_date(F.col("d")).alias("d"), eastern_wall_clock(F.col("s")).alias("s")).collect()
    assert got[0]["d"] == dt.date(2025, 3, 16) and got[0]["s"] == dt.datetime(2025, 3, 14, 9, 5)
    assert all(r["d"] is None and r["s"] is None for r in got[1:])


def _sheet_rows():
    first = dt.datetime(2025, 3, 10, tzinfo=UTC)
    later = dt.datetime(2025, 3, 20, tzinfo=UTC)
    # Made-up worksheet rows: player names and picks are invented.
    return [
        (2025, "3", first, "Kim ", "2025-03-16", "Alpha GP", "ada ames", "03/14/2025 10:00:00"),
        (2025, "3", first, "Kim ", "2025-03-16", "Alpha GP", "ada ames", "03/14/2025 10:00:00"),
        (2025, "3", first, "Lee", "3/16/2025", "Alpha Grand Prix", None, "03/14/2025 11:00:00"),
        (2025, "3", later, "Max", "2025-03-16", "Alpha Grand Prix", "Ada Ames", "03/19/2025 11:00:00"),
        (2025, "03", first, "Kim ", "2025-03-16", "Alpha GP", "Ada Ames", "03/14/2025 10:00:00"),
        (2025, "notes", first, None, None, None, "free text", None),
    ]


def test_only_the_earliest_export_of_accepted_tabs_loads_with_text_as_typed(spark):
    sheets = spark.createDataFrame(_sheet_rows(), PICK_SHEETS)
    rows = picks_to_load(sheets).collect()
    assert len(rows) == 3
    assert {r["sheet"] for r in rows} == {"3"}
    assert sorted((r["name"], r["driver"] or "") for r in rows) == [("Kim ", "ada ames"), ("Kim ", "ada ames"),
                                                                    ("Lee", "")]
    assert {r["race_date"] for r in rows} == {dt.date(2025, 3, 16), None}
    stored = spark.createDataFrame([(2025, "3")], "season INT, sheet STRING")
    assert picks_to_load(sheets, stored).count() == 0


def test_sheet_gate_and_catalogue(spark):
    sheets = spark.createDataFrame(_sheet_rows(), PICK_SHEETS)
    gate = {r["sheet"]: (r["round_number"], r["accepted"]) for r in sheet_gate(sheets).collect()}
    assert gate == {"3": (3, True), "03": (None, False), "notes": (None, False)}
    cat = {r["sheet"]: (r["rows"], r["exports"]) for r in sheet_catalogue(sheets).collect()}
    assert cat == {"3": (4, 2), "03": (1, 1), "notes": (1, 1)}
