"""Builders of made-up landed rows for tests: race responses, calendars and worksheet rows.

All names, payloads and times produced here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc


def entry(driver_id="ames", given="Ada", family="Ames", position="1", grid="1", points="25",
          constructor_id="north", constructor="North Racing", fastest=None, status="Finished", **extra):
    e = {
        "number": "1", "position": position, "positionText": position, "points": points, "grid": grid,
        "laps": "50", "status": status,
        "Driver": {"driverId": driver_id, "givenName": given, "familyName": family},
        "Constructor": {"constructorId": constructor_id, "name": constructor},
    }
    if fastest is not None:
        e["FastestLap"] = fastest
    for k, v in extra.items():
        if v is None:
            e.pop(k, None)
        else:
            e[k] = v
    return e


def race_payload(season, round_, race_name, date, entries, kind="results", races_extra=(), time="14:00:00Z"):
    key = "Results" if kind == "results" else "SprintResults"
    race = {"season": str(season), "round": str(round_), "raceName": race_name, "date": date, "time": time,
            "Circuit": {"circuitName": race_name + " Ring"}, key: entries}
    return json.dumps({"MRData": {"RaceTable": {"season": str(season), "round": str(round_),
                                                "Races": [race, *races_extra]}}})


def feed_row(doc_id, payload, kind="results", season=2025, requested="last", fetched=None, status=200):
    fetched = fetched or dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)
    return (doc_id, kind, season, requested, fetched, status, payload)


FEED_DDL = ("doc_id BIGINT, kind STRING, season INT, requested_round STRING, fetched_at TIMESTAMP, "
            "http_status INT, payload STRING")


def three_entries(prefix=""):
    return [
        entry("ames", "Ada", "Ames", "1", "2", "25", fastest={"rank": "2"}),
        entry("bex", "Bé", "Bex", "2", "1", "18", fastest={"rank": "1"}),
        entry("cyr", "Cy", "Cyr", "3", "0", "15"),
    ]


def at(day, hour=12, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def calendar_payload(races):
    return json.dumps({"MRData": {"RaceTable": {"Races": races}}})


def calendar_race(round_, name, date="2025-03-16", time="14:00:00Z", sprint=None, qualifying=None, **extra):
    race = {"round": str(round_), "raceName": name, "date": date, "time": time,
            "Circuit": {"circuitName": name + " Ring", "Location": {"locality": "Town", "country": "Land"}}}
    if sprint is not None:
        race["Sprint"] = sprint
    if qualifying is not None:
        race["Qualifying"] = qualifying
    race.update(extra)
    return race


CALENDAR_DDL = "doc_id BIGINT, season INT, fetched_at TIMESTAMP, payload STRING"
