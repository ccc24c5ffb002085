"""Explicit nested schemas of the JSON payloads.

Every leaf is a string: the API sends numbers as text, and casting happens in
the operators where a failed cast is a validation outcome rather than an error.
Only the fields the jobs read are declared, so the JSON reader skips the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


DRIVER = _struct("driverId", "permanentNumber", "code", "givenName", "familyName",
                 "dateOfBirth", "nationality")
CONSTRUCTOR = _struct("constructorId", "name", "nationality")

RESULT_ENTRY = _struct(
    "number", "position", "positionText", "points", "grid", "laps", "status",
    Driver=DRIVER,
    Constructor=CONSTRUCTOR,
    Time=_struct("millis", "time"),
    FastestLap=_struct("rank", "lap"),
)

ENTRIES = T.ArrayType(RESULT_ENTRY)

RACE = _struct(
    "season", "round", "raceName", "date", "time",
    Circuit=_struct("circuitId", "circuitName"),
    Results=ENTRIES,
    SprintResults=ENTRIES,
)

RACE_PAYLOAD = _struct(MRData=_struct(RaceTable=_struct("season", "round", Races=T.ArrayType(RACE))))

SESSION = _struct("date", "time")

CALENDAR_RACE = _struct(
    "season", "round", "raceName", "date", "time",
    Circuit=_struct("circuitName", Location=_struct("locality", "country")),
    FirstPractice=SESSION,
    SecondPractice=SESSION,
    ThirdPractice=SESSION,
    Qualifying=SESSION,
    Sprint=SESSION,
)

CALENDAR_PAYLOAD = _struct(MRData=_struct(RaceTable=_struct("season", Races=T.ArrayType(CALENDAR_RACE))))

ROSTER_PAYLOAD = _struct(MRData=_struct(DriverTable=_struct("season", Drivers=T.ArrayType(DRIVER))))
