"""Reusable Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the league: session times are published in UTC and shown in US
# Eastern time with daylight saving.
LEAGUE_ZONE = "America/New_York"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def whole_number(text: Column) -> Column:
    """Integer value of API text, NULL when it is not a whole number ('12.5', '', 'x')."""
    return text.try_cast("int")


def is_json(text: Column) -> Column:
    """Whether text is exactly one JSON value, whatever its keys; false for NULL.

    Read as the only element of an array and as the only field of an object, neither more text nor a stray
    bracket after the value can pass.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(alone & field, F.lit(False))


def full_name(given: Column, family: Column) -> Column:
    """'given family'; NULL when either part is missing (concat, not concat_ws)."""
    return F.concat(given, F.lit(" "), family)


def iso_date(text: Column) -> Column:
    """Calendar date of strict 'YYYY-MM-DD' text that names a real day, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def plain_round(sheet: Column) -> Column:
    """Round number of a tab title written with ASCII digits and no leading zero, else NULL."""
    return F.when(sheet.rlike(r"^[1-9][0-9]*\z"), sheet.try_cast("int"))


def strip_offset(time_text: Column) -> Column:
    """Drop a trailing 'Z' or '+HH:MM' / '-HH:MM' from a clock time; the offset is not applied."""
    return F.regexp_replace(time_text, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "")


def utc_instant(date_text: Column, time_text: Column) -> Column:
    """Wall-clock UTC timestamp (NTZ) of a date and time; NULL if either is missing or invalid."""
    clock = strip_offset(time_text)
    ok = date_text.rlike(_DATE_TEXT) & clock.rlike(_TIME_TEXT)
    return F.when(ok, F.concat(date_text, F.lit("T"), clock).try_cast("timestamp_ntz"))


def to_league_time(utc_ntz: Column, zone: str = LEAGUE_ZONE) -> Column:
    """Convert a UTC wall-clock value to the league zone, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def local_date(ts_ntz: Column) -> Column:
    return ts_ntz.cast("date")


def local_clock(ts_ntz: Column) -> Column:
    """'HH:MM:SS' of an NTZ value, read from its text so no zone rule is applied."""
    return F.substring(ts_ntz.cast("string"), 12, 8)


def location_label(locality: Column, country: Column) -> Column:
    """'locality, country' with a missing part written as None."""
    return F.concat(F.coalesce(locality, F.lit("None")), F.lit(", "), F.coalesce(country, F.lit("None")))


def race_slug(race_name: Column) -> Column:
    """Race name with every space removed, as used in export file keys."""
    return F.replace(race_name, F.lit(" "), F.lit(""))


def eastern_wall_clock(text: Column) -> Column:
    """Form time stamp 'MM/DD/YYYY HH:MM:SS' as a wall-clock value (NTZ); NULL if malformed.

    One pattern test fixes the layout, so the parts are read by position; no
    zone rule is applied, and an impossible date or time gives NULL.
    """
    ok = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2),
                                               part(18, 2)))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded down (negative when end is earlier).

    Both sides must have the same timestamp type; the difference is taken in
    exact microseconds so no session-zone rule can shift it.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")
