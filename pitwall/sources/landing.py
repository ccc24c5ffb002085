"""Landed tables: raw API responses, worksheet exports and the points table.

Every landed table is read with an explicit schema so a drifting file fails
loudly instead of being re-inferred, and so Parquet scans read only the columns
a plan asks for.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RACE_FEED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("requested_round", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

CALENDAR_FEED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ROSTER_FEED = CALENDAR_FEED

PICK_SHEETS = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("race_date", T.StringType()),
    T.StructField("race_name", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
])

SCORING = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("gp", T.IntegerType()),
    T.StructField("sprint", T.IntegerType()),
    T.StructField("fastest_lap", T.IntegerType()),
])

PLAYER_REGISTER = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

LATE_PICK_RULES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("from_round", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("announced_at", T.TimestampType()),
])

SCHEMAS = {
    "race_feed": RACE_FEED,
    "calendar_feed": CALENDAR_FEED,
    "roster_feed": ROSTER_FEED,
    "pick_sheets": PICK_SHEETS,
    "scoring": SCORING,
    "player_register": PLAYER_REGISTER,
    "late_pick_rules": LATE_PICK_RULES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The five landed inputs of a league run, as lazy DataFrames."""

    race_feed: DataFrame
    calendar_feed: DataFrame
    roster_feed: DataFrame
    pick_sheets: DataFrame
    scoring: DataFrame

    def replace(self, **changes) -> "Landing":
        return replace(self, **changes)


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """The landed inputs of a league run in one folder."""
    return Landing(**{field.name: read_table(spark, folder, field.name) for field in fields(Landing)})
