"""Season calendars and driver rosters.

Both feeds hold a few documents per season.  The latest usable document of a
season is chosen with ``max_by`` inside one grouped aggregation, so each
payload is parsed once and no join back to the feed is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import (full_name, is_json, local_clock, local_date, location_label,
                                       to_league_time, utc_instant, whole_number)
from pitwall.sources.payloads import CALENDAR_PAYLOAD, ROSTER_PAYLOAD

SCHEDULE_COLUMNS = [
    "season", "round", "race", "circuit", "location",
    "race_date", "race_time",
    "first_practice_date", "first_practice_time",
    "second_practice_date", "second_practice_time",
    "third_practice_date", "third_practice_time",
    "qualifying_date", "qualifying_time",
    "sprint_date", "sprint_time",
]

SCHEDULE_DDL = (
    "season INT, round INT, race STRING, circuit STRING, location STRING, race_date DATE, "
    "race_time STRING, first_practice_date DATE, first_practice_time STRING, "
    "second_practice_date DATE, second_practice_time STRING, third_practice_date DATE, "
    "third_practice_time STRING, qualifying_date DATE, qualifying_time STRING, "
    "sprint_date DATE, sprint_time STRING")

# Payload field of each session and the column prefix it gets.
SESSIONS = [
    ("FirstPractice", "first_practice"),
    ("SecondPractice", "second_practice"),
    ("ThirdPractice", "third_practice"),
    ("Qualifying", "qualifying"),
    ("Sprint", "sprint"),
]


def calendar_versions(calendar_feed: DataFrame) -> DataFrame:
    """Calendar documents that parse as JSON and list at least one race: (season, doc_id, fetched_at, races)."""
    parsed = calendar_feed.select(
        "season", "doc_id", "fetched_at",
        F.from_json("payload", CALENDAR_PAYLOAD)["MRData"]["RaceTable"]["Races"].alias("races"),
        is_json(F.col("payload")).alias("is_json"),
    )
    return parsed.where(F.col("is_json") & (F.coalesce(F.size("races"), F.lit(0)) > 0)).drop("is_json")


def _session(date_text, time_text, prefix: str):
    local = to_league_time(utc_instant(date_text, time_text))
    return [local_date(local).alias(f"{prefix}_date"), local_clock(local).alias(f"{prefix}_time")]


def schedule(calendar_feed: DataFrame) -> DataFrame:
    """One row per race of each season's latest usable calendar, sessions in US Eastern time."""
    latest = (calendar_versions(calendar_feed)
              .groupBy("season")
              .agg(F.max_by("races", F.struct("fetched_at", "doc_id")).alias("races")))
    r = F.col("r")
    cols = [
        "season",
        whole_number(r["round"]).alias("round"),
        r["raceName"].alias("race"),
        r["Circuit"]["circuitName"].alias("circuit"),
        location_label(r["Circuit"]["Location"]["locality"], r["Circuit"]["Location"]["country"]).alias("location"),
        *_session(r["date"], r["time"], "race"),
    ]
    for field, prefix in SESSIONS:
        cols += _session(r[field]["date"], r[field]["time"], prefix)
    return latest.select("season", F.explode("races").alias("r")).select(*cols)


def calendar_revisions(calendar_feed: DataFrame) -> DataFrame:
    """Races added, dropped, renumbered or moved between consecutive calendar versions of a season."""
    versions = calendar_versions(calendar_feed)
    order = Window.partitionBy("season").orderBy("fetched_at", "doc_id")
    pairs = (versions.select("season", "doc_id", "fetched_at")
             .withColumn("from_doc", F.lag("doc_id").over(order))
             .where(F.col("from_doc").isNotNull())
             .select("season", "from_doc", F.col("doc_id").alias("to_doc")))
    races = versions.select("doc_id", F.explode("races").alias("r")).select(
        "doc_id", F.col("r.raceName").alias("race"),
        whole_number(F.col("r.round")).alias("round"), F.col("r.date").alias("date"))
    newer = pairs.join(races.withColumnRenamed("doc_id", "to_doc"), "to_doc").select(
        "season", "from_doc", "to_doc", "race", F.col("round").alias("new_round"),
        F.col("date").alias("new_date"), F.lit(True).alias("_in_new"))
    older = pairs.join(races.withColumnRenamed("doc_id", "from_doc"), "from_doc").select(
        "season", "from_doc", "to_doc", "race", F.col("round").alias("old_round"),
        F.col("date").alias("old_date"), F.lit(True).alias("_in_old"))
    flagged = (newer.join(older, ["season", "from_doc", "to_doc", "race"], "full")
               .fillna(False, subset=["_in_new", "_in_old"]))
    change = (F.when(~F.col("_in_old"), "added")
              .when(~F.col("_in_new"), "dropped")
              .when(~F.col("old_round").eqNullSafe(F.col("new_round")), "renumbered")
              .when(~F.col("old_date").eqNullSafe(F.col("new_date")), "moved"))
    return (flagged.withColumn("change", change).where(F.col("change").isNotNull())
            .select("season", "from_doc", "to_doc", "race", "change", "old_round", "new_round"))


def roster_versions(roster_feed: DataFrame) -> DataFrame:
    """Driver-list documents that parse as JSON: (season, doc_id, fetched_at, drivers)."""
    return (roster_feed.select(
        "season", "doc_id", "fetched_at",
        F.from_json("payload", ROSTER_PAYLOAD)["MRData"]["DriverTable"]["Drivers"].alias("drivers"),
        is_json(F.col("payload")).alias("is_json"))
        .where("is_json").drop("is_json"))


def roster(roster_feed: DataFrame) -> DataFrame:
    """Each season's drivers from its latest parseable driver list: (season, driver, driver_id)."""
    latest = (roster_versions(roster_feed).groupBy("season")
              .agg(F.max_by("drivers", F.struct("fetched_at", "doc_id")).alias("drivers")))
    d = F.col("d")
    return latest.select("season", F.explode("drivers").alias("d")).select(
        "season", full_name(d["givenName"], d["familyName"]).alias("driver"), d["driverId"].alias("driver_id"))


def roster_changes(roster_feed: DataFrame) -> DataFrame:
    """Drivers joining or leaving between consecutive driver-list fetches, across all seasons.

    The version chain orders fetch headers (one row per fetched document, a
    table that does not grow with the league), so a single ordered window over
    those headers is cheap; driver sets are compared with two equi-joins.
    """
    versions = roster_versions(roster_feed)
    chain = (versions.select("season", "doc_id", "fetched_at")
             .withColumn("from_doc", F.lag("doc_id").over(Window.orderBy("fetched_at", "doc_id")))
             .where(F.col("from_doc").isNotNull())
             .select("season", "from_doc", F.col("doc_id").alias("to_doc")))
    members = (versions.select("doc_id", F.explode("drivers").alias("d"))
               .select("doc_id", F.col("d.driverId").alias("driver_id"))
               .where(F.col("driver_id").isNotNull()).distinct())
    newer = chain.join(members.withColumnRenamed("doc_id", "to_doc"), "to_doc").withColumn("_new", F.lit(True))
    older = chain.join(members.withColumnRenamed("doc_id", "from_doc"), "from_doc").withColumn("_old", F.lit(True))
    both = newer.join(older, ["season", "from_doc", "to_doc", "driver_id"], "full")
    return (both.where(F.col("_new").isNull() | F.col("_old").isNull())
            .select("season", "from_doc", "to_doc", "driver_id",
                    F.when(F.col("_old").isNull(), "joined").otherwise("left").alias("change")))
