"""Flatten chosen race and sprint responses into typed result rows.

Only chosen responses are parsed a second time: the feed is joined to the
chosen-document table (one row per round, broadcast after a size check) on
``doc_id`` first, then the payload is read and its entry array exploded, one
row per driver entry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, whole_number
from pitwall.operators.feed import entries_of, first_race
from pitwall.operators.sizing import bounded_broadcast
from pitwall.sources.payloads import RACE_PAYLOAD

RESULT_COLUMNS = ["race_name", "race_date", "race_year", "round_number", "position", "points",
                  "fastest_lap_rank", "driver", "driver_id", "constructor", "constructor_id",
                  "grid", "status", "season"]
SPRINT_COLUMNS = [c for c in RESULT_COLUMNS if c != "fastest_lap_rank"]

RESULT_DDL = ("race_name STRING, race_date DATE, race_year INT, round_number INT, position INT, "
              "points INT, fastest_lap_rank INT, driver STRING, driver_id STRING, "
              "constructor STRING, constructor_id STRING, grid INT, status STRING, season INT")
SPRINT_DDL = RESULT_DDL.replace("fastest_lap_rank INT, ", "")


def flatten_entries(race_feed: DataFrame, chosen: DataFrame, kind: str,
                    pit_lane_grid: int | Column | None = None, chosen_fixed: bool = False) -> DataFrame:
    """One typed row per entry of the first race of each chosen response of ``kind``.

    ``chosen`` needs doc_id, season, round_number, race_name and race_date (as
    produced by :func:`pitwall.operators.feed.chosen_documents`).  With
    ``pit_lane_grid`` set, a grid of 0 (pit-lane start) becomes that value; a
    column of ``chosen`` sets it per response, and NULL leaves the 0.
    ``chosen_fixed`` says ``chosen`` derives from materialised headers, so its
    size check can count it directly instead of checkpointing it first.
    Responses that come parsed already (with ``entries`` instead of ``payload``) are not parsed again.
    """
    picked = chosen.where(F.col("kind") == kind).select(
        "doc_id", "season", "round_number", "race_name", "race_date",
        F.lit(pit_lane_grid).cast("int").alias("pit_lane_grid"))
    parsed = "entries" in race_feed.columns
    docs = race_feed.select("doc_id", "entries" if parsed else "payload").join(
        bounded_broadcast(picked, materialize=not chosen_fixed), "doc_id")
    entries = F.col("entries") if parsed else entries_of(F.lit(kind), first_race(F.from_json("payload", RACE_PAYLOAD)))
    rows = docs.select("season", "round_number", "race_name", "race_date", "pit_lane_grid",
                       F.explode(entries).alias("e"))
    e = F.col("e")
    grid = whole_number(e["grid"])
    grid = F.when(grid == 0, F.coalesce("pit_lane_grid", F.lit(0))).otherwise(grid)
    typed = rows.select(
        "race_name", "race_date",
        F.col("season").alias("race_year"),
        "round_number",
        whole_number(e["position"]).alias("position"),
        whole_number(e["points"]).alias("points"),
        whole_number(e["FastestLap"]["rank"]).alias("fastest_lap_rank"),
        full_name(e["Driver"]["givenName"], e["Driver"]["familyName"]).alias("driver"),
        e["Driver"]["driverId"].alias("driver_id"),
        e["Constructor"]["name"].alias("constructor"),
        e["Constructor"]["constructorId"].alias("constructor_id"),
        grid.cast("int").alias("grid"),
        e["status"].alias("status"),
        "season",
    )
    return typed.select(*(RESULT_COLUMNS if kind == "results" else SPRINT_COLUMNS))


def results_rows(race_feed: DataFrame, chosen: DataFrame, pit_lane_grid: int | Column | None = None,
                 chosen_fixed: bool = False) -> DataFrame:
    return flatten_entries(race_feed, chosen, "results", pit_lane_grid, chosen_fixed)


def sprint_rows(race_feed: DataFrame, chosen: DataFrame, chosen_fixed: bool = False) -> DataFrame:
    """Sprint rows never remap the grid: 0 stays 0."""
    return flatten_entries(race_feed, chosen, "sprint", chosen_fixed=chosen_fixed)


def mask_fastest_lap(results: DataFrame, faulty: DataFrame | Iterable[tuple[int, str]]) -> DataFrame:
    """Blank ``fastest_lap_rank`` of the named (season, race_name) races; everything else unchanged.

    ``faulty`` is a DataFrame of (season, race_name) or a short list of pairs.
    A left join with a marker keeps every results row exactly once even when a
    pair is listed twice.
    """
    if not isinstance(faulty, DataFrame):
        pairs = list(faulty)
        spark = results.sparkSession
        faulty = spark.createDataFrame(pairs, "season INT, race_name STRING")
    marks = faulty.select("season", "race_name").distinct().withColumn("_faulty", F.lit(True))
    joined = results.join(marks, ["season", "race_name"], "left")
    return joined.withColumn(
        "fastest_lap_rank",
        F.when(F.col("_faulty").isNull(), F.col("fastest_lap_rank")).cast("int"),
    ).select(*results.columns)
