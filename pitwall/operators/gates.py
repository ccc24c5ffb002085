"""Checks that start a load: high-water marks, the new-round test, sprint and calendar lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.feed import chosen_documents
from pitwall.operators.rounds import is_live, league_rounds, sprint_calendar


def round_marks(race_feed: DataFrame, calendar_feed: DataFrame, schedule: DataFrame, cutoff) -> DataFrame:
    """Highest stored round per calendar season from responses fetched before ``cutoff`` (0 if none)."""
    before = race_feed.where(F.col("fetched_at") < F.lit(cutoff))
    stored = league_rounds(before, schedule).loaded
    marks = stored.groupBy("season").agg(F.max("round_number").alias("mark"))
    seasons = calendar_feed.select("season").distinct()
    return (seasons.join(marks, "season", "left")
            .select("season", F.coalesce("mark", F.lit(0)).cast("int").alias("mark")))


def new_round_gate(race_feed: DataFrame, headers: DataFrame, marks: DataFrame, cutoff) -> DataFrame:
    """Rounds of live results responses fetched at or after ``cutoff`` and whether they beat the mark."""
    later = is_live(headers).where(F.col("fetched_at") >= F.lit(cutoff))
    rounds = chosen_documents(later).where(F.col("kind") == "results").select("season", "round_number")
    return (rounds.join(marks, "season", "left")
            .select("season", "round_number", F.coalesce("mark", F.lit(0)).cast("int").alias("mark"))
            .withColumn("passes", F.col("round_number") > F.col("mark")))


def sprint_gate(chosen: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each chosen sprint response and whether its season calendar schedules a sprint for that race."""
    spr = chosen.where(F.col("kind") == "sprint").select("season", "round_number", "race_name")
    return (spr.join(sprint_calendar(schedule), ["season", "race_name"], "left")
            .select("season", "round_number", "race_name",
                    F.coalesce("needs_sprint", F.lit(False)).alias("scheduled")))


def latest_round(chosen: DataFrame) -> DataFrame:
    """The chosen results response with the highest (season, round_number): exactly one row."""
    top = chosen.where(F.col("kind") == "results").agg(
        F.max(F.struct("season", "round_number", "race_name", "race_date", "doc_id")).alias("t"))
    return top.select("t.season", "t.round_number", "t.race_name", "t.race_date", "t.doc_id")


def calendar_race_lookup(chosen: DataFrame, schedule: DataFrame) -> DataFrame:
    """Calendar round and sprint flag of each chosen race, matched on exact race name."""
    cal = schedule.groupBy("season", F.col("race").alias("race_name")).agg(
        F.min_by(F.struct("round", F.col("sprint_date").isNotNull().alias("s")), "round").alias("c"))
    res = chosen.where(F.col("kind") == "results").select("season", "round_number", "race_name")
    return res.join(cal, ["season", "race_name"], "left").select(
        "season", "round_number", "race_name",
        F.col("c.round").alias("calendar_round"),
        F.coalesce(F.col("c.s"), F.lit(False)).alias("has_sprint"))
