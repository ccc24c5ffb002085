"""Totals and subtotals of scored picks over every mix of season, race, constructor and driver.

Picks are counted once by their dimensions and points, which gives all totals and medians.  Players are counted in a
second pass that gathers each player's picks, finds the totals that they belong to and adds one to each: a pick is
shuffled once, not once for every total it is part of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.sizing import bounded_broadcast, join_null_safe, materialized

DIMENSIONS = ["season", "race_name", "constructor_id", "driver_id"]


def dashboard_cube(scored: DataFrame) -> DataFrame:
    """(level, season, race_name, constructor_id, driver_id, picks, players, total_points, median_points).

    ``level`` names the dimensions that a row is about, joined by commas, and is empty for the grand total; the other
    dimensions are NULL.  NULL is also a value of its own: picks without a result have no race, constructor or driver.
    """
    picks = scored.withColumn("race_name", F.when(F.col("round_number").isNotNull(), F.col("race_name")))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("level")
    scores = picks.groupBy(*DIMENSIONS, "total_points").agg(F.count("*").alias("n"))
    # An aggregate of a cube sees the dimensions as they were, so "parts" lists what a total is made of.
    totals = materialized(scores.cube(*DIMENSIONS).agg(
        level, F.sum("n").alias("picks"), F.sum(F.col("total_points") * F.col("n")).cast("bigint").alias("total_points"),
        F.percentile("total_points", 0.5, F.col("n")).alias("median_points"),
        F.collect_set(F.struct(*DIMENSIONS)).alias("parts")).withColumn("total_id", F.monotonically_increasing_id()))
    totals_of_part = totals.select("total_id", F.explode("parts").alias("part")).groupBy("part").agg(
        F.collect_list("total_id").alias("total_ids")).select("part.*", "total_ids")
    named = picks.where(F.col("name").isNotNull()).select(*DIMENSIONS, "name")
    players = (join_null_safe(named, bounded_broadcast(totals_of_part), DIMENSIONS)
               .groupBy("name").agg(F.array_distinct(F.flatten(F.collect_set("total_ids"))).alias("total_ids"))
               .select(F.explode("total_ids").alias("total_id")).groupBy("total_id").agg(F.count("*").alias("players")))
    return totals.join(players, "total_id", "left").select(
        "level", *DIMENSIONS, "picks", F.coalesce("players", F.lit(0)).alias("players"), "total_points", "median_points")
