"""League views over scored picks and the stored picks table.

These inputs grow with the number of players, so every operator aggregates
first (with map-side partial aggregation) and only then applies windows or
joins, on tables with one row per player and round at most.  Ranks over all
players use value histograms (:mod:`pitwall.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import plain_round
from pitwall.operators.ranking import rank_table, with_rank_desc
from pitwall.operators.sizing import bounded_broadcast, materialized


def _round_of_sheet(picks: DataFrame) -> DataFrame:
    return picks.withColumn("round_number", plain_round(F.col("sheet")))


def player_round_scores(facts: DataFrame) -> DataFrame:
    """Points per player and round with a running season total; the NULL round comes last."""
    per_round = facts.groupBy("season", "name", "round_number").agg(
        F.count(F.lit(1)).alias("picks"),
        F.sum("total_points").cast("bigint").alias("round_points"))
    running = (Window.partitionBy("season", "name").orderBy(F.asc_nulls_last("round_number"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.withColumn("running_points", F.sum("round_points").over(running).cast("bigint"))


def season_standings(facts: DataFrame) -> DataFrame:
    """League table per season: totals, picks, rounds and a competition standing."""
    table = facts.groupBy("season", "name").agg(
        F.sum("total_points").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("picks"),
        F.count_distinct("round_number").alias("rounds"))
    return with_rank_desc(table, ["season"], "total_points", "standing")


def round_leaderboard(round_scores: DataFrame, top: int = 10) -> DataFrame:
    """Players placed ``top`` or better in each round; ties at the cut-off all included.

    The players' round scores are written once, so ranking them does not score the picks again.
    """
    scores = materialized(round_scores.where(F.col("round_number").isNotNull())
                          .select("season", "round_number", "name", "round_points"))
    places = rank_table(scores, ["season", "round_number"], "round_points", "place").where(F.col("place") <= top)
    return (scores.join(bounded_broadcast(places, materialize=False), ["season", "round_number", "round_points"])
            .select("season", "round_number", "name", "round_points", "place"))


def driver_pick_value(facts: DataFrame) -> DataFrame:
    """Picks drawn and average fantasy points per picked driver text."""
    return (facts.groupBy("season", "driver").agg(
        F.count(F.lit(1)).alias("picks"),
        F.sum("total_points").cast("bigint").alias("points"))
        .withColumn("avg_points", F.col("points") / F.col("picks")))


def points_variance_by_driver(facts: DataFrame) -> DataFrame:
    """How far picks of a result driver scored above or below their grid-based expectation."""
    return (facts.where(F.col("driver_id").isNotNull())
            .groupBy("season", "driver_id").agg(
                F.count(F.lit(1)).alias("picks"),
                F.sum("points_variance").cast("bigint").alias("total_variance"),
                F.count_if(F.col("points_variance") > 0).alias("beat"))
            .withColumn("avg_variance", F.col("total_variance") / F.col("picks"))
            .select("season", "driver_id", "picks", "total_variance", "avg_variance", "beat"))


def constructor_pick_share(facts: DataFrame) -> DataFrame:
    """Pick counts, share of the season's picks and points per constructor (NULL: unmatched picks)."""
    per = facts.groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.sum("total_points").cast("bigint").alias("points"))
    season_total = F.sum("picks").over(Window.partitionBy("season"))
    return per.select("season", "constructor_id", "picks", (F.col("picks") / season_total).alias("share"), "points")


def player_regret(facts: DataFrame, best: DataFrame) -> DataFrame:
    """Per player and round: best pick, best possible single pick, and the shortfall."""
    mine = (facts.where(F.col("round_number").isNotNull())
            .groupBy("season", "name", "round_number").agg(F.max("total_points").alias("best_pick")))
    top = best.groupBy("season", "round_number").agg(F.max("points").alias("best_possible"))
    return (mine.join(bounded_broadcast(top), ["season", "round_number"])
            .select("season", "name", "round_number", "best_pick", "best_possible",
                    (F.col("best_possible") - F.col("best_pick")).cast("int").alias("regret")))


def driver_pick_share(picks: DataFrame) -> DataFrame:
    """Per round: picks of each driver text and their share of the round's picks."""
    per = _round_of_sheet(picks).groupBy("season", "round_number", "driver").agg(
        F.count(F.lit(1)).alias("picks"))
    round_total = F.sum("picks").over(Window.partitionBy("season", "round_number"))
    return per.withColumn("share", F.col("picks") / round_total)


def player_participation(picks: DataFrame) -> DataFrame:
    """Rounds entered, picks made and first/last round per player and season."""
    return (_round_of_sheet(picks).where(F.col("name").isNotNull())
            .groupBy("season", "name").agg(
                F.count_distinct("round_number").alias("rounds"),
                F.count(F.lit(1)).alias("picks"),
                F.min("round_number").alias("first_round"),
                F.max("round_number").alias("last_round")))


def player_longest_streak(picks: DataFrame) -> DataFrame:
    """Longest run of consecutive rounds entered per player and season, and where it starts.

    Gaps and islands: within a player's distinct rounds, round minus its row
    number is constant along a run of consecutive rounds.
    """
    entered = _round_of_sheet(picks).where(F.col("name").isNotNull()).select(
        "season", "name", "round_number").distinct()
    order = Window.partitionBy("season", "name").orderBy("round_number")
    runs = (entered.withColumn("_island", F.col("round_number") - F.row_number().over(order))
            .groupBy("season", "name", "_island").agg(
                F.count(F.lit(1)).cast("int").alias("length"), F.min("round_number").alias("start")))
    best = runs.groupBy("season", "name").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start"))).alias("b"))
    return best.select("season", "name", (-F.col("b.neg")).cast("int").alias("longest"),
                       F.col("b.start").alias("streak_start"))


def player_retention(picks: DataFrame) -> DataFrame:
    """Players per season, how many return the next season, and how many are new."""
    players = picks.where(F.col("name").isNotNull()).select("season", "name").distinct()
    nxt = players.select((F.col("season") - 1).alias("season"), "name", F.lit(True).alias("_next"))
    prev = players.select((F.col("season") + 1).alias("season"), "name", F.lit(True).alias("_prev"))
    flagged = (players.join(nxt, ["season", "name"], "left").join(prev, ["season", "name"], "left"))
    return flagged.groupBy("season").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("_next").isNotNull()).alias("returning"),
        F.count_if(F.col("_prev").isNull()).alias("new"))


def duplicate_pick_groups(picks: DataFrame) -> DataFrame:
    """Groups of two or more identical pick rows within a tab (NULL equal to NULL)."""
    cols = ["season", "sheet", "name", "race_date", "race_name", "driver"]
    return picks.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def multi_pick_rounds(picks: DataFrame) -> DataFrame:
    """Player tabs with two or more distinct driver texts picked."""
    return (picks.where(F.col("name").isNotNull())
            .groupBy("season", "sheet", "name").agg(
                F.count_distinct("driver").alias("drivers"),
                F.count(F.lit(1)).alias("rows"))
            .where(F.col("drivers") >= 2))


def name_key(name):
    trimmed = F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(trimmed)


def player_name_variants(picks: DataFrame) -> DataFrame:
    """Player names that differ only in case or surrounding white space, with a canonical spelling."""
    per = (picks.where(F.col("name").isNotNull()).groupBy("season", "name")
           .agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("_norm", name_key(F.col("name"))))
    groups = per.groupBy("season", "_norm").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("name").alias("name"))).alias("_best"))
    shared = groups.where(F.col("_variants") >= 2).select("season", "_norm", F.col("_best.name").alias("canonical"))
    return per.join(shared, ["season", "_norm"]).select("season", "name", "canonical", "rows")


def unmatched_picks(scored: DataFrame, results: DataFrame) -> DataFrame:
    """Picks that matched no results row, grouped, with the first cause that applies.

    Before a race all its picks are unmatched and share one race name, so the tables of races and
    entrants are broadcast (after a size check) instead of gathering those picks by race.
    """
    missing = _round_of_sheet(scored.where(F.col("round_number").isNull()).drop("round_number"))
    groups = missing.groupBy("season", "round_number", "name", "race_name", "driver").agg(
        F.count(F.lit(1)).alias("picks"))
    races = results.select("season", "race_name").distinct().withColumn("_raced", F.lit(True))
    entrants = (results.select("season", "race_name", "driver").distinct()
                .withColumn("_entered", F.lit(True)))
    flagged = (groups.join(bounded_broadcast(races, materialize=False), ["season", "race_name"], "left")
               .join(bounded_broadcast(entrants, materialize=False), ["season", "race_name", "driver"], "left"))
    cause = (F.when(F.col("_raced").isNull(), "not raced")
             .when(F.col("driver").isNull(), "no driver")
             .when(F.col("_entered").isNull(), "unknown driver")
             .otherwise("other"))
    return flagged.select("season", "round_number", "name", "race_name", "driver", "picks",
                          cause.alias("cause"))
