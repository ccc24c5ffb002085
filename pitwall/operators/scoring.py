"""Score picks against results and derive the standings columns.

Plan shape at scale:

* picks are the only table that grows with the league; results, sprint rows and
  the points table are keyed by race and stay small.  They are joined to picks
  with size-checked broadcasts, so scoring picks is a map-only pass with no
  shuffle of picks (and no skew from a heavily picked driver).
* both ranks come from score histograms, which hold one row per distinct score of
  a round and are broadcast.  One pass over the picks counts them.
* running totals and averages are windows over one player's picks of a season, so
  picks are shuffled once, by (season, name).  They are sorted by season, as they are
  written, and then by a hash of the name, which is compared faster than the name.
  Players with more than ``HOT_KEY_ROWS`` picks in a season, whose
  picks would fill one task, and leagues of at most ``STANDINGS_BROADCAST_KEYS``
  picks are not shuffled: their standings are worked out from one counted row per
  (season, name, round_number, total_points) and broadcast to the picks.
* what a pick earns follows from its season, driver and race as typed, so a large league
  scores each such choice once and shuffles its number with the picks, not its columns.
* the same pass counts picks by a hash of the player's name; only a crowded hash
  value can hold such a player, so players are not counted one by one without need.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.sizing import BROADCAST_MAX_ROWS, bounded_broadcast, join_null_safe, materialized

# Picks of one player in one season that a single task should handle.
HOT_KEY_ROWS = 2_000_000

# Scored picks up to which the standings table is broadcast to them instead of shuffling them.
STANDINGS_BROADCAST_KEYS = 1_000_000

# Picks that one task of a large league sorts and writes.
PICKS_PER_TASK = 1_000_000

# Hash values that player names are counted by to notice players with very many picks.
NAME_HASHES = 4096

# Different choices of driver and race, as typed, up to which each is scored once for all players.
MAX_CHOICES = 200_000

STANDINGS_KEY = ["season", "name", "round_number", "total_points"]
SCORE = ["season", "round_number", "total_points"]
CHOICE = ["season", "driver", "race_name"]

BASIC_COLUMNS = ["season", "name", "race_date", "race_year", "race_name", "round_number", "driver",
                 "driver_id", "constructor", "constructor_id", "grid", "gp_position", "sprint_position",
                 "fastest_lap_rank", "gp_points", "sprint_points", "fastest_lap_points", "total_points"]

EXTENDED_COLUMNS = ["season", "name", "race_date", "race_year", "race_name", "round_number", "driver",
                    "driver_id", "constructor", "constructor_id", "grid", "expected_points", "gp_position",
                    "sprint_position", "fastest_lap_rank", "gp_points", "sprint_points", "fastest_lap_points",
                    "total_points", "points_variance", "cumulative_points", "rank_best_week",
                    "rank_individual_gp", "avg_individual_points_gp"]

BASIC_DDL = ("season INT, name STRING, race_date DATE, race_year INT, race_name STRING, round_number INT, "
             "driver STRING, driver_id STRING, constructor STRING, constructor_id STRING, grid INT, "
             "gp_position INT, sprint_position INT, fastest_lap_rank INT, gp_points INT, sprint_points INT, "
             "fastest_lap_points INT, total_points INT")

EXTENDED_DDL = ("season INT, name STRING, race_date DATE, race_year INT, race_name STRING, round_number INT, "
                "driver STRING, driver_id STRING, constructor STRING, constructor_id STRING, grid INT, "
                "expected_points INT, gp_position INT, sprint_position INT, fastest_lap_rank INT, "
                "gp_points INT, sprint_points INT, fastest_lap_points INT, total_points INT, "
                "points_variance INT, cumulative_points BIGINT, rank_best_week BIGINT, "
                "rank_individual_gp BIGINT, avg_individual_points_gp DOUBLE")


def _lookup(scoring: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    return scoring.select(F.col("position").alias(key), F.col(column).alias(alias))


def score_picks(picks: DataFrame, results: DataFrame, sprint: DataFrame, scoring: DataFrame,
                sides_stored: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Every pick with its matching results and sprint rows and the points they earn.

    Left joins on (season, driver, race_name) with exact text: every pick
    survives, NULL keys never match, and duplicate right-hand rows multiply.
    ``sides_stored`` says results and sprint rows are already stored or
    checkpointed, so their size check needs no extra materialisation.
    ``carry`` names further columns of picks to keep.
    """
    res = results.select("season", "driver", "race_name", "race_year", "round_number", "driver_id",
                         "constructor", "constructor_id", "grid",
                         F.col("position").alias("gp_position"), "fastest_lap_rank")
    spr = sprint.select("season", "driver", "race_name", F.col("position").alias("sprint_position"))
    points = bounded_broadcast(scoring.select("position", "gp", "sprint", "fastest_lap"), materialize=False)
    keys = ["season", "driver", "race_name"]
    carried = [c for c in ("season", "sheet", "name", "race_date", "race_name", "driver", *carry) if c in picks.columns]
    scored = (picks.select(*carried)
              .join(bounded_broadcast(res, materialize=not sides_stored), keys, "left")
              .join(bounded_broadcast(spr, materialize=not sides_stored), keys, "left")
              .join(_lookup(points, "grid", "gp", "expected_points"), "grid", "left")
              .join(_lookup(points, "gp_position", "gp", "gp_points"), "gp_position", "left")
              .join(_lookup(points, "sprint_position", "sprint", "sprint_points"), "sprint_position", "left")
              .join(_lookup(points, "fastest_lap_rank", "fastest_lap", "fastest_lap_points"),
                    "fastest_lap_rank", "left"))
    total = (F.coalesce("gp_points", F.lit(0)) + F.coalesce("sprint_points", F.lit(0))
             + F.coalesce("fastest_lap_points", F.lit(0)))
    return scored.withColumns({
        "total_points": total.cast("int"),
        "points_variance": (total - F.coalesce("expected_points", F.lit(0))).cast("int"),
    })


def basic_facts(scored: DataFrame) -> DataFrame:
    return scored.select(*BASIC_COLUMNS)


def _rank_from_histogram(hist: DataFrame, group: list[str], alias: str) -> DataFrame:
    """1 + number of rows in ``group`` with a strictly higher total, from a score histogram."""
    higher = (Window.partitionBy(*group).orderBy(F.desc("total_points"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return hist.withColumn(alias, (F.lit(1) + F.coalesce(F.sum("n").over(higher), F.lit(0))).cast("bigint"))


def key_counts(scored: DataFrame) -> DataFrame:
    """Rows per standings key, partially aggregated before the shuffle."""
    return scored.groupBy(*STANDINGS_KEY).agg(F.count(F.lit(1)).alias("n"))


def rank_table(scores: DataFrame) -> DataFrame:
    """Both ranks of every (season, round_number, total_points), from the number n of picks with each."""
    season_hist = scores.groupBy("season", "total_points").agg(F.sum("n").alias("n"))
    season_rank = _rank_from_histogram(season_hist, ["season"], "rank_best_week").drop("n")
    round_rank = _rank_from_histogram(scores, ["season", "round_number"], "rank_individual_gp").drop("n")
    return round_rank.join(season_rank, ["season", "total_points"])


def with_player_totals(rows: DataFrame, player_key: Sequence[str | Column] = ("season", "name")) -> DataFrame:
    """Add running totals and averages to rows that each stand for ``n`` picks with the same player, round and total."""
    # Both windows have one order, so that Spark walks through the picks once for them.
    by_round = Window.partitionBy(*player_key).orderBy(F.asc_nulls_last("round_number"))
    running = by_round.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    player = by_round.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = F.col("total_points").cast("bigint") * F.col("n")
    return rows.select(
        "*", F.sum(weighted).over(running).cast("bigint").alias("cumulative_points"),
        (F.sum(weighted).over(player) / F.sum("n").over(player)).cast("double").alias("avg_individual_points_gp"))


def with_standings(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the standings columns to rows that each stand for ``n`` picks with the same player, round and total."""
    return join_null_safe(with_player_totals(rows), ranks, SCORE).drop("n")


def _from_key_counts(scored: DataFrame, ranks: DataFrame) -> DataFrame:
    """Extended facts without a shuffle of picks, for few players or few picks."""
    fine = materialized(key_counts(scored))
    keyed = with_standings(fine, ranks)
    if fine.count() <= BROADCAST_MAX_ROWS:
        keyed = F.broadcast(keyed)
    return join_null_safe(scored, keyed, STANDINGS_KEY, "left").select(*EXTENDED_COLUMNS)


def _with_name_hash(picks: DataFrame) -> DataFrame:
    return picks.withColumn("name_hash", F.pmod(F.hash("name"), F.lit(NAME_HASHES)))


def _counts_and_crowds(hashed: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The number n of picks per ``key`` (which holds the season), and per season and hash of the player's name, in one pass."""
    counts = materialized(hashed.groupingSets([key, ["season", "name_hash"]], *key, "name_hash").agg(
        F.grouping("name_hash").alias("of_key"), F.count(F.lit(1)).alias("n")))
    return (counts.where("of_key = 1").select(*key, "n"),
            counts.where("of_key = 0").select("season", "name_hash", "n"))


def extended_facts(scored: DataFrame, hot_key_rows: int = HOT_KEY_ROWS,
                   broadcast_keys: int = STANDINGS_BROADCAST_KEYS) -> DataFrame:
    """Scored picks with running totals, ranks and player averages per season.

    Up to ``broadcast_keys`` picks, and for players with more than ``hot_key_rows``
    picks in a season, the standings are broadcast to the picks; all other picks are
    shuffled by season and player.
    """
    hashed, crowd = _with_name_hash(scored), ["season", "name_hash"]
    scores, crowds = _counts_and_crowds(hashed, SCORE)
    ranks = bounded_broadcast(rank_table(scores), materialize=False)
    if (scores.agg(F.sum("n")).first()[0] or 0) <= broadcast_keys:
        return _from_key_counts(scored, ranks)
    crowded = crowds.where(F.col("n") > hot_key_rows).select(*crowd)
    if crowded.isEmpty():
        return with_standings(scored.withColumn("n", F.lit(1)), ranks).select(*EXTENDED_COLUMNS)
    player = ["season", "name"]
    hot = bounded_broadcast(join_null_safe(hashed, F.broadcast(crowded), crowd, "left_semi")
                            .groupBy(*player).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_key_rows).select(*player))
    others = join_null_safe(scored, hot, player, "left_anti").withColumn("n", F.lit(1))
    return with_standings(others, ranks).select(*EXTENDED_COLUMNS).unionAll(
        _from_key_counts(join_null_safe(scored, hot, player, "left_semi"), ranks))


def facts_of_picks(picks: DataFrame, results: DataFrame, sprint: DataFrame, scoring: DataFrame,
                   hot_key_rows: int = HOT_KEY_ROWS, broadcast_keys: int = STANDINGS_BROADCAST_KEYS,
                   max_choices: int = MAX_CHOICES) -> DataFrame:
    """The rows of :func:`extended_facts` for picks; results and sprint rows must be stored or checkpointed.

    What a pick earns depends on its season, driver and race only.  In a large league each such choice is scored once,
    and the shuffle by player carries its number instead of all columns that follow from it.
    """
    choices, crowds = _counts_and_crowds(_with_name_hash(picks), CHOICE)
    n_picks, n_choices = choices.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if n_picks <= broadcast_keys or n_choices > max_choices or not crowds.where(F.col("n") > hot_key_rows).isEmpty():
        return extended_facts(score_picks(picks, results, sprint, scoring, sides_stored=True), hot_key_rows, broadcast_keys)
    outcomes = materialized(score_picks(choices, results, sprint, scoring, sides_stored=True, carry=["n"])
                            .withColumn("outcome", F.monotonically_increasing_id()))
    ranks = rank_table(outcomes.groupBy(*SCORE).agg(F.sum("n").alias("n")))
    details = bounded_broadcast(join_null_safe(outcomes, ranks, SCORE).drop(*SCORE, "n"))
    earned = bounded_broadcast(outcomes.select(*CHOICE, "outcome", "round_number", "total_points"), materialize=False)
    chosen = join_null_safe(picks.select("name", "race_date", *CHOICE), earned, CHOICE).drop("driver", "race_name")
    # Few large tasks would leave most cores idle while the last ones end.
    tasks = max(picks.sparkSession.sparkContext.defaultParallelism, math.ceil(n_picks / PICKS_PER_TASK))
    chosen = chosen.repartition(tasks, "season", "name")
    # Names often begin alike, so the sort compares their hashes first.
    player = ["season", F.xxhash64("name"), "name"]
    return with_player_totals(chosen.withColumn("n", F.lit(1)), player).join(details, "outcome").select(*EXTENDED_COLUMNS)


def driver_round_points(results: DataFrame, sprint: DataFrame, scoring: DataFrame) -> DataFrame:
    """Fantasy points of every driver in every stored round, from results, sprint and fastest lap.

    One row per (season, round_number, driver_id) present in results or
    sprint; parts without a row or a points-table match count 0.  Carries the
    results row's driver name, constructor and position where there is one.
    """
    gp = _lookup(scoring, "position", "gp", "gp_part")
    fl = _lookup(scoring, "fastest_lap_rank", "fastest_lap", "fl_part")
    sp = _lookup(scoring, "sprint_position", "sprint", "sprint_part")
    res = (results.select("season", "round_number", "driver_id", "driver", "constructor", "constructor_id",
                          "position", "fastest_lap_rank", "grid", F.lit(True).alias("in_results"))
           .join(gp, "position", "left")
           .join(fl, "fastest_lap_rank", "left"))
    spr = (sprint.select("season", "round_number", "driver_id", F.col("position").alias("sprint_position"))
           .join(sp, "sprint_position", "left"))
    both = res.join(spr, ["season", "round_number", "driver_id"], "full")
    return both.withColumns({
        "gp_points": F.coalesce("gp_part", F.lit(0)).cast("int"),
        "fastest_lap_points": F.coalesce("fl_part", F.lit(0)).cast("int"),
        "sprint_points": F.coalesce("sprint_part", F.lit(0)).cast("int"),
        "in_results": F.coalesce("in_results", F.lit(False)),
    }).withColumn("points", (F.col("gp_points") + F.col("fastest_lap_points") + F.col("sprint_points")).cast("int"))
