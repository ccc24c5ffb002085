"""Chances of winning a season whose last rounds are still to come.

Every remaining round repeats one of the past rounds, drawn with equal chances and for all players alike.  A few
thousand such endings are drawn once.  Each partition of players reports the highest total it sees in each ending; the
highest of all then says in how many endings a player comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import plain_round
from pitwall.operators.sizing import materialized

#: Endings drawn.  The standard error of a chance is at most 0.0036.
ENDINGS = 20_000
#: Players whose totals are computed at once.
PLAYERS = 256


def draw_endings(past: int, remaining: int, seed: int = 0) -> np.ndarray:
    """How often each past round (row) repeats in each ending (column)."""
    return np.random.default_rng(seed).multinomial(remaining, np.full(past, 1 / past), ENDINGS).T.astype(np.float64)


def _totals(batch: pa.RecordBatch, endings: np.ndarray) -> Iterator[np.ndarray]:
    """Final totals of a few players at a time (row) in each ending (column)."""
    now = batch.column("total_points").to_numpy().astype(np.float64)
    earned = batch.column("earned").flatten().to_numpy().astype(np.float64).reshape(len(batch), len(endings))
    for k in range(0, len(batch), PLAYERS):
        yield now[k:k + PLAYERS, None] + earned[k:k + PLAYERS] @ endings


def _highest(endings: np.ndarray):
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full(endings.shape[1], -np.inf)
        for batch in batches:
            for totals in _totals(batch, endings):
                best = np.maximum(best, totals.max(axis=0))
        if np.isfinite(best[0]):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best))), pa.array(best)], ["ending", "best"])

    return highest


def _chances(endings: np.ndarray, best: np.ndarray):
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wins = [(totals >= best).mean(axis=1) for totals in _totals(batch, endings)]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(np.concatenate([np.zeros(0), *wins]))], ["name", "win_chance"])

    return chances


def _contenders(players: DataFrame, remaining: int) -> DataFrame:
    """Players who could still finish level with the present leader: the others win in no ending at all."""
    leader = players.agg(F.max(F.struct("total_points", "earned")).alias("leader")).first()["leader"]
    gains = F.zip_with("earned", F.array(*[F.lit(x) for x in leader["earned"]]), lambda own, other: own - other)
    return players.where(F.col("total_points") + remaining * F.array_max(gains) >= leader["total_points"])


def title_odds(scored: DataFrame, season: int, past: list[int], remaining: int) -> DataFrame:
    """(season, name, total_points, expected_total, win_chance) for every player with picks in the season.

    ``past`` are the rounds with results, ``remaining`` is how many are still to come.  A player scores again what that player
    scored in the round that is repeated, nothing if there was no pick.  Players level at the top all win.  Chances come
    from a fixed set of random endings, so they are the same in every run and off by 0.02 at most.
    """
    season_picks = scored.where(F.col("season") == season).withColumn("round_number", plain_round(F.col("sheet")))
    in_round = [F.sum(F.when(F.col("round_number") == r, F.col("total_points")).otherwise(0)) for r in past]
    players = materialized(season_picks.groupBy("name").agg(F.sum("total_points").alias("total_points"), F.array(*in_round).alias("earned")))
    expected = F.col("total_points") + remaining * F.aggregate("earned", F.lit(0).cast("bigint"), lambda a, x: a + x) / len(past)
    if players.isEmpty():
        contenders = players.select("name", F.lit(0.0).alias("win_chance"))
    else:
        endings, rivals = draw_endings(len(past), remaining), _contenders(players, remaining)
        # One number for each ending, however many players there are.
        highest = rivals.mapInArrow(_highest(endings), "ending long, best double").groupBy("ending").agg(F.max("best").alias("best"))
        best = highest.toPandas().sort_values("ending")["best"].to_numpy()
        contenders = rivals.mapInArrow(_chances(endings, best), "name string, win_chance double")
    named = contenders.select(F.col("name").alias("rival"), "win_chance")
    return players.join(named, F.col("name").eqNullSafe(F.col("rival")), "left").select(
        F.lit(season).cast("int").alias("season"), "name", "total_points", expected.cast("double").alias("expected_total"),
        F.coalesce("win_chance", F.lit(0.0)).alias("win_chance"))
