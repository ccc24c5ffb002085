"""How likely random picks would have scored at least as much as a player did.

A random pick takes any driver of the race with equal chances.  The points of all picks of a season together follow a
distribution that is worked out, not sampled: the transforms of its races' distributions are multiplied, each raised
to the number of picks made in that race.  So a player with millions of picks costs as much as one with a few.
Players are worked out many at a time, since hardly two of them picked in the same races.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width, in standard deviations, of the stretch of totals that is worked out if all possible totals are more.
#: By Chebyshev's inequality at most 1/144 of the chances lies outside, whatever the points are.
WIDTH = 24

#: Totals that are worked out at once, over all players of a step.
TOTALS_AT_ONCE = 1 << 20

Race = tuple[int, int]


class RandomPicks:
    """Chances of the totals of random picks; ``points`` lists what each driver of a race earned."""

    def __init__(self, points: dict[Race, list[int]]):
        self.place = {race: k for k, race in enumerate(points)}
        self._points = [np.array(earned) for earned in points.values()]
        self._least, self._most, self._mean, self._variance = (
            np.array([f(earned) for earned in self._points]) for f in (np.min, np.max, np.mean, np.var))
        self._transform = lru_cache(4096)(self._transform_of)

    def _transform_of(self, race: int, size: int) -> np.ndarray:
        return np.fft.rfft(np.bincount(self._points[race] % size, minlength=size) / len(self._points[race]))

    def chances(self, picks: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The chance of each row's total or more, for as many random picks as the row has in each race."""
        low, high = picks @ self._least, picks @ self._most
        stretch = np.minimum(high - low + 1, WIDTH * np.sqrt(picks @ self._variance) + 2).astype(np.int64)
        sizes = 1 << np.frexp(stretch)[1].astype(np.int64)
        low = np.where(high - low >= sizes, (picks @ self._mean).astype(np.int64) - sizes // 2, low)
        found = np.empty(len(picks))
        for size in np.unique(sizes).tolist():
            alike, step = np.flatnonzero(sizes == size), max(1, TOTALS_AT_ONCE // size)
            for start in range(0, len(alike), step):
                rows = alike[start:start + step]
                found[rows] = self._at_least(picks[rows], low[rows], totals[rows], size)
        return found

    def _at_least(self, picks: np.ndarray, low: np.ndarray, totals: np.ndarray, size: int) -> np.ndarray:
        """Chances of rows for which ``size`` totals, from ``low`` on, are worked out."""
        product = np.ones((len(picks), size // 2 + 1), complex)
        for race in np.flatnonzero(picks.any(axis=0)).tolist():
            transform, n = self._transform(race, size), picks[:, race]
            product[n > 0] *= transform
            if (more := n > 1).any():
                product[more] *= transform ** (n[more, None] - 1)
        chances = np.take_along_axis(np.fft.irfft(product, size), (low[:, None] + np.arange(size)) % size, axis=1).clip(0)
        at_least = np.cumsum(chances[:, ::-1], axis=1)[:, ::-1].clip(0, 1)
        above = totals - low
        inside = at_least[np.arange(len(picks)), above.clip(0, size - 1)]
        return np.where(above <= 0, 1.0, np.where(above < size, inside, 0.0))

    def chance(self, picks: tuple[tuple[Race, int], ...], total: int) -> float:
        """The chance that random picks, as many in each race as given, score ``total`` or more."""
        row = np.zeros((1, len(self.place)), np.int64)
        for race, count in picks:
            row[0, self.place[race]] += count
        return float(self.chances(row, np.array([total]))[0])


def _chances(points: dict[Race, list[int]]):
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = RandomPicks(points)
        for batch in batches:
            rounds = batch.column("rounds")
            player = np.repeat(np.arange(len(batch)), np.diff(rounds.offsets.to_numpy()))
            made = rounds.flatten()
            races = zip(batch.column("season").to_numpy()[player].tolist(), made.field("round_number").to_pylist(), strict=True)
            picks = np.zeros((len(batch), len(random.place)), np.int64)
            picks[player, [random.place[race] for race in races]] = made.field("n").to_numpy()
            found = random.chances(picks, batch.column("total_points").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("season", "name", "picks", "total_points")), pa.array(found, pa.float64())],
                                             ["season", "name", "picks", "total_points", "chance"])

    return chances


def skill_or_luck(scored: DataFrame, driver_points: DataFrame) -> DataFrame:
    """(season, name, picks, total_points, chance) of every player with a pick that matched a result.

    ``driver_points`` has the points of every driver of a race (season, round_number, driver_id, points).  ``chance`` is that
    of random picks, one in the race of each of the player's picks, to score as much or more; a low one speaks for skill.
    """
    # A few hundred races of some twenty drivers, however many players there are.
    races = driver_points.groupBy("season", "round_number", "driver_id").agg(F.max("points").alias("points")).groupBy("season", "round_number").agg(
        F.collect_list("points").alias("points"))
    points = {(r.season, r.round_number): r.points for r in races.collect()}
    by_round = scored.where(F.col("round_number").isNotNull()).groupBy("season", "name", "round_number").agg(
        F.count("*").alias("n"), F.sum("total_points").alias("total_points"))
    players = by_round.groupBy("season", "name").agg(
        F.sum("n").alias("picks"), F.sum("total_points").cast("bigint").alias("total_points"),
        F.sort_array(F.collect_list(F.struct("round_number", "n"))).alias("rounds"))
    return players.mapInArrow(_chances(points), "season int, name string, picks long, total_points long, chance double")
