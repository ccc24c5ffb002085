"""Approximate nearest neighbours along several shifted Hilbert curves.

Every curve orders all vectors by the Hilbert key of a random, shifted projection, and is cut into
ranges of about equal numbers.  Each range is one place in Spark; a query visits its own range and both neighbours on
every curve.  What it finds there is merged and ranked by exact distances on the original vectors.

Ranges are shares of the table, so recall doesn't fall as a table grows.  How fine they can be depends on the data: recall
is measured on the sample that the curves are fitted on, and the finest ranges that reach the wanted recall are taken.
Clustered vectors get hundreds of ranges, so a query meets a small part of the table; vectors without any structure
get few, and the search costs as much as comparing all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.hilbert import hilbert_keys
from pitwall.session import scratch_root

CURVES = 14
#: Numbers of ranges to choose from, finest first; the last is taken if none reaches the wanted recall.
RANGES = (512, 256, 128, 64, 32, 16)
#: Share of the nearest neighbours in the sample that a query must meet.
RECALL = 0.97
#: Curves and cuts are fitted on at most so many vectors; all vectors are placed on them.
SAMPLE_VECTORS = 4096
#: Vectors and queries that meet in one task at most, about; fuller ranges are split into several pairs.
PART_ROWS = 50_000
_AXES, _BITS = 8, 7


@dataclass(frozen=True)
class Curves:
    """Projections, their scales and the keys at which each curve is cut."""

    directions: np.ndarray
    low: np.ndarray
    span: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, curves: int, choices: tuple[int, ...], k: int) -> Curves:
        """Curves for a sample, cut into the finest ranges in which its vectors meet their ``k`` nearest others."""
        rng, width = np.random.default_rng(5), sample.shape[1]
        axes = min(_AXES, width)
        directions = np.stack([np.linalg.qr(rng.normal(size=(width, axes)))[0] for _ in range(curves)])
        spots = sample @ directions
        low, high = np.quantile(spots, (0.01, 0.99), axis=1)
        span = np.maximum((high - low).max(axis=1, keepdims=True), 1e-300) * 1.5
        low = low - span * rng.uniform(0, 1 / 3, low.shape)
        fitted = Curves(directions, low, span, np.zeros((curves, 0), np.int64))
        keys = np.stack([fitted.keys(sample, c) for c in range(curves)])
        near = _nearest_in_sample(sample, k)
        for ranges in choices:
            cuts = np.sort(keys, axis=1)[:, np.arange(1, ranges) * len(sample) // ranges]
            at = np.stack([np.searchsorted(*pair, "right") for pair in zip(cuts, keys, strict=True)])
            missed = (np.abs(at[:, near] - at[:, :, None]) > 1).all(axis=0)
            if missed.sum() <= (1 - RECALL) * missed.size:
                break
        return Curves(directions, low, span, cuts)

    def shares(self, sample: np.ndarray) -> np.ndarray:
        """The share of the sample in each range (column) of each curve (row)."""
        ranges = self.cuts.shape[1] + 1
        return np.stack([np.bincount(self.ranges(sample, c), minlength=ranges) for c in range(len(self.cuts))]) / len(sample)

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        cells = (vectors @ self.directions[curve] - self.low[curve]) / self.span[curve] * (1 << _BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << _BITS) - 1).astype(np.int64), _BITS)

    def ranges(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), "right")


def _nearest_in_sample(sample: np.ndarray, k: int) -> np.ndarray:
    """The rows of the ``k`` nearest other vectors of each vector."""
    k, squares, near = min(k, len(sample) - 1), (sample**2).sum(axis=1), []
    for a in range(0, len(sample), 256):
        rough = squares - 2 * sample[a:a + 256] @ sample.T
        rough[np.arange(len(rough)), np.arange(a, a + len(rough))] = np.inf
        near.append(np.argpartition(rough, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _visits(curves: Curves, parts: np.ndarray, query_parts: np.ndarray) -> tuple:
    """Rows (place, role, id, vector) for vectors, and the same for queries, which also visit neighbouring ranges.

    A range's vectors are dealt into ``parts`` and its visiting queries into ``query_parts``; each two of them meet in one place.
    """
    count, ranges = parts.shape
    first_place = np.cumsum((parts * query_parts).ravel()).reshape(parts.shape) - parts * query_parts

    def place(batches: Iterator[pa.RecordBatch], is_query: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            own, others = (query_parts, parts) if is_query else (parts, query_parts)
            for curve in range(count):
                at = curves.ranges(vectors, curve)
                for step in (-1, 0, 1) if is_query else (0,):
                    rows = np.flatnonzero((at + step >= 0) & (at + step < ranges))
                    to = at[rows] + step
                    for other in range(others[curve].max()):
                        rows, to = rows[other < others[curve, to]], to[other < others[curve, to]]
                        mine = ids[rows] // 100 % own[curve, to]
                        pair = mine * parts[curve, to] + other if is_query else other * parts[curve, to] + mine
                        chosen = batch.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([pa.array(first_place[curve, to] + pair), pa.array(np.full(len(rows), 0 if is_query else 1, np.int32)), chosen.column(0), chosen.column(1)], ["place", "role", "id", "vector"])

    return (lambda b: place(b, False)), (lambda b: place(b, True))


def _nearest(keep: int):
    """The ``keep`` nearest vectors of each query in every place; a place's queries come before its vectors."""
    def result(place: dict) -> pa.RecordBatch:
        rows = np.flatnonzero(np.isfinite(place["score"].ravel()))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(place["ids"], keep)[rows]), pa.array(place["found"].ravel()[rows]), pa.array(place["score"].ravel()[rows])], ["query", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict = {"at": None}
        for batch in batches:
            at, role, ids, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(), _matrix(batch.column(3)).astype(np.float64)
            edges = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (role[1:] != role[:-1]), [True]))) if len(at) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if at[a] != place["at"]:
                    if place["at"] is not None:
                        yield result(place)
                    place = {"at": at[a], "ids": np.zeros(0, np.int64), "queries": np.zeros((0, vectors.shape[1])), "found": np.zeros((0, keep), np.int64), "score": np.zeros((0, keep))}
                if role[a] == 0:
                    place["ids"] = np.append(place["ids"], ids[a:b])
                    place["queries"] = np.vstack((place["queries"], vectors[a:b]))
                    place["found"] = np.zeros((len(place["ids"]), keep), np.int64)
                    place["score"] = np.full((len(place["ids"]), keep), np.inf)
                    continue
                for c in range(0, len(place["ids"]), 256):
                    _merge(place, slice(c, c + 256), ids[a:b], vectors[a:b], keep)
        if place["at"] is not None:
            yield result(place)

    return search


def _merge(place: dict, rows: slice, ids: np.ndarray, vectors: np.ndarray, keep: int) -> None:
    queries = place["queries"][rows]
    rough = (vectors**2).sum(axis=1) - 2 * queries @ vectors.T
    near = np.argpartition(rough, min(keep + 4, len(ids)) - 1, axis=1)[:, :keep + 4]
    score = np.sqrt(((queries[:, None] - vectors[near]) ** 2).sum(axis=2))
    score, found = np.hstack((place["score"][rows], score)), np.hstack((place["found"][rows], ids[near]))
    best = np.lexsort((found, score), axis=1)[:, :keep]
    place["score"][rows], place["found"][rows] = np.take_along_axis(score, best, 1), np.take_along_axis(found, best, 1)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, curves: int = CURVES, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest other rows for every row that fits the SQL condition ``is_query``.

    ``vectors`` has vec_id and embedding; other columns are ignored.  The score is the Euclidean distance in double precision;
    ties go to the smaller vec_id.  Rows take no part if the vector is null, zero, holds null or non-finite numbers,
    or has another length than most, or if vec_id is null.  Equal vectors are searched once, so copies cost nothing and never
    crowd out others.
    """
    spark = vectors.sparkSession
    scratch_root(spark)
    whole = F.expr("vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    rows = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == length["length"])

    # One row for each different vector, with as many of its smallest ids as an answer can need.
    order = Window.partitionBy("vector").orderBy("vec_id")
    smallest = rows.select("vec_id", "vector").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    kinds = smallest.groupBy("vector").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")).checkpoint()
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(kinds.select("id", "vector"), "vector").checkpoint()
    queries = asking.groupBy("id").agg(F.first("vector").alias("vector"))

    sample = _matrix(kinds.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks())
    total = kinds.count()
    # No range holds fewer vectors than an answer needs; of two ranges a query visits both.
    ranges = tuple(n for n in ranges if n * (k + 1) <= total) or (max(2, total // (k + 1)),)
    # In the sample, so many neighbours reach about as far as ``k`` do among all vectors.
    fitted = Curves.fit(sample, curves, ranges, -(-k * len(sample) // max(1, total)))
    share = fitted.shares(sample)
    visitors = share + np.pad(share, ((0, 0), (1, 0)))[:, :-1] + np.pad(share, ((0, 0), (0, 1)))[:, 1:]
    parts, query_parts = (np.ceil(rows * part / PART_ROWS).clip(1).astype(np.int64) for rows, part in ((total, share), (queries.count(), visitors)))
    place, visit = _visits(fitted, parts, query_parts)
    kind = "place long, role int, id long, vector array<double>"
    meeting = kinds.select("id", "vector").mapInArrow(place, kind).union(queries.select("id", "vector").mapInArrow(visit, kind))
    near = meeting.repartition("place").sortWithinPartitions("place", "role").mapInArrow(_nearest(k + 1), "query long, id long, score double").distinct()

    found = near.join(kinds.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    answers = asking.select("query_id", F.col("id").alias("query")).join(found, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
