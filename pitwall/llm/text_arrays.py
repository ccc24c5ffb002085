"""Whole Arrow batches of text as numpy arrays: words, shingles and windows by fingerprint.

Texts stay in Arrow's own buffer; words are found and hashed with a few vector
operations per batch instead of a Python loop per word.  A word is a run of bytes
other than tab, line feed, vertical tab, form feed, carriage return and space.
Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 19
#: Rows of long texts that travel between Spark and Python at once, and their bytes (a longer text travels alone).
BATCH_ROWS = 1000
BATCH_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches of this session hold at most BATCH_ROWS rows and BATCH_BYTES bytes, so that long texts fit in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64; only tables for usual slices are kept."""
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(max(n, 2 * SLICE_BYTES), base & _MASK, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table, out=table))
    if n <= 2 * SLICE_BYTES:
        _powers[:] = tables
    return tables[0][:n], tables[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each fingerprint over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry: the end); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``most`` bytes each, so memory does not follow the batch size."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, last
        first = last


def range_hashes(terms: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of terms[first:end] for every pair, in constant time each."""
    up, down = powers(len(terms) + 1)
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first])


def byte_items(data: np.ndarray) -> np.ndarray:
    """A fingerprint for every single byte."""
    return _BYTE[data]


def words(data: np.ndarray, starts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first byte and end of every word, and each text's first word (one more entry: the end)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(starts), np.int64)
    gap = _GAP[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    before[edges] = True
    after[edges - 1] = True
    first, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return range_hashes((_BYTE_LOWER if lower else _BYTE)[data], first, end), first, end, np.searchsorted(first, starts)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every position whose window of ``size`` items lies within one text, and each text's first such window."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], counts), firsts


def shingles(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` lower-cased (A-Z) words, and each text's first.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    hashes, _, _, bounds = words(data, starts, lower=True)
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], counts)
    return range_hashes(hashes, at, np.minimum(at + size, np.repeat(bounds[1:], counts))), firsts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of a batch: its first text, the texts' distinct shingles (sorted in each text), each text's first."""
    data, starts = buffers(texts)
    for first, last in slices(starts):
        found, firsts = shingles(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first], size)
        owner = np.repeat(np.arange(last - first), np.diff(firsts))
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield first, found[fresh], np.searchsorted(owner[fresh], np.arange(last - first + 1))
