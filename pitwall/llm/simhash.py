"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits.

1. Each text gets a 64-bit fingerprint of its three-word shingles.  Equal fingerprints are one from here on.
2. Fingerprints are dealt to groups.  If two differ in at most RADIUS bits, one of RADIUS + 1 parts of their bits is equal,
   so each goes to one group per part.  Groups that are too large are dealt again by parts of the bits that are still free.
3. Each group is sorted by population count and compared in tiles.  Tile pairs whose counts differ beyond the radius
   are skipped: every bit that differs moves the count by one at most.
4. Links form components, computed on distributed edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.graph import connected_components
from pitwall.llm.meeting_groups import bounded_groups, sorted_groups
from pitwall.llm.text_arrays import buffers, slices, words
from pitwall.session import new_run_dir

SHINGLE_WORDS, SEED = 3, 42
#: Fingerprints link at this many differing bits or fewer.
RADIUS = 3
#: Fingerprints on each side of a tile.
TILE = 512
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _spaced_words(data: np.ndarray, starts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case (A-Z) with one space after each, where each starts and ends there, and each text's first word."""
    _, first, end, bounds = words(data, starts, lower=True)
    sizes = end - first + 1
    new_end = np.cumsum(sizes)
    new_first = new_end - sizes
    at = np.arange(new_end[-1] if len(sizes) else 0) + np.repeat(first - new_first, sizes)
    spaced = _LOWER[data[np.minimum(at, len(data) - 1)]] if len(at) else np.zeros(0, np.uint8)
    spaced[new_end - 1] = 32
    return spaced.tobytes(), new_first, new_end - 1, bounds


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The SimHash of every text; zero for null and for texts without words."""
    data, starts = buffers(texts)
    out = np.zeros(len(texts), np.uint64)
    for first, last in slices(starts):
        spaced, begin, end, bounds = _spaced_words(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        n = np.diff(bounds)
        counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
        firsts = np.concatenate(([0], np.cumsum(counts)))
        owner = np.repeat(np.arange(last - first), counts)
        at = np.arange(firsts[-1]) + (bounds[:-1] - firsts[:-1])[owner]
        stop = end[np.minimum(at + SHINGLE_WORDS, bounds[1:][owner]) - 1]
        begin, ones = begin[at], np.zeros((last - first, 64), np.int64)
        for k in range(0, len(at), COUNTED):
            spans = zip(begin[k:k + COUNTED].tolist(), stop[k:k + COUNTED].tolist(), strict=True)
            hashes = np.array([xxhash.xxh64_intdigest(spaced[a:b], SEED) for a, b in spans], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            mine = owner[k:k + COUNTED]
            edges = np.flatnonzero(np.diff(mine, prepend=-1))
            ones[mine[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
        out[first:last] = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1)).view(np.int64))], ["doc_id", "bits"])


def _finer_masks(mask: int) -> list[int]:
    """``mask`` with one of RADIUS + 1 parts of its free bits added, for each part."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, RADIUS + 1)]


class _Parts:
    """Deals fingerprints (bits, mask, part) by finer and finer parts; ``part`` is what the bits are under the mask."""

    def __init__(self) -> None:
        self.masks = [0]

    def split(self, rows: DataFrame) -> DataFrame:
        signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x)
        finer = {mask: _finer_masks(mask) for mask in self.masks}
        choices = F.create_map(*[c for mask, new in finer.items() for c in (signed(mask), F.array(*map(signed, new)))])
        self.masks = sorted({m for new in finer.values() for m in new})
        return rows.select("bits", F.explode(choices[F.col("mask")]).alias("mask")).withColumn("part", F.col("bits").bitwiseAND(F.col("mask")))


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label`` after members i and j of each pair have come together; a group's label is its first member."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def tiled_labels(bits: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints sorted by population count, and for each the position of its group's first member."""
    ones = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    bits, ones, label = bits[order], ones[order], np.arange(len(bits))
    for a in range(0, len(bits), tile):
        top = ones[min(a + tile, len(bits)) - 1]
        for b in range(a, len(bits), tile):
            if ones[b] - top > radius:
                break
            near = np.bitwise_count(bits[a:a + tile, None] ^ bits[None, b:b + tile]) <= radius
            i, j = np.nonzero(near)
            label = merge_labels(label, i + a, j + b)
    return bits, label


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the near fingerprints of each group; rows (mask, part, bits) come sorted by group."""
    rest = np.zeros((0, 3), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1), [True])))
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for first, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - first > 1:
                bits, label = tiled_labels(rows[first:end, 2].view(np.uint64))
                a.append(bits)
                b.append(bits[label])
        a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    for batch in batches:
        rows = np.concatenate((rest, np.column_stack([c.to_numpy() for c in batch.columns])))
        # The last group may go on in the next batch.
        last = int(np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0]) if len(rows) else 0
        if last:
            yield links(rows[:last])
        rest = np.ascontiguousarray(rows[last:])
    if len(rest):
        yield links(rest)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``bits`` is the text's fingerprint as a signed long: a bit is set if it is set in over half of the XXH64 hashes of all
    runs of three words (A-Z lower-cased, joined by a space, repeats included).  A shorter text is hashed whole.  Null, empty
    and blank texts have fingerprint zero and link like any other.  Texts link if their fingerprints differ in three bits
    or fewer; the component is the smallest doc_id reachable by links.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(_profiles, f"doc_id {kind}, bits long").write.parquet(path)
    profiles = spark.read.parquet(path)
    classes = profiles.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    parts = _Parts()
    start = parts.split(classes.select("bits", F.lit(0).cast("long").alias("mask")))
    groups = sorted_groups(bounded_groups(start, ["mask", "part"], parts.split).select("mask", "part", "bits"), ["mask", "part"])
    components = connected_components(groups.mapInArrow(_linked, "a long, b long")).withColumnRenamed("node", "bits")
    linked = classes.join(components, "bits")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("bits", "component_id")
    named = classes.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.join(named, "bits").select("doc_id", "bits", "component_id")
