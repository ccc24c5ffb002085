"""Documents that hold benchmark items, found by MinHash containment.

A short item inside a long document has next to no Jaccard similarity with it, so the
search asks for containment.  Items are partitioned by size, and all items of a size keep
equally many of their smallest shingle fingerprints as a sketch: so many that a document
with enough of the item's shingles has one of the sketch at least.  Every shingle of a document
is looked up among the sketches, so neither its length nor chance hides an item.  A hit is
then verified: the share of the item's distinct shingles that the document holds, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import mix, shingle_sets

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Shingles of benchmark items that are sent to every task at once (8 bytes each); a larger benchmark is searched in several blocks.
BLOCK_SHINGLES = 2_000_000
_FILTER_BITS = 20


class ItemIndex:
    """Sketches and whole shingle sets of one block of items."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], threshold: float):
        self.ids, self.sets = np.array(ids, np.int64), sets
        self.need = np.array([int(np.ceil(threshold * len(s) - 1e-9)) for s in sets])
        # Of an item's shingles a match may lack len - need; one more in the sketch, and it shares at least one.
        sketches = [s[np.argsort(mix(s), kind="stable")][:len(s) - need + 1] for s, need in zip(sets, self.need, strict=True)]
        keys = np.concatenate([np.zeros(0, np.uint64), *sketches])
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, found: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, containment) of every match; ``found`` are the texts' distinct shingles, sorted in each."""
        maybe = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.keys, found[maybe]), np.searchsorted(self.keys, found[maybe], "right")
        hits = high - low
        text = np.repeat(np.searchsorted(firsts, maybe, "right") - 1, hits)
        item = self.owner[np.repeat(low - np.concatenate(([0], np.cumsum(hits)[:-1])), hits) + np.arange(hits.sum())] if hits.sum() else np.zeros(0, int)
        for pair in np.unique(text * len(self.sets) + item):
            t, i = divmod(int(pair), len(self.sets))
            own, wanted = found[firsts[t]:firsts[t + 1]], self.sets[i]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= self.need[i]:
                yield t, i, shared / len(wanted)


def item_blocks(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """Indexes of all items, in blocks of bounded size; rows come to the driver one partition at a time."""
    ids, sets, total = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if row[0] is None:
            continue
        for _, found, _ in shingle_sets(pa.array([row[1]], pa.string()), SHINGLE_WORDS):
            if len(found):
                if total + len(found) > BLOCK_SHINGLES and ids:
                    yield ItemIndex(ids, sets, threshold)
                    ids, sets, total = [], [], 0
                ids.append(row[0])
                sets.append(found)
                total += len(found)
    if ids:
        yield ItemIndex(ids, sets, threshold)


def _held_items(docs: DataFrame, index: ItemIndex) -> Column:
    """The block's items that each text holds, as an array of (item_id, containment)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id:long,containment:double>>")
    def search(texts: pa.Array) -> pa.Array:
        index, rows = shared.value, [[] for _ in range(len(texts))]
        for first, found, firsts in shingle_sets(texts, SHINGLE_WORDS):
            for t, i, share in index.search(found, firsts):
                rows[first + t].append({"item_id": int(index.ids[i]), "containment": share})
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return search("text")


def leaks(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents that hold at least ``threshold`` of an item's distinct shingles.

    Shingles are five lower-cased words; a shorter text is one shingle, so a shorter item is found only
    as a whole document.  Null, empty and blank texts match nothing; items without an id are left out.
    Documents are read once for each block of items.  A row of ``docs`` that repeats gives repeated pairs.
    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = [docs.select("doc_id", F.inline(_held_items(docs, index))) for index in item_blocks(items, threshold)]
    none = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("containment")).limit(0)
    return reduce(DataFrame.unionByName, found) if found else none


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns and all other rows stay, and nothing is shuffled."""
    for index in item_blocks(items, threshold):
        docs = docs.where(F.size(_held_items(docs, index)) == 0)
    return docs
