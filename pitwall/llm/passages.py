"""Repeated passages across a corpus: the search that word and byte deduplication share.

A window is a fixed number of consecutive words or bytes of one text.  Its key is the smallest
fingerprint among the shorter stretches inside it.  The key depends on the window's content alone, and
neighbouring windows mostly share it, so a text becomes few runs of windows, and equal windows of any
two texts meet under one key.  The steps:

1. Cut every text into runs; only fingerprints and positions are shuffled.
2. Count equal runs (``content``).  A key that occurs once has no repeated window.
3. Send each different content of the other keys once, as text, to the shard of its key, where an index
   says for every window where else it occurs.
4. Give the answers back to all runs, and join what they say about each document.

Keys with very many different contents, such as the edge of a passage that a third of all documents quote, are
not gathered in one shard: their windows are compared by their own fingerprints, which spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import buffers, byte_items, range_hashes, slices, words
from pitwall.session import new_run_dir

#: Most contents of one key that a shard takes.
SHARD_CONTENTS = 5_000
#: Shards are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 21

SPANS = "array<struct<at:int,end:int,least:long>>"
_SPANS = pa.list_(pa.struct([("at", pa.int32()), ("end", pa.int32()), ("least", pa.int64())]))


@dataclass(frozen=True)
class Piece:
    """One content: its bytes, how many runs have it, and the smallest document order among them."""

    content: int
    data: bytes
    copies: int
    least: int


#: From the pieces of whole keys to (content, [(first window, end, smallest order of a run that holds these windows)]).
Search = Callable[[list[Piece]], Iterator[tuple[int, list[tuple[int, int, int]]]]]


@dataclass(frozen=True)
class Windows:
    """What a window is made of, and the length of the stretches that give its key."""

    size: int
    stretch: int
    of_words: bool

    def items(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first byte and end of each item, and each text's first item."""
        if self.of_words:
            return words(data, starts, lower=False)
        at = np.arange(len(data))
        return byte_items(data), at, at + 1, starts


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    low, size = values, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    rest = width - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def window_runs(items: np.ndarray, bounds: np.ndarray, size: int, stretch: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows and key of every run; windows of a run share the stretch that gives the key."""
    none = np.zeros(0, np.int64)
    if len(items) < size:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(items) - stretch + 1)
    marks = range_hashes(items, at, at + stretch)
    keys = _sliding_minimum(marks, size - stretch + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(keys)]
    inside = np.arange(len(keys)) + size <= bounds[1:][text]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (marks[:len(keys) - 1] == keys[:-1]) | ~inside[:-1] | ~inside[1:]
    edges = np.flatnonzero(new)
    first, n = edges[:-1], np.diff(edges)
    first, n = first[inside[first]], n[inside[first]]
    return text[first], first, n, keys[first]


def _cut(windows: Windows) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, orders = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, starts = buffers(batch.column(2))
            for a, b in slices(starts):
                items, _, _, bounds = windows.items(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                text, first, n, keys = window_runs(items, bounds, windows.size, windows.stretch)
                content = range_hashes(items, first, first + n + windows.size - 1)
                columns = [owners[a + text], orders[a + text], keys.view(np.int64), content.view(np.int64), (first - bounds[text]).astype(np.int32), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["owner", "least", "key", "content", "first", "n"])

    return cut


def _pieces(windows: Windows) -> Callable:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each wanted run of a document."""
        for batch in batches:
            data, starts = buffers(batch.column(0))
            for row, wanted in enumerate(batch.column(1)):
                text = data[starts[row]:starts[row + 1]]
                _, first, end, _ = windows.items(text, np.array([0, len(text)]))
                wanted = pa.RecordBatch.from_struct_array(wanted.values)
                at = wanted["first"].to_numpy()
                last = at + wanted["n"].to_numpy() + windows.size - 2
                found = pa.array([text[a:b].tobytes() for a, b in zip(first[at], end[last], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([wanted["key"], wanted["content"], wanted["copies"], wanted["least"], wanted["contents"], found], ["key", "content", "copies", "least", "contents", "data"])

    return pieces


def _answers(found: Iterator[tuple[int, list[tuple[int, int, int]]]]) -> pa.RecordBatch:
    rows = list(found)
    spans = pa.array([[{"at": a, "end": b, "least": c} for a, b, c in spans] for _, spans in rows], _SPANS)
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in rows], pa.int64()), spans], ["content", "spans"])


def _search_shards(search: Search) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last, previous = [], 0, None, None
        for batch in batches:
            for key, content, copies, least, data in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
                if (key, content) == previous:  # from a row of the table that repeats
                    continue
                previous = key, content
                if key != last and size >= BLOCK_BYTES:
                    yield _answers(search(block))
                    block, size = [], 0
                block.append(Piece(content, data, copies, least))
                size, last = size + len(data), key
        if block:
            yield _answers(search(block))

    return run


def _each_window(windows: Windows) -> Callable:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = buffers(batch.column(3).cast(pa.large_binary()).view(pa.large_string()))
            for a, b in slices(starts):
                items, _, _, bounds = windows.items(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                n = np.diff(bounds) - windows.size + 1
                row = np.repeat(np.arange(a, b), n)
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                first = bounds[row - a] + at
                own = [batch.column(k).take(pa.array(row)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(at.astype(np.int32)), pa.array(range_hashes(items, first, first + windows.size).view(np.int64))], ["content", "copies", "least", "at", "window"])

    return explode


def with_repeats(docs: DataFrame, windows: Windows, search: Search, keep_first: bool) -> DataFrame:
    """(doc_id, text, repeats) for every row of ``docs``: which windows of the text occur elsewhere.

    ``repeats`` lists (at, end) of runs of window starts, unordered and possibly adjacent; null if there are none.
    With ``keep_first`` a window counts only if a document with a smaller doc_id has it as well; a null
    doc_id counts as the largest.  Otherwise all places of a repeated window count, in one text or several.
    Null texts count as empty.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)) if keep_first else F.lit(0).cast("long")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("owner"), order.alias("order"))
    docs.select("owner", "order", "text").mapInArrow(_cut(windows), "owner long, least long, key long, content long, first int, n int").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")

    contents = runs.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min("least").alias("least"), *[F.first(c).alias(c) for c in ("owner", "first", "n")])
    shared = contents.groupBy("key").agg(F.sum("copies").alias("runs"), F.count("*").alias("contents")).where("runs > 1").drop("runs")
    contents.join(shared, "key").write.parquet(f"{path}/contents")
    contents = spark.read.parquet(f"{path}/contents")
    # Copies of one content that meet nothing else under their key repeat as a whole; sorting bytes could not add to that.
    whole = F.lit(False) if keep_first else F.col("contents") == 1
    wanted = contents.where(~whole).select("owner", F.struct("key", "content", "copies", "least", "contents", "first", "n").alias("run")).groupBy("owner").agg(F.collect_list("run").alias("runs"))
    docs.join(wanted, "owner").select("text", "runs").mapInArrow(_pieces(windows), "key long, content long, copies long, least long, contents long, data binary").write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    few = pieces.where(F.col("contents") <= SHARD_CONTENTS).select("key", "content", "copies", "least", "data")
    answers = few.repartition("key").sortWithinPartitions("key", "content").mapInArrow(_search_shards(search), f"content long, spans {SPANS}")
    single = pieces.where(F.col("contents") > SHARD_CONTENTS).select("content", "copies", "least", "data").mapInArrow(_each_window(windows), "content long, copies long, least long, at int, window long")
    counted = single.groupBy("window").agg(F.sum("copies").alias("copies"), F.min("least").alias("least")).where("copies > 1")
    span = F.struct("at", (F.col("at") + 1).alias("end"), "least")
    answers = answers.union(single.select("content", "at", "window").join(counted, "window").groupBy("content").agg(F.collect_list(span).alias("spans")))
    if not keep_first:
        all_of_it = F.array(F.struct(F.lit(0).alias("at"), F.col("n").alias("end"), F.lit(0).cast("long").alias("least")))
        answers = answers.union(contents.where(whole).select("content", all_of_it))

    repeated = F.filter("spans", lambda s: s.least < F.col("least")) if keep_first else F.col("spans")
    moved = F.transform(repeated, lambda s: F.struct((s.at + F.col("first")).alias("at"), (s.end + F.col("first")).alias("end")))
    found = runs.select("owner", "least", "content", "first").join(answers, "content").select("owner", moved.alias("spans")).where(F.size("spans") > 0)
    # A row of the table that repeats says the same each time; kept as a set, its copies add nothing.
    found.groupBy("owner").agg(F.flatten(F.collect_set("spans")).alias("repeats")).write.parquet(f"{path}/repeats")
    repeats = spark.read.parquet(f"{path}/repeats")
    return docs.join(repeats, "owner", "left").select("doc_id", "text", "repeats")


def covered(repeats: pa.Scalar, size: int, length: int) -> np.ndarray:
    """Which of a text's ``length`` items lie in a repeated window of ``size`` items."""
    steps = np.zeros(length + 1, np.int64)
    if repeats.is_valid:
        spans = pa.RecordBatch.from_struct_array(repeats.values)
        np.add.at(steps, spans["at"].to_numpy(), 1)
        np.add.at(steps, spans["end"].to_numpy() + size - 1, -1)
    return np.cumsum(steps[:-1]) > 0
