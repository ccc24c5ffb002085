"""Near-duplicate documents: a Jaccard join on word shingles.

1. Every document becomes its set of distinct shingles; equal sets are one class from here on.
2. Classes that share a MinHash band are brought together.  Only a place to meet comes from
   this step, never a link.  At a similarity of 0.8 a pair has about 20 of the 60 bands in
   common and misses the one it needs with a chance below 1 in 10 billion, whoever else has these bands.
3. Within each meeting place a signature tree prunes, and the surviving pairs are compared exactly.
   Large places are compared in blocks.  What then is still unlinked meets by its rarest shingles: two sets
   at 0.8 share one of the first fifth of each, in any order that is the same for all sets.
4. Linked classes form components, computed on distributed edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.graph import connected_components
from pitwall.llm.signature_tree import SimilarSets
from pitwall.llm.text_arrays import mix, shingle_sets
from pitwall.session import new_run_dir

SHINGLE_WORDS, PERCENT = 5, 80
BANDS, ROWS = 60, 5
#: Classes, and shingles of all of them, that one task compares at once; larger meeting places are compared in several blocks.
BLOCK_CLASSES, BLOCK_SHINGLES = 1 << 12, 1 << 22
#: Most rows (40 bytes each) of a list of documents that is broadcast rather than shuffled.
BROADCAST_ROWS = 500_000
#: Shingles that COMMON_COUNT of about SAMPLE_CLASSES classes have count as common.
SAMPLE_CLASSES, COMMON_COUNT = 20_000, 10

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)


def _set_ids(found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A fingerprint of each set: equal sets have equal ones.  Sets must not be empty."""
    return mix(np.add.reduceat(mix(found ^ np.uint64(0x5BD1E995)), firsts[:-1])).view(np.int64)


def _bands(found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """BANDS keys for each set, each from ROWS MinHash values."""
    short, keys = (found >> np.uint64(32)).astype(np.uint32), np.zeros((len(firsts) - 1, BANDS), np.uint64)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        lowest = np.minimum.reduceat((short ^ shift) * factor, firsts[:-1])
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + lowest + np.uint64(k))
    return keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, ids, bands = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros((len(batch), BANDS), np.int64)
        for first, found, firsts in shingle_sets(batch.column(1), SHINGLE_WORDS):
            sizes = np.diff(firsts)
            n[first:first + len(sizes)] = sizes
            if len(found):
                full = np.flatnonzero(sizes)
                edges = np.append(firsts[:-1][full], len(found))
                ids[first + full], bands[first + full] = _set_ids(found, edges), _bands(found, edges)
        empty = n == 0
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ids, mask=empty), lists], ["doc_id", "n_shingles", "set_id", "bands"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between similar classes of a group; rows (place, block, set_id, text) come sorted by group."""
    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        labels = SimilarSets(sets, PERCENT).labels() if len(sets) > 1 else np.arange(len(sets))
        ids = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[labels])], ["a", "b"])

    group, known = None, {}
    for batch in batches:
        places, blocks, ids = (batch.column(k).to_pylist() for k in range(3))
        for first, found, firsts in shingle_sets(batch.column(3), SHINGLE_WORDS):
            for k in range(len(firsts) - 1):
                row, own = first + k, found[firsts[k]:firsts[k + 1]]
                if (places[row], blocks[row]) != group:
                    if known:
                        yield links(list(known), list(known.values()))
                    group, known = (places[row], blocks[row]), {}
                # An id that names several texts brings texts of other classes along.
                if len(own) and int(_set_ids(own, np.array([0, len(own)]))[0]) == ids[row]:
                    known[ids[row]] = own.copy()
    if known:
        yield links(list(known), list(known.values()))


def _compare(rows: DataFrame) -> DataFrame:
    return rows.select("place", "block", "set_id", "text").repartition("place", "block").sortWithinPartitions("place", "block").mapInArrow(_linked, "a long, b long").where("a != b")


def _links(texts: DataFrame) -> DataFrame:
    """All links that matter for components, for rows (place, blocks, room, set_id, text); ``room`` is the share of a block that a class takes."""
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    links = _compare(texts.withColumn("block", block)).checkpoint()
    split = texts.where("blocks > 1")
    if split.isEmpty():
        return links
    # Large places: join the blocks' groups through one member each, then compare what is
    # still outside the place's largest group with every block, or by rare shingles if it is much.
    def with_groups(found: DataFrame) -> DataFrame:
        return split.join(connected_components(found).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    members = with_groups(links).where(F.col("set_id") == F.col("component"))
    counts = members.groupBy("place").agg(F.ceil(F.sum("room")).alias("parts"))
    members = members.join(counts, "place").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    links = links.union(_compare(members)).checkpoint()
    grouped = with_groups(links).withColumn("block", block).checkpoint()
    sizes = grouped.groupBy("place", "component").agg(F.sum("room").alias("room"))
    largest = sizes.groupBy("place").agg(F.max_by("component", "room").alias("largest"), (F.sum("room") - F.max("room")).alias("others"))
    grouped = grouped.join(largest, "place")
    few = grouped.where(F.col("others") <= 1)
    everywhere = few.where("component != largest").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    links = links.union(_compare(few.unionByName(everywhere)))
    many = grouped.where(F.col("others") > 1)
    return (links if many.isEmpty() else links.union(_links_by_rare_shingles(many))).checkpoint()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each class; texts that another class's id brought along are left out."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, found, firsts in shingle_sets(batch.column(2), SHINGLE_WORDS):
            full = np.flatnonzero(np.diff(firsts))
            if len(full):
                edges = np.append(firsts[:-1][full], len(found))
                own = pa.array(_set_ids(found, edges) == ids[first + full])
                lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(found.view(np.int64)))
                columns = [batch.column(0).take(pa.array(first + full)), batch.column(1).take(pa.array(first + full)), lists]
                yield pa.RecordBatch.from_arrays([c.filter(own) for c in columns], ["set_id", "component", "shingles"])


def _rarest(common: np.ndarray, counts: np.ndarray):
    """The shingles of which similar sets must share one; ``common`` ones (sorted) come last in the order, by their counts."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, own in enumerate(batch.column(2)):
                own = own.values.to_numpy()
                at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                order = np.lexsort((own, np.where(common[at] == own, counts[at], 0)))
                keys.append(own[order[:(100 - PERCENT) * len(own) // 100 + 1]])
                rows.append(np.full(len(keys[-1]), row))
            if rows:
                at = pa.array(np.concatenate(rows))
                sizes = pa.array(np.array([len(x) for x in batch.column(2)], np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), batch.column(0).take(at), batch.column(1).take(at), sizes.take(at)], ["shingle", "set_id", "component", "n"])

    return rarest


def _links_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Links (a, b) between all similar classes of different components, for rows (set_id, component, text)."""
    sets = texts.select("set_id", "component", "text").mapInArrow(_sets, "set_id long, component long, shingles array<long>").dropDuplicates(["set_id"]).checkpoint()
    # Any order finds all pairs; with the common shingles last, few others meet.
    sampled = sets.where(F.pmod(F.xxhash64("set_id", F.lit(1)), F.lit(sets.count() // SAMPLE_CLASSES + 1)) == 0)
    common = sampled.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= COMMON_COUNT).toPandas().sort_values("shingle")
    common = (common["shingle"].to_numpy(np.int64), common["count"].to_numpy(np.int64)) if len(common) else (np.zeros(1, np.int64), np.zeros(1, np.int64))
    keys = sets.mapInArrow(_rarest(*common), "shingle long, set_id long, component long, n long").checkpoint()
    mixed = keys.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
    keys = keys.join(mixed, "shingle")
    one, other = (keys.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("set_id", "component", "n")]) for x in "ab")
    close = (F.col("component_a") < F.col("component_b")) & (100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    pairs = one.join(other, "shingle").where(close).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"shingles_{x}")), x)
    common_size, total = F.size(F.array_intersect("shingles_a", "shingles_b")), F.size("shingles_a") + F.size("shingles_b")
    return pairs.where((100 + PERCENT) * common_size >= PERCENT * total).select("a", "b")


def _meetings(keys: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all classes with a common band, for rows (set_id, key): each class meets the smallest of each band."""
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(hubs, "key").where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents link if their sets of distinct five-word shingles (A-Z lower-cased) have a Jaccard
    similarity of 0.8 or more; the component is the smallest doc_id reachable by links.  A shorter text is one
    shingle.  Null, empty and blank texts have no shingles and link with nothing, so their component is their own id.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "shingle-profiles")
    docs = docs.select("doc_id", "text")
    docs.mapInArrow(_profiles, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, bands array<long>").write.parquet(path)
    profiles = spark.read.parquet(path)
    classes = profiles.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    keys = profiles.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("bands").alias("bands")).select("set_id", F.explode("bands").alias("key"))
    places = connected_components(_meetings(keys)).select(F.col("node").alias("set_id"), F.col("component").alias("place"))
    room = F.greatest(F.lit(1 / BLOCK_CLASSES), F.col("n") / BLOCK_SHINGLES)
    places = places.join(classes, "set_id").select("doc_id", "set_id", "place", room.alias("room")).checkpoint()
    blocks = places.groupBy("place").agg(F.ceil(F.sum("room")).alias("blocks"))
    wanted = places.join(blocks, "place").checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    links = _links(docs.join(wanted, "doc_id").select("place", "blocks", "room", "set_id", "text").checkpoint())
    groups = classes.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("set_id", "component_id")
    alone = classes.join(groups, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "set_id").join(alone, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id; all columns stay.

    Documents without words are no duplicates and stay.  Rows that repeat a kept doc_id stay as well.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("__copy")).distinct().checkpoint()
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    return docs.join(copies, docs["doc_id"] == copies["__copy"], "left_anti")
