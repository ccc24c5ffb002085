"""Each job over the tables of a folder, with its result reduced to ids, counts and digests where texts would be bulky."""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, decontamination, language
from pitwall.llm import token_alignment as alignment
from pitwall.llm.main_text import extract_main_text
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.nearest import nearest_neighbours
from pitwall.llm.repeated_bytes import drop_repeated_bytes
from pitwall.llm.repeated_words import drop_repeated_passages
from pitwall.llm.secret_scan import secret_spans
from pitwall.llm.simhash import simhash_groups
from pitwall.llm.text_arrays import bound_batches


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each keyword kind, and where all of them are."""
    base = F.filter("found", lambda s: s.kind.isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return _read(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text that they decode to."""
    spec = bpe.read_vocabulary(vocabulary)
    coded = _read(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), spec).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its shingles found."""
    return decontamination.leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of all documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _read(spark, folder, "documents")
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates, named by the smallest doc_id."""
    return near_duplicates(_read(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words without the 50-word passages of earlier documents."""
    return drop_repeated_passages(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes without the 400-byte strings that occur more than once in all texts."""
    return drop_repeated_bytes(_read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), "vec_id % 100 = 0")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _read(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of documents with nearly the same one, named by the smallest doc_id."""
    return simhash_groups(_read(spark, folder, "documents")).select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


@lru_cache(1)
def _marked_ids(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id below n with each sign that can follow it (within a group, between its two sides, after it), and where each starts."""
    texts = [f"{k}{mark}".encode() for k in range(n) for mark in ",|;"]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _group_digests(groups: pa.Array) -> pa.Array:
    """SHA-256 of each alignment written as ids, like 5,6|7;8|9; empty without tokens."""
    (a, b, a_sizes, b_sizes), (a_starts, b_starts, *_) = alignment.flat_groups(groups)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    codes, a_codes, b_codes = np.zeros(len(a) + len(b), np.int64), 3 * a, 3 * b
    a_codes[a_ends - 1] += 1
    b_codes[b_ends - 1] += 2
    codes[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_codes
    letters, at = _marked_ids(1 << int(codes.max(initial=0) // 3).bit_length())

    def digest(own: np.ndarray) -> str:
        sizes = at[own + 1] - at[own]
        ends = np.cumsum(sizes)
        return sha256(letters[np.arange(ends[-1]) + np.repeat(at[own] - ends + sizes, sizes)][:-1]).hexdigest()

    starts = a_starts + b_starts
    return pa.array([digest(codes[first:end]) if end > first else "" for first, end in zip(starts[:-1], starts[1:], strict=True)], pa.string())


def tokenizer_agreement(spark: SparkSession, folder: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Per document: how two tokenizers' tokens align, and how usual its links between them are among all documents."""
    groups = alignment.align_tokens(F.col("text"), bpe.read_vocabulary(vocabulary), alignment.read_piece_model(model))
    size = lambda name: F.size(f"groups.{name}").cast("long")
    rows = _read(spark, folder, "documents").select("doc_id", groups.alias("groups")).select(
        "doc_id", size("a").alias("n_a"), size("b").alias("n_b"), size("a_sizes").alias("n_groups"), size("a_sizes").alias("n_links"),
        F.arrow_udf(_group_digests, "string")("groups").alias("groups_sha256"), alignment.linked_pairs(F.col("groups")).alias("links"))
    return alignment.score_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
