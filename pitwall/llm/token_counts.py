"""Token counts of the documents in flat token files, which have no index.

A file is a stream of fixed-width token ids in which a separator ends each document.  Files are read in blocks,
wherever those fall; each block is searched for separators with one vector comparison.  Prefix scans over the
blocks' summaries then say which document a block starts in and how many of its tokens came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import new_run_dir

BLOCK_TOKENS = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:/", "file:///", 1)
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _scan(end_token: int, width: int, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = open_store(path)
                with store.open_input_file(name) as f:
                    data = f.read_at(block_tokens * width, start * width)
                tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(tokens == end_token)
                last = int(ends[-1]) + 1 + start if len(ends) else None
                head = int(ends[0]) if len(ends) else None
                inner = (np.diff(ends) - 1).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in ((path, pa.string()), (start, pa.int64()), (len(ends), pa.int64()), (head, pa.int64()), (last, pa.int64()), (inner, pa.list_(pa.int64())))], ["file", "start", "ends", "head", "last", "inner"])

    return scan


def token_counts(spark: SparkSession, folder: str, end_token: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, position, n_tokens) for every document of the folder's files; positions count from 0 within each file.

    Ids are little-endian unsigned integers of ``width`` bytes.  The separator is not counted.  Two separators in a row
    hold an empty document; what follows the last one is a document only if it has tokens.  Empty files have no
    documents, and an incomplete id at the end of a file is ignored.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
    path = new_run_dir(spark, "token-blocks")
    schema = "file string, start long, ends long, head long, last long, inner array<long>"
    blocks.repartition("file", "start").mapInArrow(_scan(end_token, width, block_tokens), schema).write.parquet(path)
    scanned = spark.read.schema(schema).parquet(path)

    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    joints = scanned.select("file", "start", "ends", "head", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("position"), F.coalesce(F.max("last").over(before), F.lit(0)).alias("begun"))
    joints = joints.where("ends > 0").select("file", "start", "position", (F.col("start") + F.col("head") - F.col("begun")).alias("n_tokens"))
    inside = scanned.where("ends > 1").select("file", "start", F.posexplode("inner").alias("k", "n_tokens")).join(joints.select("file", "start", "position"), ["file", "start"])
    rest = files.join(scanned.groupBy("file").agg(F.sum("ends").alias("position"), F.coalesce(F.max("last"), F.lit(0)).alias("begun")), "file").where("tokens > begun")
    return joints.select("file", "position", "n_tokens").union(
        inside.select("file", F.col("position") + F.col("k") + 1, "n_tokens")).union(
        rest.select("file", "position", F.col("tokens") - F.col("begun")))
