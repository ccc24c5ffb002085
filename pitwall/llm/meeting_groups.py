"""Rows that could match, brought together in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.sizing import bounded_broadcast, materialized

#: Rows that one task compares with each other at once.
GROUP_ROWS = 4096


def bounded_groups(rows: DataFrame, keys: list[str], split: Callable[[DataFrame], DataFrame], most: int = GROUP_ROWS) -> DataFrame:
    """``rows`` dealt so that no group of equal ``keys`` holds more than ``most`` rows.

    Larger groups go through ``split``, again and again.  It gives each of their rows new, finer keys, several
    per row where needed, such that rows which match still share one.  It must make every group smaller in the end.
    Groups of one row have nothing to compare and are left out.
    """
    rows, done = materialized(rows), []
    while True:
        sizes = materialized(rows.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1"))
        large = bounded_broadcast(sizes.where(F.col("n") > most).drop("n"), materialize=False)
        if large.isEmpty():
            return _union([*done, rows])
        done.append(rows.join(large, keys, "left_anti"))
        rows = materialized(split(rows.join(large, keys)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sorted_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with each group in one partition, its rows one after the other.

    The number of partitions is given, since Spark would merge them by their few bytes, not by the work of comparing.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
