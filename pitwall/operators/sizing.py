"""Join helpers: size-checked broadcasts and NULL-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import scratch_root

# Upper bound for a broadcast side, in rows.  Every side this library
# broadcasts is keyed by race, round, tab or score value, so it is expected
# far below this; above it the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def seasons_of(df: DataFrame) -> list[int]:
    """Distinct seasons of a DataFrame, as a short driver-side list (one value per season)."""
    return sorted(r[0] for r in df.select("season").distinct().collect() if r[0] is not None)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` with a reliable checkpoint under the shared checkpoint folder and return it.

    Cuts the lineage, so later jobs read these rows instead of recomputing
    them, and the rows survive the loss of an executor.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_for_writing(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by the columns that a write splits its files by, in tasks of bounded size.

    A write sorts each task's rows by these columns.  Rows straight from well compressed files would all be sorted at
    once, many times the size of the file.  Large groups are split over several tasks, so none depends on one value.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def dealt_for_parsing(responses: DataFrame) -> DataFrame:
    """Deal responses out over all tasks, however few files they come from.

    Polls of many weeks fit into one well compressed file, which a single task reads; parsing and sorting them takes far longer.
    """
    return responses.repartition("doc_id")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = True) -> DataFrame:
    """Hint a broadcast of ``df`` only if it has at most ``max_rows`` rows.

    By default the side is first written with a reliable checkpoint (under the
    shared checkpoint folder), which cuts its lineage so the count and the join
    read the same rows, and survives the loss of an executor.  Callers pass
    ``materialize=False`` for sides that are already stored or checkpointed,
    where counting is cheap.  Above the bound the DataFrame is returned
    unhinted and the join shuffles, with AQE free to split skewed partitions.
    """
    if materialize:
        df = materialized(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once, from the left."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
