"""Approximate league statistics that run in bounded memory.

* quantiles of player season totals: Spark's ``percentile_approx`` (a
  Greenwald-Khanna style summary merged across partitions);
* distinct players per round: ``approx_count_distinct`` (HyperLogLog++);
* heavily picked drivers: a Misra-Gries frequent-items summary.  Each
  partition folds its Arrow batches into at most ``k`` counters per season,
  and the per-partition summaries (``k`` rows each) are merged per season.
  Every estimate is at most the true count and at least the true count minus
  n / (k + 1), where n is the season's number of picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups per season in which the partitions' frequent-item summaries are merged first.
MERGE_GROUPS = 64


def player_total_quantiles(standings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of player season totals, each an actual total."""
    q = F.percentile_approx("total_points", [0.5, 0.9, 0.99], accuracy)
    return standings.groupBy("season").agg(F.count(F.lit(1)).alias("players"), q.alias("q")).select(
        "season", "players", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def distinct_players_per_round(picks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player names and exact row count per round."""
    from pitwall.functions.columns import plain_round

    return (picks.where(F.col("name").isNotNull())
            .withColumn("round_number", plain_round(F.col("sheet")))
            .groupBy("season", "round_number").agg(
                F.approx_count_distinct("name", rsd).alias("players"),
                F.count(F.lit(1)).alias("rows")))


def _misra_gries(k: int):
    """Per-partition and merge functions of a Misra-Gries summary with ``k`` counters.

    Built inside a function so the closures ship to Python workers by value.
    """
    import pandas as pd

    def shrink(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts - cut
        return kept[kept > 0]

    def summarise(batches):
        summaries: dict = {}
        for pdf in batches:
            pdf = pdf[pdf["driver"].notna()]
            for season, grp in pdf.groupby("season"):
                counts = grp["driver"].value_counts()
                prior = summaries.get(season)
                merged = counts if prior is None else prior.add(counts, fill_value=0)
                summaries[season] = shrink(merged)
        for season, counts in summaries.items():
            yield pd.DataFrame({"season": season, "driver": counts.index.astype(object),
                                "picks": counts.values.astype("int64")})

    def merge(pdf):
        counts = shrink(pdf.groupby("driver")["picks"].sum())
        return pd.DataFrame({"season": pdf["season"].iloc[0], "driver": counts.index.astype(object),
                             "picks": counts.values.astype("int64")})

    return summarise, merge


def heavy_drivers(picks: DataFrame, share: float = 0.05, slack: float = 0.01, k: int | None = None) -> DataFrame:
    """Drivers holding at least ``share`` of a season's picks, from a Misra-Gries summary.

    With k >= 1/slack counters the estimate undercounts by at most slack * n,
    so keeping estimates >= (share - slack) * n reports every driver at or
    above ``share`` and none below ``share - slack``.  The partitions' summaries
    are merged in two steps, so the last merge of a season sees at most
    ``MERGE_GROUPS`` summaries however many partitions there are.
    """
    k = k or int(round(2 / slack))
    summarise, merge = _misra_gries(k)
    rows = picks.where(F.col("driver").isNotNull()).select("season", "driver")
    schema = "season INT, driver STRING, picks BIGINT"
    parts = rows.mapInPandas(summarise, schema).withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    merged = parts.groupBy("season", "part").applyInPandas(merge, schema)
    summary = merged.groupBy("season").applyInPandas(merge, schema)
    totals = rows.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    return (summary.join(totals, "season")
            .where(F.col("picks") >= F.lit(share - slack) * F.col("_n"))
            .select("season", "driver", "picks"))
