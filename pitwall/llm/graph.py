"""Connected components of a graph that is held in a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import scratch_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every round links each node and its neighbours to the smallest of them, then lets links skip
    one step towards the root.  The number of rounds grows with the logarithm of the longest path; edges stay
    distributed and each round is checkpointed.  An empty table gives an empty one; self-links are ignored.
    """
    scratch_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).checkpoint()
        if lowest.where("n > 1").isEmpty() and links.join(lowest.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        near = links.join(lowest, "a")
        near = near.select("a", F.col("low").alias("b")).union(near.where("b != low").select("b", "low")).distinct()
        parent = near.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("parent"))
        links = near.join(parent, "b", "left").select("a", F.coalesce("parent", "b").alias("b")).distinct().checkpoint()
