"""A compact archive of fetched responses: each distinct payload once, every response as a reference to it.

Polls mostly return what an earlier poll returned.  The archive of one feed is ``<root>/<feed>/payloads``, one row for
each distinct payload, and ``<root>/<feed>/responses``, every response with its payload's key in place of the payload.
Payloads are told apart by their SHA-256, so differences in case, spacing or key order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.sizing import materialized
from pitwall.plans.warehouse import Warehouse


class FeedArchive:
    """The compact archive of one feed under ``root``; any table with a ``payload`` column can be stored."""

    def __init__(self, spark: SparkSession, root: str, feed: str):
        self.feed = feed
        self._files = Warehouse(spark, f"{root.rstrip('/')}/{feed}")
        self._spark = spark

    def _stored(self, part: str, like: DataFrame) -> DataFrame:
        if not self._files.exists(part):
            return like.limit(0)
        return self._spark.read.schema(like.schema).parquet(self._files.path(part))

    def store(self, responses: DataFrame) -> None:
        """Add what is not stored yet: first payloads, then the responses that refer to them.

        Repeated rows are kept as often as they occur.  A run that failed half-way is completed by running it again,
        and a table that has grown adds only its new rows.
        """
        keyed = responses.withColumn("payload_key", F.sha2("payload", 256))
        payloads = keyed.where(F.col("payload").isNotNull()).select("payload_key", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
        # Copies are dropped within each partition first, so a payload that most polls return moves once for each.
        distinct = payloads.dropDuplicates(["payload_key"])
        new = distinct.join(self._stored("payloads", payloads).select("payload_key"), "payload_key", "left_anti")
        materialized(new).write.mode("append").parquet(self._files.path("payloads"))
        references = keyed.drop("payload")
        materialized(references.exceptAll(self._stored("responses", references))).write.mode("append").parquet(self._files.path("responses"))

    def responses(self) -> DataFrame:
        """Every stored response with its payload's key."""
        return self._spark.read.parquet(self._files.path("responses"))

    def payloads(self) -> DataFrame:
        """(payload_key, payload, payload_bytes) of every distinct payload."""
        return self._spark.read.parquet(self._files.path("payloads"))

    def restore(self) -> DataFrame:
        """The responses as they were fetched, payloads included."""
        return self.responses().join(self.payloads().drop("payload_bytes"), "payload_key", "left").drop("payload_key")

    def check(self, responses: DataFrame) -> None:
        """Raise ValueError unless every given response can be restored, in all columns and as often as it occurs.

        Payloads are digested again after they are restored, so the comparison moves digests, not payloads.
        """
        digested = lambda df: df.select(*[F.sha2(c, 256).alias(c) if c == "payload" else F.col(c) for c in responses.columns])
        lost = digested(responses).exceptAll(digested(self.restore())).count()
        if lost:
            raise ValueError(f"{lost} responses of {self.feed} can't be restored from {self._files.root}")

    def summary(self) -> DataFrame:
        """One row for each distinct payload: its first response, when it was fetched first and last, and how often."""
        polls = self.responses().groupBy("payload_key").agg(
            F.min(F.struct("fetched_at", "doc_id")).alias("first"), F.max("fetched_at").alias("last_fetched"), F.count("*").alias("responses"))
        return polls.join(self.payloads().select("payload_key", "payload_bytes"), "payload_key", "left").select(
            F.lit(self.feed).alias("feed"), F.col("first.doc_id").alias("first_doc"), F.col("first.fetched_at").alias("first_fetched"),
            "last_fetched", "responses", "payload_bytes")
