"""Season-partitioned Parquet tables of one league.

Every stored table is ``<root>/<table>/season=<year>/part-*.parquet`` and is
read with its declared schema, so a missing table reads as empty and filters on
``season`` prune partitions.  Writes use Spark's own modes only: append for
loads, dynamic partition overwrite for refreshes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.operators.calendar import SCHEDULE_DDL
from pitwall.operators.flatten import RESULT_DDL, SPRINT_DDL
from pitwall.operators.picks import PICKS_DDL
from pitwall.operators.rounds import REJECT_DDL
from pitwall.operators.scoring import BASIC_DDL, EXTENDED_DDL
from pitwall.operators.sizing import dealt_for_writing
from pitwall.sources.payloads import ENTRIES

RAW_FEED_DDL = ("doc_id BIGINT, kind STRING, requested_round STRING, fetched_at TIMESTAMP, "
                "http_status INT, payload STRING, season INT, batch_id BIGINT")
# Parsed responses, so that a stream parses each payload once.
RESPONSES_DDL = ("doc_id BIGINT, kind STRING, fetched_at TIMESTAMP, requested_round STRING, http_status INT, "
                 "folder_season INT, round_number INT, race_name STRING, race_date DATE, race_time_text STRING, "
                 f"race_date_text STRING, entries {ENTRIES.simpleString()}, reason STRING, valid BOOLEAN, season INT, batch_id BIGINT")
LATE_RULES_DDL = "season INT, round_number INT, rule STRING"
PICK_EXPORTS_DDL = ("sheet STRING, exported_at TIMESTAMP, name STRING, race_date STRING, race_name STRING, "
                    "driver STRING, submitted_at STRING, season INT, batch_id BIGINT")
STANDINGS_DDL = "season INT, name STRING, total_points BIGINT, picks BIGINT, rounds BIGINT, standing INT"
FEED_HEALTH_DDL = ("window_start TIMESTAMP, kind STRING, documents BIGINT, valid BIGINT, errors BIGINT, "
                   "broken BIGINT, batch_id BIGINT")

# Table -> (declared schema, partition columns).  Picks are also split by tab so
# one tab can be rewritten on its own; archives of streamed input are split by
# micro-batch so replaying a batch overwrites exactly what it wrote before.
TABLES = {
    "results": (RESULT_DDL, ["season"]),
    "sprint": (SPRINT_DDL, ["season"]),
    "rejects": (REJECT_DDL, ["season"]),
    "picks": (PICKS_DDL, ["season", "sheet"]),
    "schedule": (SCHEDULE_DDL, ["season"]),
    "basic_facts": (BASIC_DDL, ["season"]),
    "extended_facts": (EXTENDED_DDL, ["season"]),
    "standings": (STANDINGS_DDL, ["season"]),
    "raw_feed": (RAW_FEED_DDL, ["season", "batch_id"]),
    "responses": (RESPONSES_DDL, ["season", "batch_id"]),
    "late_rules": (LATE_RULES_DDL, ["season"]),
    "pick_exports": (PICK_EXPORTS_DDL, ["season", "sheet", "batch_id"]),
    "feed_health": (FEED_HEALTH_DDL, ["batch_id"]),
}


class Warehouse:
    """The stored tables of one league under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType:
        return T._parse_datatype_string(TABLES[table][0])

    def partitions(self, table: str) -> list[str]:
        return TABLES[table][1]

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, table: str) -> bool:
        return self.path_exists(self.path(table))

    def path_exists(self, path: str) -> bool:
        """Whether a path exists, on whatever file system the session's Hadoop configuration reaches."""
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def read(self, table: str) -> DataFrame:
        """The stored table, or an empty one with the declared schema if nothing is stored yet."""
        schema = self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def _to_write(self, table: str, rows: DataFrame) -> DataFrame:
        """Rows in declared column order; those of tables split by tab, which hold all picks, in tasks of bounded size."""
        rows = rows.select(*self.schema(table).fieldNames())
        return dealt_for_writing(rows, "season", "sheet") if "sheet" in self.partitions(table) else rows

    def append(self, table: str, rows: DataFrame) -> None:
        self._to_write(table, rows).write.mode("append").partitionBy(*self.partitions(table)).parquet(self.path(table))

    def overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows`` (dynamic partition overwrite)."""
        (self._to_write(table, rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partitions(table)).parquet(self.path(table)))

    def reset(self, table: str, seasons: Iterable[int] | None = None) -> None:
        """Empty a table while keeping its declared schema: all of it, or only the given seasons."""
        empty = self.spark.createDataFrame([], self.schema(table))
        if seasons is None:
            (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*self.partitions(table)).parquet(self.path(table)))
            return
        self.replace_seasons(table, empty, seasons, non_empty=[])

    def replace_seasons(self, table: str, rows: DataFrame, seasons: Iterable[int],
                        non_empty: Iterable[int] | None = None) -> None:
        """Replace the partitions of ``seasons`` with ``rows``, leaving all other seasons' files untouched.

        ``rows`` must hold only those seasons.  Partitions present in ``rows``
        are swapped by a dynamic partition overwrite.  A listed season that is
        not in ``non_empty`` (seasons the caller knows have rows) is rewritten
        as an empty partition, so an old result does not survive a refresh
        that produced nothing.
        """
        seasons = sorted(set(seasons))
        self.overwrite_partitions(table, rows)
        if non_empty is None:
            return
        keep = set(non_empty)
        empty_schema = T.StructType([f for f in self.schema(table).fields if f.name != "season"])
        inner = [c for c in self.partitions(table) if c != "season"]
        for season in seasons:
            if season not in keep:
                # Static mode: the whole season folder is replaced, whatever the session default.
                writer = (self.spark.createDataFrame([], empty_schema).write.mode("overwrite")
                          .option("partitionOverwriteMode", "static"))
                if inner:
                    writer = writer.partitionBy(*inner)
                writer.parquet(f"{self.path(table)}/season={season}")
