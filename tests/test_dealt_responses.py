"""Responses are dealt out over the tasks, however few files they come from.  All responses are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators.rounds import header_rows
from pitwall.sources.landing import RACE_FEED

MERGING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture()
def one_file(spark):
    """Many responses in one task; tasks are not merged for being small."""
    spark.conf.set(MERGING, "false")
    made_up = {"kind": "results", "season": 2030, "requested_round": "last", "http_status": 502, "payload": "{}",
               "fetched_at": dt.datetime(2030, 1, 1)}
    rows = [tuple({**made_up, "doc_id": k}[f.name] for f in RACE_FEED.fields) for k in range(200)]
    yield spark.createDataFrame(rows, RACE_FEED).coalesce(1)
    spark.conf.set(MERGING, "true")


def test_one_file_of_responses_is_parsed_by_many_tasks(one_file):
    tasks = header_rows(one_file).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(n for _, n in tasks) == 200
