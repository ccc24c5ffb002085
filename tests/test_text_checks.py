"""Edge cases of text from feeds and worksheets; all inputs are made up."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import is_json, plain_round


@pytest.mark.parametrize(("text", "expected"), [
    ('{"a": 1}', True), ('{"a": 1, "a": 2}', True), ("[1, 2]", True), ('{"a": 1} x', False), ('{"a": 1}{"a": 1}', False),
    ('{"a": ', False), ("<html></html>", False), ("", False), (None, False), ("{}] x", False), ("{}} x", False), ("1, 2", False)])
def test_payload_is_exactly_one_json_value(spark, text, expected):
    row = spark.createDataFrame([(text,)], "payload string").select(is_json(F.col("payload"))).first()
    assert row[0] is expected


def test_a_line_break_after_a_round_is_no_plain_title(spark):
    rows = spark.createDataFrame([("3",), ("3\n",), ("03",)], "sheet string").select(plain_round(F.col("sheet"))).collect()
    assert [r[0] for r in rows] == [3, None, None]
