"""Which fields the responses of a feed really contain, whatever their shape.

The other operators read payloads with a fixed schema and never see a field that it doesn't name.  Here each payload is
walked as it is.  Tasks count fields as they go and hand on one row per distinct path and type.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task hands on its counts beyond this many distinct fields and starts anew.
TASK_FIELDS = 100_000

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
_COUNTS = "path string, type string, documents long, occurrences long, first_seen timestamp, last_seen timestamp"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(payload: str | None) -> Counter:
    """How often each (path, type) occurs in a payload; nothing if it isn't one complete JSON value.

    A key that repeats within an object counts once, with its last value.  Values nested too deeply for the parser count
    as unreadable.
    """
    found: Counter = Counter()
    try:
        # Whole numbers are read as floats: only their type matters, and they may be of any length.
        rest = [("", json.loads(payload or "", parse_int=float, parse_constant=_no_constant))]
    except (ValueError, RecursionError):
        return found
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, x) for key, x in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", x) for x in value]
        else:
            continue
        found.update((name, _TYPES[type(x)]) for name, x in inner)
        rest += inner
    return found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict = {}

    def rows() -> pa.RecordBatch:
        paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
        columns = list(zip(*counts.values(), strict=True))
        instant = pa.timestamp("us", "UTC")
        return pa.RecordBatch.from_arrays(
            [pa.array(paths), pa.array([kind for _, kind in counts]), pa.array(columns[0]), pa.array(columns[1]),
             pa.array(columns[2], instant), pa.array(columns[3], instant)],
            ["path", "type", "documents", "occurrences", "first_seen", "last_seen"])

    for batch in batches:
        for payload, seen in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.int64()).to_pylist(), strict=True):
            for field, n in fields_of(payload).items():
                documents, occurrences, first, last = counts.get(field, (0, 0, seen, seen))
                counts[field] = documents + 1, occurrences + n, min(first, seen), max(last, seen)
        if len(counts) > TASK_FIELDS:
            yield rows()
            counts.clear()
    if counts:
        yield rows()


def feed_field_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, path, type, documents, occurrences, first_seen, last_seen) for every field of the given feeds (payload, fetched_at).

    A path is the keys from the root, joined by dots, with ``[]`` for the elements of an array.  ``documents`` counts the
    responses that have the field with this type, ``occurrences`` the fields themselves.  Payloads that aren't one
    complete JSON value are left out, whatever their HTTP status.
    """
    parts = [feed.select("payload", "fetched_at").mapInArrow(_profile, _COUNTS).withColumn("feed", F.lit(name)) for name, feed in feeds.items()]
    fields = parts[0]
    for part in parts[1:]:
        fields = fields.unionByName(part)
    return fields.groupBy("feed", "path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
