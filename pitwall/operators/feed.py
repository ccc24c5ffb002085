"""Race feed: parse responses, judge their validity, and choose one per round.

A landed response is judged by a fixed chain of checks; the first failing
check names the reason.  Responses are keyed by the season and round *inside*
the payload (never the landing folder), and for each key the earliest valid
response is chosen.  Counting and choosing happen in one grouped aggregation
with map-side partial aggregation, so repeated polls of one round never gather
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import is_json, iso_date, whole_number
from pitwall.sources.payloads import RACE_PAYLOAD

HEADER_COLUMNS = ["doc_id", "kind", "fetched_at", "season", "round_number", "race_name",
                  "race_date", "valid", "reason"]

# Reasons, in the order the checks run.
REASON_HTTP = "http"
REASON_JSON = "json"
REASON_NO_RACE = "no race"
REASON_HEADER = "header"
REASON_NO_ENTRIES = "no entries"
REASON_MISSING_FIELD = "missing field"
REASON_NOT_INTEGER = "not integer"


def parse_payload(race_feed: DataFrame) -> DataFrame:
    """Add ``doc`` (payload under the explicit schema) and ``is_json`` to race feed rows."""
    return race_feed.withColumns({
        "doc": F.from_json("payload", RACE_PAYLOAD),
        "is_json": is_json(F.col("payload")),
    })


def first_race(doc: Column) -> Column:
    """Only the first element of Races counts; NULL for a missing or empty array."""
    return F.get(doc["MRData"]["RaceTable"]["Races"], 0)


def payload_season(payload: Column) -> Column:
    """The season that a response itself names, whatever folder it landed in; NULL if unreadable."""
    return whole_number(first_race(F.from_json(payload, RACE_PAYLOAD))["season"])


def entries_of(kind: Column, race: Column) -> Column:
    return (F.when(kind == "results", race["Results"])
            .when(kind == "sprint", race["SprintResults"]))


def _has_required_fields(e: Column) -> Column:
    d, c = e["Driver"], e["Constructor"]
    return (d["driverId"].isNotNull() & d["givenName"].isNotNull() & d["familyName"].isNotNull()
            & c["constructorId"].isNotNull() & c["name"].isNotNull())


def _has_whole_numbers(e: Column) -> Column:
    rank = e["FastestLap"]["rank"]
    return (whole_number(e["position"]).isNotNull() & whole_number(e["grid"]).isNotNull()
            & whole_number(e["points"]).isNotNull()
            & (rank.isNull() | whole_number(rank).isNotNull()))


def with_headers(race_feed: DataFrame) -> DataFrame:
    """Race feed rows with their parsed header, verdict and entry array.

    Keeps ``requested_round``, the landing ``folder_season`` and ``entries`` for
    the loaders; :func:`race_headers` trims to the published columns.
    """
    parsed = parse_payload(race_feed)
    race = first_race(F.col("doc"))
    races = F.col("doc")["MRData"]["RaceTable"]["Races"]
    headed = parsed.select(
        "doc_id", "kind", "fetched_at", "requested_round", "http_status", "is_json",
        F.col("season").alias("folder_season"),
        whole_number(race["season"]).alias("season"),
        whole_number(F.col("doc")["MRData"]["RaceTable"]["round"]).alias("round_number"),
        race["raceName"].alias("race_name"),
        iso_date(race["date"]).alias("race_date"),
        race["time"].alias("race_time_text"),
        race["date"].alias("race_date_text"),
        F.coalesce(F.size(races), F.lit(0)).alias("_races"),
        entries_of(F.col("kind"), race).alias("entries"),
    )
    entries = F.col("entries")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(REASON_HTTP))
        .when(~F.col("is_json"), F.lit(REASON_JSON))
        .when(F.col("_races") <= 0, F.lit(REASON_NO_RACE))
        .when(F.col("season").isNull() | F.col("round_number").isNull()
              | F.col("race_name").isNull() | F.col("race_date").isNull(), F.lit(REASON_HEADER))
        .when(F.coalesce(F.size(entries), F.lit(0)) <= 0, F.lit(REASON_NO_ENTRIES))
        .when(~F.forall(entries, _has_required_fields), F.lit(REASON_MISSING_FIELD))
        .when(~F.forall(entries, _has_whole_numbers), F.lit(REASON_NOT_INTEGER))
    )
    return (headed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_races", "is_json"))


def race_headers(race_feed: DataFrame) -> DataFrame:
    """One row per response: its header and the first failing check (NULL when valid)."""
    return with_headers(race_feed).select(*HEADER_COLUMNS)


def document_groups(headers: DataFrame) -> DataFrame:
    """One row per readable key (kind, season, round_number) with counts, first valid and last response.

    ``first_valid`` and ``last_doc`` are structs ordered by (fetched_at, doc_id),
    computed with min/max so no window has to gather a key's responses.
    """
    keyed = headers.where(F.col("season").isNotNull() & F.col("round_number").isNotNull())
    return keyed.groupBy("kind", "season", "round_number").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("valid")).alias("valid_documents"),
        F.min(F.when(F.col("valid"), F.struct("fetched_at", "doc_id", "race_name", "race_date")))
        .alias("first_valid"),
        F.max(F.struct("fetched_at", "doc_id", "reason")).alias("last_doc"),
    )


def chosen_documents(headers: DataFrame) -> DataFrame:
    """The earliest valid response of every key that has one, with response counts."""
    groups = document_groups(headers)
    return groups.where(F.col("valid_documents") > 0).select(
        "kind", "season", "round_number",
        F.col("first_valid.doc_id").alias("doc_id"),
        F.col("first_valid.fetched_at").alias("fetched_at"),
        "documents", "valid_documents",
        F.col("first_valid.race_name").alias("race_name"),
        F.col("first_valid.race_date").alias("race_date"),
        F.col("last_doc.fetched_at").alias("last_fetched_at"),
    )


def round_rejects(headers: DataFrame) -> DataFrame:
    """Keys whose responses are all invalid, with the reason of the latest response."""
    groups = document_groups(headers)
    return groups.where(F.col("valid_documents") == 0).select(
        "kind", "season", "round_number", "documents",
        F.col("last_doc.reason").alias("reason"),
        F.col("last_doc.fetched_at").alias("last_fetched_at"),
    )
