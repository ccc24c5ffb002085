"""Which rounds load: the sprint rule, the live high-water gate and the backfill gap fill.

Everything here is a pure function of its inputs, so the same code answers
"what would a load store?" for analytics and drives the loaders that write.

* Live loads take the chosen results responses in fetch order.  A round loads
  when it is higher than every round already stored for its season and every
  earlier eligible round of the same batch.  A skipped round never raises the
  running maximum, so "higher than every earlier loaded round" equals "higher
  than every earlier eligible round": a window over one season's few chosen
  rounds, not a loop.
* Backfill loads every eligible round not already stored, in any order.
* A round whose calendar entry schedules a sprint also needs a chosen sprint
  response; without one it is rejected as 'sprint missing' and nothing of it
  loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import whole_number
from pitwall.operators.feed import chosen_documents, round_rejects, with_headers
from pitwall.operators.flatten import results_rows, sprint_rows
from pitwall.operators.sizing import dealt_for_parsing, materialized

LIVE = "live"
BACKFILL = "backfill"
PIT_LANE_GRID = 21
REASON_SPRINT_MISSING = "sprint missing"

REJECT_COLUMNS = ["kind", "season", "round_number", "documents", "reason", "last_fetched_at"]
REJECT_DDL = ("kind STRING, season INT, round_number INT, documents BIGINT, reason STRING, "
              "last_fetched_at TIMESTAMP")


def header_rows(race_feed: DataFrame) -> DataFrame:
    """Parsed headers and verdicts without the entry arrays (one small row per response, which may come parsed already)."""
    return (race_feed if "entries" in race_feed.columns else with_headers(dealt_for_parsing(race_feed))).drop("entries")


def is_live(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("requested_round") == "last")


def is_numbered(headers: DataFrame) -> DataFrame:
    return headers.where(whole_number(F.col("requested_round")).isNotNull())


def sprint_calendar(schedule: DataFrame) -> DataFrame:
    """(season, race_name, needs_sprint): does the calendar schedule a sprint for that race name."""
    return (schedule.select("season", F.col("race").alias("race_name"),
                            F.col("sprint_date").isNotNull().alias("has_sprint"))
            .groupBy("season", "race_name").agg(F.max("has_sprint").alias("needs_sprint")))


def round_candidates(chosen: DataFrame, schedule: DataFrame) -> DataFrame:
    """Chosen results responses with the sprint rule applied.

    Columns: season, round_number, race_name, doc_id, fetched_at, documents,
    last_fetched_at, needs_sprint, sprint_doc_id, reject_reason.
    """
    res = chosen.where(F.col("kind") == "results").select(
        "season", "round_number", "race_name", "doc_id", "fetched_at", "documents", "last_fetched_at")
    spr = chosen.where(F.col("kind") == "sprint").select(
        "season", "round_number", F.col("doc_id").alias("sprint_doc_id"))
    cands = (res.join(sprint_calendar(schedule), ["season", "race_name"], "left")
             .join(spr, ["season", "round_number"], "left")
             .withColumn("needs_sprint", F.coalesce("needs_sprint", F.lit(False))))
    return cands.withColumn(
        "reject_reason",
        F.when(F.col("needs_sprint") & F.col("sprint_doc_id").isNull(), F.lit(REASON_SPRINT_MISSING)))


def marks_of(stored_keys: DataFrame) -> DataFrame:
    """High-water mark per season from stored (season, round_number) keys."""
    return stored_keys.groupBy("season").agg(F.max("round_number").alias("mark"))


def gate_live(cands: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Eligible live rounds that are higher than the stored mark and every earlier eligible round."""
    ok = cands.where(F.col("reject_reason").isNull())
    earlier = (Window.partitionBy("season").orderBy("fetched_at", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    ok = ok.withColumn("_earlier", F.max("round_number").over(earlier))
    if stored_keys is not None:
        ok = ok.join(marks_of(stored_keys), "season", "left")
    else:
        ok = ok.withColumn("mark", F.lit(None).cast("int"))
    bar = F.greatest(F.coalesce("mark", F.lit(0)), F.coalesce("_earlier", F.lit(0)))
    return ok.where(F.col("round_number") > bar).drop("_earlier", "mark")


def gate_backfill(cands: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Eligible rounds not already stored; arrival order does not matter."""
    ok = cands.where(F.col("reject_reason").isNull())
    if stored_keys is not None:
        ok = ok.join(stored_keys.select("season", "round_number").distinct(), ["season", "round_number"],
                     "left_anti")
    return ok


@dataclass(frozen=True)
class RoundBatch:
    """What one load stores: the loaded round keys, their results and sprint rows, and rejects."""

    loaded: DataFrame
    results: DataFrame
    sprint: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class RoundChoice:
    """Which rounds one load takes, the responses that hold their rows, and its rejects."""

    loaded: DataFrame
    documents: DataFrame
    rejects: DataFrame


def choose_rounds(headers: DataFrame, schedule: DataFrame, mode: str,
                  stored_keys: DataFrame | None = None) -> RoundChoice:
    """Choose what one load takes from the given response headers, without reading any payload."""
    chosen = chosen_documents(headers)
    cands = round_candidates(chosen, schedule)
    if mode == LIVE:
        loaded = gate_live(cands, stored_keys)
        grid = PIT_LANE_GRID
    elif mode == BACKFILL:
        loaded = gate_backfill(cands, stored_keys)
        grid = None
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    loaded = loaded.select("season", "round_number", "race_name", "doc_id", "needs_sprint", "sprint_doc_id")
    res_docs = loaded.select(F.lit("results").alias("kind"), "doc_id", "season", "round_number")
    res_docs = res_docs.join(chosen.select("doc_id", "race_name", "race_date"), "doc_id")
    spr_docs = (loaded.where(F.col("needs_sprint"))
                .select("season", "round_number", F.col("sprint_doc_id").alias("doc_id"))
                .join(chosen.where(F.col("kind") == "sprint")
                      .select("doc_id", "kind", "race_name", "race_date"), "doc_id"))
    documents = res_docs.unionByName(spr_docs).withColumn("pit_lane_grid", F.lit(grid).cast("int"))
    invalid = round_rejects(headers).select(*REJECT_COLUMNS)
    missing = cands.where(F.col("reject_reason").isNotNull()).select(
        F.lit("results").alias("kind"), "season", "round_number", "documents",
        F.col("reject_reason").alias("reason"), "last_fetched_at")
    if stored_keys is not None:
        invalid = invalid.join(stored_keys.select("season", "round_number").distinct(),
                               ["season", "round_number"], "left_anti")
        missing = missing.join(stored_keys.select("season", "round_number").distinct(),
                               ["season", "round_number"], "left_anti")
    return RoundChoice(loaded=loaded.select("season", "round_number"), documents=documents,
                       rejects=invalid.unionByName(missing))


def read_rounds(race_feed: DataFrame, choice: RoundChoice) -> RoundBatch:
    """Read the rows of the chosen responses.

    The document list depends on the gates, so it is written once before its size
    check and broadcast; only the payloads it names are parsed.
    """
    documents = materialized(choice.documents)
    return RoundBatch(loaded=choice.loaded,
                      results=results_rows(race_feed, documents, F.col("pit_lane_grid"), chosen_fixed=True),
                      sprint=sprint_rows(race_feed, documents, chosen_fixed=True),
                      rejects=choice.rejects)


def plan_rounds(race_feed: DataFrame, headers: DataFrame, schedule: DataFrame, mode: str,
                stored_keys: DataFrame | None = None) -> RoundBatch:
    """Plan one load over the given response headers (already restricted to live or numbered polls).

    ``headers`` should be materialised (see :func:`pitwall.operators.sizing.materialized`):
    they are read by several branches of the plan.

    ``stored_keys`` holds (season, round_number) of rounds already stored.
    ``race_feed`` is only used to re-read the payloads of chosen responses.
    """
    return read_rounds(race_feed, choose_rounds(headers, schedule, mode, stored_keys))


def corrected_documents(headers: DataFrame, results: DataFrame, sprint: DataFrame) -> DataFrame:
    """The latest valid response of every stored round and kind, in the shape of chosen documents."""
    keys = ["kind", "season", "round_number"]
    stored = results.select(F.lit("results").alias("kind"), *keys[1:]).union(sprint.select(F.lit("sprint").alias("kind"), *keys[1:])).distinct()
    latest = headers.where("valid").groupBy(*keys).agg(F.max(F.struct("fetched_at", "doc_id", "race_name", "race_date")).alias("latest"))
    return latest.join(stored, keys, "left_semi").select(*keys, "latest.*")


def league_rounds(race_feed: DataFrame, schedule: DataFrame, stored_keys: DataFrame | None = None,
                  headers: DataFrame | None = None) -> RoundBatch:
    """What a league run stores from a race feed: backfill of numbered polls, then live polls.

    Live rounds are gated by the marks that include the backfilled rounds, so
    a round is never stored twice.  The responses of both are read together.
    """
    if headers is None:
        headers = materialized(header_rows(race_feed))
    bf = choose_rounds(is_numbered(headers), schedule, BACKFILL, stored_keys)
    seen = bf.loaded if stored_keys is None else stored_keys.select("season", "round_number").unionByName(bf.loaded)
    lv = choose_rounds(is_live(headers), schedule, LIVE, seen)
    reject_key = ["kind", "season", "round_number", "reason"]
    return read_rounds(race_feed, RoundChoice(
        loaded=bf.loaded.unionByName(lv.loaded),
        documents=bf.documents.unionByName(lv.documents),
        rejects=bf.rejects.unionByName(
            lv.rejects.join(bf.rejects.select(*reject_key), reject_key, "left_anti")),
    ))
