"""Named queries: each takes (spark, folder of landed tables) and returns a DataFrame.

Queries that describe a load, refresh or export run it for real against a new
warehouse folder under the shared scratch location and return what they read
back, so the result shows what the job stored.  All others are lazy plans over
the landed tables.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import calendar as cal
from pitwall.operators import feed, gates, league
from pitwall.operators import picks as pick_ops
from pitwall.operators import scoring as scoring_ops
from pitwall.operators.flatten import RESULT_COLUMNS, SPRINT_COLUMNS, mask_fastest_lap, results_rows, sprint_rows
from pitwall.operators.picks import PICKS_COLUMNS
from pitwall.operators.scoring import BASIC_COLUMNS, EXTENDED_COLUMNS
from pitwall.operators.rounds import corrected_documents
from pitwall.operators.sizing import materialized
from pitwall.plans import  retirement
from pitwall.plans.compaction import FeedArchive
from pitwall.plans.league import League
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_dir
from pitwall.sources.landing import read_landing, read_table

# Default cut-off between "already loaded" and "newly arrived" responses.
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# The one recorded data fault: the fastest-lap ranks of season 2024, round 8.
FAULTY_ROUND = (2024, 8)


def _league(spark: SparkSession, folder: str) -> League:
    return League(spark, folder)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


# ------------------------------------------------------------ feed and rounds

def race_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).headers.select(*feed.HEADER_COLUMNS)


def chosen_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).chosen.select(
        "kind", "season", "round_number", "doc_id", "fetched_at", "documents", "valid_documents")


def round_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds that can never load, written beside the loaded tables and read back."""
    lg = _league(spark, folder)
    wh = _warehouse(spark, "round-rejects")
    wh.append("rejects", feed.round_rejects(lg.headers))
    return wh.read("rejects").select("kind", "season", "round_number", "documents", "reason", "last_fetched_at")


def results_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).flat_results.select(*RESULT_COLUMNS)


def sprint_results(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).flat_sprint.select(*SPRINT_COLUMNS)


def fastest_lap_mask(spark: SparkSession, folder: str) -> DataFrame:
    lg = _league(spark, folder)
    return mask_fastest_lap(lg.flat_results, lg.season_faulty_race(*FAULTY_ROUND)).select(*RESULT_COLUMNS)


def round_marks(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    lg = _league(spark, folder)
    return gates.round_marks(lg.landing.race_feed, lg.landing.calendar_feed, lg.schedule, cutoff)


def new_round_gate(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    lg = _league(spark, folder)
    marks = gates.round_marks(lg.landing.race_feed, lg.landing.calendar_feed, lg.schedule, cutoff)
    return gates.new_round_gate(lg.landing.race_feed, lg.headers, marks, cutoff)


def sprint_gate(spark: SparkSession, folder: str) -> DataFrame:
    lg = _league(spark, folder)
    return gates.sprint_gate(lg.chosen, lg.schedule)


def latest_round(spark: SparkSession, folder: str) -> DataFrame:
    return gates.latest_round(_league(spark, folder).chosen)


def calendar_race_lookup(spark: SparkSession, folder: str) -> DataFrame:
    lg = _league(spark, folder)
    return gates.calendar_race_lookup(lg.chosen, lg.schedule)


# ------------------------------------------------------------------- loads


def roster_load(spark: SparkSession, folder: str) -> DataFrame:
    return cal.roster(read_landing(spark, folder).roster_feed)


# ------------------------------------------------------------------- facts


# --------------------------------------------------------- league analytics
# Reports over fact rows that use only per-pick columns read the scored picks:
# they are the fact rows one for one, without the standings columns.

def player_round_scores(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_round_scores(_league(spark, folder).scored)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return league.season_standings(_league(spark, folder).scored)


def round_leaderboard_top10(spark: SparkSession, folder: str) -> DataFrame:
    return league.round_leaderboard(league.player_round_scores(_league(spark, folder).scored), top=10)


def driver_pick_value(spark: SparkSession, folder: str) -> DataFrame:
    return league.driver_pick_value(_league(spark, folder).scored)


def points_variance_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    return league.points_variance_by_driver(_league(spark, folder).scored)


def constructor_pick_share(spark: SparkSession, folder: str) -> DataFrame:
    return league.constructor_pick_share(_league(spark, folder).scored)


def unmatched_picks(spark: SparkSession, folder: str) -> DataFrame:
    lg = _league(spark, folder)
    return league.unmatched_picks(lg.scored, lg.results)


def driver_pick_share(spark: SparkSession, folder: str) -> DataFrame:
    return league.driver_pick_share(_league(spark, folder).picks)


def player_participation(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_participation(_league(spark, folder).picks)


def player_longest_streak(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_longest_streak(_league(spark, folder).picks)


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_retention(_league(spark, folder).picks)


def duplicate_pick_groups(spark: SparkSession, folder: str) -> DataFrame:
    return league.duplicate_pick_groups(_league(spark, folder).picks)


def multi_pick_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return league.multi_pick_rounds(_league(spark, folder).picks)


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return league.player_name_variants(_league(spark, folder).picks)


def sheet_gate(spark: SparkSession, folder: str) -> DataFrame:
    return pick_ops.sheet_gate(read_landing(spark, folder).pick_sheets)


def sheet_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return pick_ops.sheet_catalogue(read_landing(spark, folder).pick_sheets)


# ---------------------------------------------------------- racing analytics


# ------------------------------------------------------------ feed reports

def calendar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_revisions(read_landing(spark, folder).calendar_feed)


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cal.roster_changes(read_landing(spark, folder).roster_feed)


# ----------------------------------------------------------------- exports


# --------------------------------------------------------------- streaming

def _stream_source(folder: str, table: str) -> dict:
    """Stream one landed table out of a folder that holds several."""
    return {"source": folder.rstrip("/"), "file_pattern": f"{table}.parquet"}


# ----------------------------------------------------- sketches and models

# The season the learned models are evaluated on; earlier seasons are training data.
CURRENT_SEASON = 2026


def approx_player_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.operators.sketches import player_total_quantiles

    facts = _league(spark, folder).scored
    totals = facts.groupBy("season", "name").agg(F.sum("total_points").cast("bigint").alias("total_points"))
    return player_total_quantiles(totals)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.operators.sketches import distinct_players_per_round

    return distinct_players_per_round(_league(spark, folder).picks)


def approx_top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.operators.sketches import heavy_drivers

    return heavy_drivers(_league(spark, folder).picks)


# ------------------------------------------------------- further standings


def title_odds(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Every player's chance of winning a season, by default the latest one with results."""
    from pitwall.operators import title_odds as odds

    lg = _league(spark, folder)
    season = season or lg.results.agg(F.max("season")).first()[0]
    # A season has a few dozen rounds.
    past = sorted(r[0] for r in lg.results.where(F.col("season") == season).select("round_number").distinct().collect())
    remaining = lg.schedule.where((F.col("season") == season) & (F.col("round") > max(past, default=0))).count()
    return odds.title_odds(lg.scored, season, past, remaining)


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the fetched responses hold, foreseen or not."""
    from pitwall.operators import field_profile

    landing = read_landing(spark, folder)
    return field_profile.feed_field_profile({name: getattr(landing, name) for name in ("race_feed", "calendar_feed", "roster_feed")})


# ------------------------------------------------------ tables for publishing


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Every total and subtotal of scored picks that dashboards show."""
    from pitwall.operators import dashboards

    return dashboards.dashboard_cube(_league(spark, folder).scored)


def skill_or_luck(spark: SparkSession, folder: str) -> DataFrame:
    """How likely random picks would have scored as much as each player's own."""
    from pitwall.operators import luck

    lg = _league(spark, folder)
    points = scoring_ops.driver_round_points(lg.results, lg.sprint, lg.landing.scoring).where("in_results")
    return luck.skill_or_luck(lg.scored, points)


# ------------------------------------------------------- care of stored tables

def feed_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """All fetched responses stored with one copy of each distinct payload, restored and compared with what was fetched."""
    landing, root = read_landing(spark, folder), new_run_dir(spark, "feed-archive")
    summaries = []
    for name in ("race_feed", "calendar_feed", "roster_feed"):
        archive, fetched = FeedArchive(spark, root, name), getattr(landing, name)
        archive.store(fetched)
        archive.check(fetched)
        summaries.append(archive.summary())
    return reduce(DataFrame.unionByName, summaries)
