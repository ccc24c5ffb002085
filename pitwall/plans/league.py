"""Derived tables of one landing folder, built lazily and shared by the named queries.

``League`` answers "what would a league run store?" without writing: stored
results and sprint rows are those a backfill of numbered polls followed by a
live load of 'last' polls would store, and stored picks are the earliest export
of every accepted tab.  Small intermediate tables (one row per response, or
per race entry) are checkpointed once so the JSON payloads are parsed once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.calendar import roster, schedule
from pitwall.operators.feed import chosen_documents
from pitwall.operators.flatten import results_rows, sprint_rows
from pitwall.operators.picks import rows_of_tabs, tabs_to_load
from pitwall.operators.rounds import RoundBatch, header_rows, league_rounds
from pitwall.operators.scoring import facts_of_picks, score_picks
from pitwall.operators.sizing import materialized
from pitwall.session import scratch_root
from pitwall.sources.landing import Landing, read_landing


class League:
    """Lazily derived tables over the landed tables of one folder (or given DataFrames)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, landing: Landing | None = None):
        self.spark = spark
        self.landing = landing if landing is not None else read_landing(spark, folder)
        scratch_root(spark)

    def _fix(self, df: DataFrame) -> DataFrame:
        """Materialise a small derived table with a reliable checkpoint (cuts lineage, survives executor loss)."""
        return materialized(df)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per race response: parsed header, verdict, request and landing folder."""
        return self._fix(header_rows(self.landing.race_feed))

    @cached_property
    def chosen(self) -> DataFrame:
        return self._fix(chosen_documents(self.headers))

    @cached_property
    def schedule(self) -> DataFrame:
        return self._fix(schedule(self.landing.calendar_feed))

    @cached_property
    def roster(self) -> DataFrame:
        return roster(self.landing.roster_feed)

    @cached_property
    def flat_results(self) -> DataFrame:
        """Rows of every chosen results response, grid as sent."""
        return self._fix(results_rows(self.landing.race_feed, self.chosen, chosen_fixed=True))

    @cached_property
    def flat_sprint(self) -> DataFrame:
        return self._fix(sprint_rows(self.landing.race_feed, self.chosen, chosen_fixed=True))

    @cached_property
    def stored(self) -> RoundBatch:
        batch = league_rounds(self.landing.race_feed, self.schedule, headers=self.headers)
        return RoundBatch(loaded=batch.loaded, results=self._fix(batch.results),
                          sprint=self._fix(batch.sprint), rejects=batch.rejects)

    @property
    def results(self) -> DataFrame:
        return self.stored.results

    @property
    def sprint(self) -> DataFrame:
        return self.stored.sprint

    @cached_property
    def tabs(self) -> DataFrame:
        """(season, sheet, exported_at) of the earliest export of every accepted tab (small, materialised)."""
        return tabs_to_load(self.landing.pick_sheets)

    @cached_property
    def picks(self) -> DataFrame:
        """The stored picks table: earliest export of every accepted tab, text as typed."""
        return rows_of_tabs(self.landing.pick_sheets, self.tabs)

    def pick_seasons(self) -> list[int]:
        """Seasons with picks, read from the small tab table rather than from the picks."""
        return sorted(r[0] for r in self.tabs.select("season").distinct().collect())

    @cached_property
    def scored(self) -> DataFrame:
        return score_picks(self.picks, self.results, self.sprint, self.landing.scoring, sides_stored=True)

    @cached_property
    def facts(self) -> DataFrame:
        return facts_of_picks(self.picks, self.results, self.sprint, self.landing.scoring)

    def season_faulty_race(self, season: int, round_number: int) -> DataFrame:
        """(season, race_name) of the chosen results response of one round."""
        return (self.chosen.where((F.col("kind") == "results") & (F.col("season") == season)
                                  & (F.col("round_number") == round_number))
                .select("season", "race_name"))
