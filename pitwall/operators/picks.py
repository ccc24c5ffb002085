"""Worksheet exports of player picks: tab gate, catalogue and the typed picks table.

A tab is a pick tab when its title is the round number written plainly.  Only
the earliest export of a tab is loaded.  That export is found with a grouped
``min`` (one row per tab), and the rows are then kept with a semi-join against
that small table, broadcast after a size check.  A tab holds a whole round of
picks, so a shuffle keyed by tab would put each round into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import iso_date, plain_round
from pitwall.operators.sizing import bounded_broadcast

PICKS_COLUMNS = ["season", "sheet", "name", "race_date", "race_name", "driver"]
PICKS_DDL = "season INT, sheet STRING, name STRING, race_date DATE, race_name STRING, driver STRING"


def sheet_gate(pick_sheets: DataFrame) -> DataFrame:
    """Every distinct tab with its round number (NULL unless written plainly) and verdict."""
    return (pick_sheets.select("season", "sheet").distinct()
            .select("season", "sheet", plain_round(F.col("sheet")).alias("round_number"))
            .withColumn("accepted", F.col("round_number").isNotNull()))


def sheet_catalogue(pick_sheets: DataFrame) -> DataFrame:
    """Every tab with its row count over all exports, export count and first/last export time."""
    return pick_sheets.groupBy("season", "sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("exported_at").alias("exports"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )


def first_exports(pick_sheets: DataFrame) -> DataFrame:
    """(season, sheet, exported_at) of the earliest export of every accepted pick tab."""
    return (pick_sheets.where(plain_round(F.col("sheet")).isNotNull())
            .groupBy("season", "sheet").agg(F.min("exported_at").alias("exported_at")))


def typed_picks(rows: DataFrame) -> DataFrame:
    """Worksheet rows in the stored picks shape; text stays exactly as typed."""
    return rows.select("season", "sheet", "name", iso_date(F.col("race_date")).alias("race_date"),
                       "race_name", "driver")


def tabs_to_load(pick_sheets: DataFrame, stored_tabs: DataFrame | None = None) -> DataFrame:
    """(season, sheet, exported_at) of the tabs to load, materialised and broadcast-hinted when small.

    ``stored_tabs`` holds (season, sheet) of tabs already in the picks table.
    """
    tabs = first_exports(pick_sheets)
    if stored_tabs is not None:
        tabs = tabs.join(stored_tabs.select("season", "sheet").distinct(), ["season", "sheet"], "left_anti")
    return bounded_broadcast(tabs)


def rows_of_tabs(pick_sheets: DataFrame, tabs: DataFrame) -> DataFrame:
    """Typed rows of the given tab exports; every row is kept, exact repeats included."""
    return typed_picks(pick_sheets.join(tabs, ["season", "sheet", "exported_at"], "left_semi"))


def picks_to_load(pick_sheets: DataFrame, stored_tabs: DataFrame | None = None) -> DataFrame:
    """Rows of each accepted tab's earliest export, skipping tabs already stored."""
    return rows_of_tabs(pick_sheets, tabs_to_load(pick_sheets, stored_tabs))
