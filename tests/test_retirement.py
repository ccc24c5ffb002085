"""Names of players who left are replaced in every stored table, and nothing else changes.  All players are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pitwall.plans.retirement import retire_player_names
from pitwall.plans.warehouse import Warehouse

KEY = "a made-up key for this test"
PICKS = [(2030, "1", "Ann"), (2030, "1", "Ann"), (2030, "2", "ann "), (2030, "1", "Bo"), (2030, "1", "BO"), (2030, "1", None), (2030, "2", ""),
         (2030, "2", "left-" + "0" * 48), (2032, "1", "ANN"), (2032, "3", "Cy"), (2033, "1", "Di"), (2033, "1", "Cy")]
KEPT = {"Ann", "ann ", "ANN", "Cy", "Di", None}


def _names(wh, table):
    return Counter((r.season, r.name) for r in wh.read(table).select("season", "name").collect())


def test_a_league_without_picks(spark, scratch):
    retire_player_names(Warehouse(spark, scratch), KEY)
