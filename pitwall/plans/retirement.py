"""Pseudonyms for players who left the league, in all stored tables that name players.

A pseudonym is made of two digests that depend on a secret key: one of the name, and one of the first digest.  So the
same name gets the same pseudonym in every table and every run, nobody without the key can work it out or test a
guess, and the job knows its own pseudonyms again without keeping a list of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.league import name_key
from pitwall.operators.sizing import bounded_broadcast, join_null_safe, materialized, seasons_of
from pitwall.plans.warehouse import Warehouse

#: Stored tables with a column of player names.  Streams rebuild picks from the stored exports, so these count as well.
NAMED_TABLES = ("pick_exports", "picks", "basic_facts", "extended_facts", "standings")
_PREFIX, _ID, _SEAL = "left-", 32, 16


def _digest(key: str, purpose: str, text: Column, length: int) -> Column:
    # The key stands on both sides and the text is digested first, so its length is fixed.
    return F.substring(F.sha2(F.concat(F.lit(f"{key}:{purpose}:"), F.sha2(text, 256), F.lit(f":{key}")), 256), 1, length)


def pseudonym(name: Column, key: str) -> Column:
    identity = _digest(key, "name", name, _ID)
    return F.concat(F.lit(_PREFIX), identity, _digest(key, "seal", identity, _SEAL))


def is_pseudonym(name: Column, key: str) -> Column:
    """Whether a name was made by :func:`pseudonym` with this key; a name that only looks like one was not."""
    identity = F.substring(name, len(_PREFIX) + 1, _ID)
    return name == F.concat(F.lit(_PREFIX), identity, _digest(key, "seal", identity, _SEAL))


def retire_player_names(wh: Warehouse, key: str, seasons_kept: int = 3) -> None:
    """Replace the names of players without a pick in the latest ``seasons_kept`` seasons of stored picks.

    Names that differ only in case or outer white space are one player, but each spelling gets its own pseudonym, so
    standings keep their rows.  Only seasons that hold such a name are rewritten.  Every table is judged by the latest
    seasons, whose names never change, so a run that failed at any step is completed by running it again with the same
    key.  ``key`` is a long random text to be kept secret; Spark writes it into query plans, so event logs need the
    same protection (``spark.redaction.string.regex`` hides it there).
    """
    picks = wh.read("picks")
    # One value for each season.
    latest = seasons_of(picks)[-seasons_kept:] if seasons_kept > 0 else []
    staying = materialized(picks.where(F.col("season").isin(latest)).select(name_key(F.col("name")).alias("norm")).distinct())
    for table in NAMED_TABLES:
        if wh.exists(table):
            _rewrite(wh, table, staying, key)


def _rewrite(wh: Warehouse, table: str, staying: DataFrame, key: str) -> None:
    rows = wh.read(table)
    names = rows.where(F.col("name").isNotNull() & ~is_pseudonym(F.col("name"), key)).select("season", "name").distinct()
    leaving = materialized(names.withColumn("norm", name_key(F.col("name"))).join(staying, "norm", "left_anti").select("season", "name"))
    seasons = seasons_of(leaving)
    if not seasons:
        return
    replaced = bounded_broadcast(leaving.select("name").distinct().withColumn("pseudonym", pseudonym(F.col("name"), key)))
    renamed = join_null_safe(rows.where(F.col("season").isin(seasons)), replaced, ["name"], "left").withColumn("name", F.coalesce("pseudonym", "name"))
    # Replaced partitions are written aside in full before the files they were read from go.
    wh.overwrite_partitions(table, renamed.drop("pseudonym"))
