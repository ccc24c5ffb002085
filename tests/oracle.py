"""Compare a Spark query with reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED = ["race_feed", "calendar_feed", "roster_feed", "pick_sheets", "scoring", "player_register", "late_pick_rules"]


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # Dates come back from DuckDB as midnight timestamps; compare them as dates.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def differences(spark_df, folder: str, sql: str, limit: int = 5):
    """(missing in Spark, extra in Spark) rows, at most ``limit`` each, as multisets."""
    from collections import Counter

    cols = spark_df.columns
    got = Counter(rows_of(spark_df.toPandas(), cols))
    want = Counter(rows_of(run_sql(folder, sql), cols))
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return missing, extra
