"""The live high-water gate equals loading chosen rounds one at a time in fetch order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators.rounds import REASON_SPRINT_MISSING, gate_live

CANDS_DDL = ("season INT, round_number INT, race_name STRING, doc_id BIGINT, fetched_at TIMESTAMP, "
             "documents BIGINT, last_fetched_at TIMESTAMP, needs_sprint BOOLEAN, sprint_doc_id BIGINT, "
             "reject_reason STRING")

# Generated chosen rounds: (season, round, minutes after a start time, rejected for a missing sprint).
CAND = st.tuples(st.sampled_from([2025, 2026]), st.integers(min_value=1, max_value=12),
                 st.integers(min_value=0, max_value=30), st.booleans())
MARKS = st.dictionaries(st.sampled_from([2025, 2026]), st.integers(min_value=0, max_value=8), max_size=2)


def _sequential(cands, marks):
    loaded, best = set(), dict(marks)
    for season, rnd, minute, doc, rejected in sorted(cands, key=lambda c: (c[2], c[3])):
        if rejected:
            continue
        if rnd > best.get(season, 0):
            loaded.add((season, rnd, doc))
            best[season] = rnd
    return loaded


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cands=st.lists(CAND, min_size=1, max_size=15, unique_by=lambda c: (c[0], c[1])), marks=MARKS)
def test_live_gate_equals_sequential_loading(spark, cands, marks):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, r, f"Race {r}", i, start + dt.timedelta(minutes=m), 1, None, rej, None,
             REASON_SPRINT_MISSING if rej else None)
            for i, (s, r, m, rej) in enumerate(cands)]
    df = spark.createDataFrame(rows, CANDS_DDL)
    stored = spark.createDataFrame([(s, m) for s, m in marks.items() if m > 0], "season INT, round_number INT")
    got = {(r["season"], r["round_number"], r["doc_id"]) for r in gate_live(df, stored).collect()}
    want = _sequential([(s, r, m, i, rej) for i, (s, r, m, rej) in enumerate(cands)],
                       {s: m for s, m in marks.items() if m > 0})
    assert got == want
