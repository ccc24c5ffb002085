"""Response validity, choice of one response per round, flattening and rejects.

Every payload here is made up for the tests (see ``feedkit``): drivers, teams and races are invented.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedkit import FEED_DDL, at, entry, feed_row, race_payload, three_entries
from pitwall.operators.feed import chosen_documents, race_headers, round_rejects
from pitwall.operators.flatten import mask_fastest_lap, results_rows, sprint_rows
from pitwall.operators.rounds import header_rows


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def _reasons(spark, rows):
    return {r["doc_id"]: r["reason"] for r in race_headers(_feed(spark, rows)).collect()}


def test_validity_checks_run_in_order(spark):
    good = race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16", three_entries())
    rows = [
        feed_row(1, good),
        feed_row(2, "<html><body>502 Bad Gateway</body></html>", status=502),
        feed_row(3, '{"MRData": {"RaceTable": {"round": "1", "Races": [{"season": '),
        feed_row(4, json.dumps({"MRData": {"RaceTable": {"round": "1", "Races": []}}})),
        feed_row(5, race_payload(2025, 1, "Alpha Grand Prix", "2025-13-45", three_entries())),
        feed_row(6, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16", [])),
        feed_row(7, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16",
                                 [entry(driver_id=None)] + three_entries()[1:])),
        feed_row(8, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16",
                                 [entry(points="12.5")] + three_entries()[1:])),
        feed_row(9, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16",
                                 [entry(fastest={"rank": "x"})])),
        feed_row(10, '{"error": "rate limited"}', status=429),
        feed_row(11, '{"error": "rate limited"}'),
    ]
    # entry(driver_id=None) still sends the key with a JSON null, which counts as missing.
    reasons = _reasons(spark, rows)
    assert reasons == {1: None, 2: "http", 3: "json", 4: "no race", 5: "header", 6: "no entries",
                       7: "missing field", 8: "not integer", 9: "not integer", 10: "http", 11: "no race"}


def test_fastest_lap_that_is_not_an_object_counts_as_absent(spark):
    entries = [entry(fastest=3), entry("bex", "Bé", "Bex", "2", fastest={"rank": "1"}),
               entry("cyr", "Cy", "Cyr", "3")]
    feed = _feed(spark, [feed_row(1, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16", entries))])
    headers = header_rows(feed)
    assert headers.first()["valid"]
    ranks = {r["driver_id"]: r["fastest_lap_rank"] for r in results_rows(feed, chosen_documents(headers)).collect()}
    assert ranks == {"ames": None, "bex": 1, "cyr": None}


def test_only_the_first_race_counts(spark):
    second = {"season": "2025", "round": "1", "raceName": "Other", "date": "2025-03-17",
              "Results": [entry("zed", "Zed", "Zed")]}
    feed = _feed(spark, [feed_row(1, race_payload(2025, 1, "Alpha Grand Prix", "2025-03-16", three_entries(),
                                                  races_extra=[second]))])
    rows = results_rows(feed, chosen_documents(header_rows(feed))).collect()
    assert sorted(r["driver_id"] for r in rows) == ["ames", "bex", "cyr"]
    assert {r["race_name"] for r in rows} == {"Alpha Grand Prix"}


def test_earliest_valid_response_is_chosen_and_key_comes_from_payload(spark):
    broken = race_payload(2025, 3, "Gamma Grand Prix", "2025-03-30", [entry(driver_id=None)])
    good = race_payload(2025, 3, "Gamma Grand Prix", "2025-03-30", three_entries())
    corrected = race_payload(2025, 3, "Gamma Grand Prix", "2025-03-30",
                             [entry(position="2"), entry("bex", "Bé", "Bex", "1")])
    rows = [
        feed_row(10, broken, fetched=at(30, 15)),
        feed_row(12, good, fetched=at(30, 16)),
        feed_row(11, good, fetched=at(30, 16)),     # same instant: the smaller doc_id wins
        feed_row(13, corrected, fetched=at(31, 9)),
        # Landed in the next season's folder, but the payload says 2025 round 3.
        feed_row(14, good, season=2026, fetched=at(31, 10)),
        feed_row(15, "oops", fetched=at(31, 11)),  # unreadable key: counts nowhere
    ]
    chosen = chosen_documents(header_rows(_feed(spark, rows))).collect()
    assert len(chosen) == 1
    c = chosen[0]
    assert (c["season"], c["round_number"], c["doc_id"], c["documents"], c["valid_documents"]) == (2025, 3, 11, 5, 4)


def test_round_with_only_invalid_responses_is_rejected_with_latest_reason(spark):
    half = race_payload(2025, 4, "Delta Grand Prix", "2025-04-06", [entry(points="12.5")])
    missing = race_payload(2025, 4, "Delta Grand Prix", "2025-04-06", [entry(driver_id=None)])
    ok = race_payload(2025, 5, "Eps Grand Prix", "2025-04-13", three_entries())
    rows = [feed_row(1, missing, fetched=at(6)), feed_row(2, half, fetched=at(7)), feed_row(3, ok, fetched=at(8))]
    headers = header_rows(_feed(spark, rows))
    rejects = round_rejects(headers).collect()
    assert [(r["round_number"], r["documents"], r["reason"]) for r in rejects] == [(4, 2, "not integer")]
    assert [r["round_number"] for r in chosen_documents(headers).collect()] == [5]


def test_flattened_rows_are_typed_and_keep_names_exactly(spark):
    entries = [entry("ames", "Ådá", "Ämes", "1", "0", "25"), entry("bex", "Bé", "O'Bex", "2", "3", "18")]
    feed = _feed(spark, [feed_row(1, race_payload(2025, 7, "Grand Prix de Ça", "2025-05-04", entries)),
                         feed_row(2, race_payload(2025, 7, "Grand Prix de Ça", "2025-05-03", entries,
                                                  kind="sprint"), kind="sprint")])
    chosen = chosen_documents(header_rows(feed))
    live = {r["driver_id"]: r for r in results_rows(feed, chosen, pit_lane_grid=21).collect()}
    hist = {r["driver_id"]: r for r in results_rows(feed, chosen).collect()}
    spr = {r["driver_id"]: r for r in sprint_rows(feed, chosen).collect()}
    assert live["ames"]["driver"] == "Ådá Ämes" and live["bex"]["driver"] == "Bé O'Bex"
    assert live["ames"]["grid"] == 21 and hist["ames"]["grid"] == 0 and spr["ames"]["grid"] == 0
    assert live["ames"]["race_year"] == 2025 and live["ames"]["round_number"] == 7
    assert str(live["ames"]["race_date"]) == "2025-05-04" and str(spr["ames"]["race_date"]) == "2025-05-03"


def test_fastest_lap_mask_touches_only_named_races(spark):
    feed = _feed(spark, [
        feed_row(1, race_payload(2024, 8, "Faulty Grand Prix", "2024-06-09", three_entries()), season=2024),
        feed_row(2, race_payload(2024, 9, "Fine Grand Prix", "2024-06-16", three_entries()), season=2024),
    ])
    res = results_rows(feed, chosen_documents(header_rows(feed)))
    masked = mask_fastest_lap(res, [(2024, "Faulty Grand Prix"), (2024, "Faulty Grand Prix")])
    assert masked.count() == res.count()
    assert masked.where((F.col("round_number") == 8) & F.col("fastest_lap_rank").isNotNull()).count() == 0
    assert masked.where(F.col("round_number") == 9).exceptAll(res.where(F.col("round_number") == 9)).count() == 0
