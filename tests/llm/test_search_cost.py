"""How much of a table a vector query meets, and how much is kept for rows that repeat.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import nearest, passages, repeated_words


def _clustered(n: int, clusters: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(clusters, 32))[rng.integers(clusters, size=n)] + 0.15 * rng.normal(size=(n, 32))


@pytest.mark.parametrize(("vectors", "most_met"), [(_clustered(100_000, 200), 0.1), (np.random.default_rng(4).normal(size=(20_000, 32)), 1)], ids=["clustered", "no structure"])
def test_a_query_meets_its_neighbours_and_few_others(vectors, most_met):
    sample = vectors[np.random.default_rng(5).permutation(len(vectors))[:nearest.SAMPLE_VECTORS]]
    curves = nearest.Curves.fit(sample, nearest.CURVES, nearest.RANGES, -(-10 * len(sample) // len(vectors)))
    at = np.stack([curves.ranges(vectors, c) for c in range(nearest.CURVES)])
    found, met = [], []
    for query in range(0, len(vectors), len(vectors) // 100):
        distance = ((vectors - vectors[query]) ** 2).sum(axis=1)
        meets = (np.abs(at - at[:, [query]]) <= 1).any(axis=0)
        found.append(meets[np.argsort(distance)[1:11]].mean())
        met.append(meets.mean())
    assert np.mean(found) >= 0.9 and np.mean(met) <= most_met


def test_split_ranges_give_the_same_answers(spark, monkeypatch):
    vectors = np.concatenate([_clustered(500, 5), 1e-3 * _clustered(400, 1)])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    answers = []
    for part_rows in (nearest.PART_ROWS, 20):
        monkeypatch.setattr(nearest, "PART_ROWS", part_rows)
        answers.append(sorted(map(tuple, nearest.nearest_neighbours(table, "vec_id % 10 = 0").collect())))
    assert answers[0] == answers[1] and len(answers[0]) == 900


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])]])
def test_tables_of_hardly_any_vectors(spark, rows):
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0").collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [i for i, _ in rows[1:]]


def test_rows_that_repeat_keep_no_more_spans(spark, monkeypatch):
    text = " ".join(f"w{k}" for k in range(400))
    kept = {}
    with_repeats = passages.with_repeats

    def noted(*args, **kwargs):
        found = with_repeats(*args, **kwargs)
        kept[copies] = found.where("doc_id = 2").agg(F.max(F.size("repeats"))).first()[0]
        return found

    monkeypatch.setattr(repeated_words, "with_repeats", noted)
    for copies in (1, 60):
        repeated_words.drop_repeated_passages(spark.createDataFrame([(1, text)] + [(2, text + " end")] * copies, "doc_id long, text string")).count()
    assert kept[1] == kept[60] > 0
