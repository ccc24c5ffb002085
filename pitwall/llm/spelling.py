"""Spelling variants: words that differ by one letter, and the common form behind each.

1. Words are counted over all texts.
2. If two words differ by one edit, what lies before or after it is at least half of the rest.  So words are dealt to groups by
   length, and large groups again by equal halves, until every group is small.
3. Each group is a padded matrix of code points.  Blocks of it are compared whole: two words are one edit apart if their common
   prefix and suffix together reach the longer length minus one.
4. A rare word's form is its most frequent neighbour; forms are followed to their root.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.meeting_groups import bounded_groups, sorted_groups
from pitwall.operators.sizing import materialized

#: Shorter words have too many neighbours by chance; rarer ones may be anything.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least this many times as frequent as its variant.
FORM_FACTOR = 5
#: Words on each side of a block.
BLOCK = 512

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every run of Latin-1 letters (A-Z lower-cased) that is long and frequent enough."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _halves(rows: DataFrame) -> DataFrame:
    """Rows (size, head, tail, word, n) under a longer head and under a longer tail.

    ``size`` is the longer length of a pair, ``head`` and ``tail`` what both its words begin and end with.  Of the letters in
    between all but one agree, so half of these agree at one of the ends.
    """
    more = F.ceil((F.col("size") - F.length("head") - F.length("tail") - 1) / 2).cast("int")
    longer_head = F.struct(F.expr("left(word, length(head) + more)").alias("head"), "tail")
    longer_tail = F.struct("head", F.expr("right(word, length(tail) + more)").alias("tail"))
    rows = rows.withColumn("more", more).withColumn("key", F.explode(F.array(longer_head, longer_tail)))
    return rows.select("size", "key.head", "key.tail", "word", "n")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading rows of each column of ``a`` equal those of each column of ``b``."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    total = np.zeros(same.shape, np.min_scalar_type(2 * len(a)))
    for x, y in zip(a, b, strict=True):
        same &= x[:, None] == y
        if not same.any():
            break
        total += same
    return total


def single_edits(words: list[str], block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs one edit apart that hold a word of the greatest length; ``words`` come longest first.

    Words must be distinct Latin-1 text, and none shorter than the longest by more than one.
    """
    size = len(words[0])
    padded = lambda pad: np.frombuffer("".join(pad(w, size, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, size).T
    left, right = np.ascontiguousarray(padded(str.ljust)), np.ascontiguousarray(padded(str.rjust)[::-1])
    longest = sum(len(w) == size for w in words)
    found = [(np.zeros(0, np.int64),) * 2]
    for a in range(0, longest, block):
        for b in range(a, len(words), block):
            one, other = slice(a, min(a + block, longest)), slice(b, b + block)
            i, j = np.nonzero(_common(left[:, one], left[:, other]) + _common(right[:, one], right[:, other]) >= size - 1)
            found.append((i[i + a < j + b] + a, j[i + a < j + b] + b))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n), both ways, for rows (size, head, tail, word, n) that come sorted by group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for (size, _, _), group in groupby(rows, key=lambda row: row[:3]):
        counts = dict(sorted(((row[3], row[4]) for row in group), key=lambda x: -len(x[0])))
        words = list(counts)
        if len(words) > 1 and len(words[0]) == size:
            i, j = single_edits(words)
            one, other = np.concatenate((i, j)).tolist(), np.concatenate((j, i)).tolist()
            if one:
                yield pa.RecordBatch.from_pylist([{"word": words[x], "near": words[y], "near_n": counts[words[y]]} for x, y in zip(one, other, strict=True)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) one inserted, deleted or replaced letter apart, both ways."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    start = words.select(sizes, F.lit("").alias("head"), F.lit("").alias("tail"), "word", "n")
    keys = ["size", "head", "tail"]
    return sorted_groups(bounded_groups(start, keys, _halves), keys).mapInArrow(_neighbours, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): forms followed to the last.  Every round doubles the steps taken."""
    found = materialized(forms.withColumnRenamed("form", "root"))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = materialized(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of ``docs`` (text; other columns are ignored).

    A word is a run of at least six Latin-1 letters that occurs at least five times; only A-Z are lower-cased.  Its form is
    the most frequent word one edit away (ties: the smallest) if that is at least five times as frequent, else null.  The root is where
    the forms lead, the word itself if it has none.  Null and empty texts have no words.
    """
    words = materialized(word_counts(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = materialized(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    words = words.join(near, "word", "left")
    is_form = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    words = materialized(words.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(is_form, -F.col("best.rank")).alias("form_n")))
    roots = _roots(words.where("form IS NOT NULL").select("word", "form"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
