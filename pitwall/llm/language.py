"""Language identification with a string kernel.

Two texts are as similar as the letter sequences of two to four bytes that both hold (a
blended-spectrum presence kernel, normalised).  Kernel ridge regression with one classifier
for each language learns on Nystroem landmarks: a few training texts stand for the whole
kernel matrix.  Since the kernel is linear in the presence vectors, landmarks and weights
multiply out to one matrix, and a batch of texts is scored with one matrix product.

Letter sequences are counted by the cell of a fixed table that they fall into.

The best language of a text needn't be its own.  So each text is also compared with the learned texts of that language: how
many of them share its letter sequences, on average.  How much less than usual is still natural comes from learned texts held
against the others, so it doesn't depend on how many languages there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import buffers, slices
from pitwall.operators.sizing import bounded_broadcast, materialized

CELL_BITS = 14
UNKNOWN = "und"
#: At most this many texts of each language train the classifiers, and about so many in all, but one of each language.
TEXTS_PER_LANGUAGE, TEXTS = 400, 40_000
#: Landmarks of the kernel matrix: so many for each language, within these bounds.
LANDMARKS, LANDMARKS_PER_LANGUAGE, MOST_LANDMARKS, RIDGE = 256, 4, 1024, 1e-2
#: Languages with fewer texts have too few to tell what is unfamiliar in them.
FAMILIAR_TEXTS = 20
#: Sequences that no text of a language has count as if this share of its texts had them.
RAREST = 0.01
#: Bytes of the excerpts that show how short texts compare.
EXCERPT = 24
#: A text is familiar if it deviates at most so many times as much as all but a few learned texts do.
SLACK, FEW = 1.75, 0.005
#: Texts that are scored at once: enough for a matrix product, 4 MB of presence vectors.
SCORED_ROWS = 64
#: Training texts whose presence vectors are unpacked at once.
UNPACKED_ROWS = 1024

_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each text: 1 in every cell into which one of its sequences falls."""
    letters, n = _LETTER[data], len(starts) - 1
    row = np.repeat(np.arange(n, dtype=np.int64) << CELL_BITS, np.diff(starts))
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    cells, code = np.zeros(n << CELL_BITS, np.uint8), letters.copy()
    for size in (2, 3, 4):
        code = code[:-1] * np.uint32(257) + letters[size - 1:]
        whole = left[:len(code)] >= size
        cell = ((code ^ np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - CELL_BITS)
        cells[(row[:len(code)] + cell)[whole]] = 1
    return cells.reshape(n, -1)


@dataclass(frozen=True)
class Familiarity:
    """For each language the share of its texts with each cell, and how far a text's mean share may lie below the usual one."""

    shares: np.ndarray
    usual: np.ndarray
    spread: np.ndarray
    between: np.ndarray
    most: float

    def deviation(self, cells: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How far each row of presence bits lies below what is usual in its language ``own``, in standard deviations."""
        n = np.maximum(cells.sum(axis=1, dtype=np.float64), 1)
        mean = np.array([self.shares[k][row != 0].sum(dtype=np.float64) for k, row in zip(own, cells, strict=True)]) / n
        return (self.usual[own] - mean) / np.sqrt(self.spread[own] / n + self.between[own])


def _familiarity(whole: np.ndarray, excerpts: np.ndarray, own: np.ndarray, languages: int) -> Familiarity:
    """Learned from packed presence bits of texts and of excerpts; languages with too few texts take everything."""
    common = lambda texts: np.log(texts.mean(axis=0) + RAREST)
    shares = np.zeros((languages, 1 << CELL_BITS), np.float16)
    usual, spread, between, deviations = np.zeros(languages), np.ones(languages), np.ones(languages), []
    for k in np.flatnonzero(np.bincount(own, minlength=languages) >= FAMILIAR_TEXTS):
        texts, parts = (np.unpackbits(packed[own == k], axis=1) for packed in (whole, excerpts))
        shares[k] = common(texts)
        # Each half is held against the other.
        half = len(texts) // 2
        held_out = [(rows, common(texts[other])) for mine, other in ((slice(half), slice(half, None)), (slice(half, None), slice(half)))
                    for rows in (texts[mine], parts[mine])]
        n, mean = (np.concatenate(x) for x in zip(*((np.maximum(rows.sum(axis=1), 1), rows @ share) for rows, share in held_out), strict=True))
        mean, is_text = mean / n, np.concatenate([np.full(len(rows), j % 2 == 0) for j, (rows, _) in enumerate(held_out)])
        usual[k] = mean[is_text].mean()
        square = np.mean([(rows @ share ** 2).sum() / max(rows.sum(), 1) for rows, share in held_out])
        spread[k] = max(square - usual[k] ** 2, 1e-6)
        between[k] = max(mean[is_text].var() - (spread[k] / n[is_text]).mean(), 1e-4)
        deviations.append((usual[k] - mean) / np.sqrt(spread[k] / n + between[k]))
    most = SLACK * max(1.0, np.quantile(np.concatenate(deviations), 1 - FEW)) if deviations else 1.0
    return Familiarity(shares, usual, spread, between, most)


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, the matrices whose product scores presence vectors for them, and what is familiar in each."""

    languages: list[str]
    weights: list[np.ndarray]
    bias: np.ndarray
    familiarity: Familiarity

    def scores(self, found: np.ndarray) -> np.ndarray:
        scores = found.astype(np.float32)
        for matrix in self.weights:
            scores = scores @ matrix
        return scores / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True, dtype=np.float32), 1)) + self.bias

    def predict(self, text: Column) -> Column:
        """Each whole text's ``lang`` and ``score`` (0 to 1; 0.5: undecided), and whether it is ``familiar`` in that language.

        Null texts and texts without letters get ``und``, 0 and false, as do all texts if nothing was learned.
        """
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("familiar"))
        if not self.languages:
            return unknown
        languages, model = pa.array(self.languages), self

        @F.arrow_udf("struct<lang:string,score:double,familiar:boolean>")
        def classify(texts: pa.Array) -> pa.Array:
            data, starts = buffers(texts)
            best, score, familiar = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for first, last in slices(starts, 1 << 18):
                for a in range(first, last, SCORED_ROWS):
                    b = min(a + SCORED_ROWS, last)
                    cells = presence(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                    found = model.scores(cells)
                    best[a:b] = found.argmax(axis=1)
                    score[a:b] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
                    familiar[a:b] = model.familiarity.deviation(cells, best[a:b]) <= model.familiarity.most
            return pa.StructArray.from_arrays([languages.take(pa.array(best)), pa.array(score), pa.array(familiar)], ["lang", "score", "familiar"])

        known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.when(known, classify(F.when(known, text))).otherwise(unknown)


def training_sample(texts: DataFrame) -> DataFrame:
    """At most TEXTS_PER_LANGUAGE rows of (text, lang) for each language, fewer if there are very many languages.

    Rows are taken by the order of a hash of the text, so the choice doesn't depend on how files are laid out.
    Copies of a text count once.
    """
    texts = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = materialized(texts.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("different")))
    limits = [TEXTS_PER_LANGUAGE >> k for k in range(TEXTS_PER_LANGUAGE.bit_length())]
    totals = counts.agg(*[F.sum(F.least("different", F.lit(limit))) for limit in limits]).first()
    most = next((limit for limit, total in zip(limits, totals, strict=True) if (total or 0) <= TEXTS), 1)
    order = (F.xxhash64("text") % 1_000_003 + 1_000_003) % 1_000_003
    near = texts.join(bounded_broadcast(counts, materialize=False), "lang").where(order * F.col("different") < (3.0 * most + 20) * 1_000_003).select("text", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "text"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language or letters are left out.

    Only presence bits of the bounded sample reach the driver, 4 kB for each text.  Without any text to learn from the
    model knows no language.
    """
    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        data, starts = buffers(column)
        bits = lambda first, end: np.packbits(presence(data[first:end], np.array([0, end - first]))).tobytes()
        return pa.array([bits(a, b) + bits(a, min(b, a + EXCERPT)) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())

    rows = training_sample(texts).select("lang", packed("text").alias("cells")).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["cells"], r["lang"]))
    np.random.default_rng(3).shuffle(rows)
    languages = sorted({r["lang"] for r in rows})
    position = {x: k for k, x in enumerate(languages)}
    own = np.array([position[r["lang"]] for r in rows], np.int64)
    whole, excerpts = np.frombuffer(b"".join(r["cells"] for r in rows), np.uint8).reshape(len(rows), 2, -1 if rows else 1).swapaxes(0, 1)
    familiarity = _familiarity(whole, excerpts, own, len(languages))
    if not rows:
        return LanguageModel([], [], np.zeros(0), familiarity)

    def vectors(part: slice) -> np.ndarray:
        found = np.unpackbits(whole[part], axis=1).astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    chosen = vectors(slice(min(MOST_LANDMARKS, max(LANDMARKS, LANDMARKS_PER_LANGUAGE * len(languages)))))
    values, axes = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = axes[:, keep] / np.sqrt(values[keep])
    # Every language weighs the same, however many texts it has.
    weight = 1 / np.bincount(own)[own]
    left, right = np.eye(root.shape[1] + 1) * RIDGE, np.zeros((root.shape[1] + 1, len(languages)))
    left[-1, -1] = 1e-9
    for a in range(0, len(rows), UNPACKED_ROWS):
        part = slice(a, a + UNPACKED_ROWS)
        mapped = np.hstack([(vectors(part) @ chosen.T) @ root, np.ones((len(own[part]), 1))])
        weighted = (mapped * weight[part, None]).T
        left += weighted @ mapped
        right += weighted @ np.where(own[part, None] == np.arange(len(languages)), 1.0, -1.0)
    weights = np.linalg.solve(left, right)
    matrices = [chosen.T @ root, weights[:-1]]
    # With few languages the product is the smaller table, with very many its factors are.
    matrices = [matrices[0] @ matrices[1]] if len(languages) < root.shape[1] else matrices
    return LanguageModel(languages, [m.astype(np.float32) for m in matrices], weights[-1].astype(np.float32), familiarity)
