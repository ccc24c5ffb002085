"""How two tokenizers cut the same texts: groups of tokens that end together, and how usual each link is.

Token ends of both sides are compared along a diagonal.  While tokens match one to one, the two positions differ by a constant
shift, and stretches of doubling length are compared at once.  Where a stretch breaks, tokens are read one by one up to the
next common end, which gives the new shift.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.bpe import WORD_PATTERN, Vocabulary
from pitwall.llm.text_arrays import buffers, slices
from pitwall.operators.sizing import bounded_broadcast, materialized
from pitwall.session import new_run_dir

#: Pairs with at least this share of all links are looked up in a broadcast table, which thus has at most 100,000 rows.
FREQUENT_SHARE = 1e-5
#: Tokens in the shortest stretch that is compared at once.
PROBE = 8


def _stretch(one: bytes, other: bytes, i: int, j: int) -> int:
    """For about how many tokens, PROBE or fewer too low, the ends from i and from j on are the same; eight bytes each."""
    length, step, growing = 0, PROBE, True
    while step >= PROBE:
        probe = one[8 * (i + length):8 * (i + length + step)]
        if probe and probe == other[8 * (j + length):8 * (j + length + step)]:
            length += len(probe) // 8
        else:
            growing = False
        step = 2 * step if growing else step // 2
    return length


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each common end.  Both arrays must grow and reach the same last value."""
    one, other = a_ends.astype("<i8").tobytes(), b_ends.astype("<i8").tobytes()
    a, b = [*a_ends.tolist(), -1], [*b_ends.tolist(), -2]
    i = j = 0
    a_inner, b_inner = [], []
    while True:
        length = _stretch(one, other, i, j)
        i, j = i + length, j + length
        while a[i] == b[j]:
            i += 1
            j += 1
        if a[i] < 0:
            return np.delete(np.arange(1, len(a)), a_inner), np.delete(np.arange(1, len(b)), b_inner)
        while a[i] != b[j]:
            if a[i] < b[j]:
                a_inner.append(i)
                i += 1
            else:
                b_inner.append(j)
                j += 1
        i += 1
        j += 1


def _flat(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """All rows after each other, and where each starts (one more entry: the end)."""
    starts = np.cumsum([0, *map(len, rows)])
    return np.fromiter(chain.from_iterable(rows), np.int32, starts[-1]), starts


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a sentencepiece one (b), which puts a space before each text; so a gets one as well."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.a_sizes = np.array([len(piece) for piece in vocabulary.pieces()], np.int64)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_pieces = [bytes.fromhex(name[3:5]) if self.b.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.b_sizes = np.array([len(piece) for piece in self.b_pieces], np.int64)

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """For each text the ids of both sides and how many of them each group has; none if either side doesn't keep the text."""
        a, b = [], self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = f" {text}"
            kept = text and b"".join(map(self.b_pieces.__getitem__, b[k])) == whole.encode()
            a.append(self.a.encode_ordinary(whole) if kept else [])
            b[k] = b[k] if kept else []
        (a, a_starts), (b, b_starts) = _flat(a), _flat(b)
        # A text's last tokens end together, so all texts can be aligned in a row.
        a_stops, b_stops = common_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        starts = np.searchsorted(a_stops, a_starts, "right")
        columns = [(a_starts, a), (b_starts, b), (starts, np.diff(a_stops, prepend=0)), (starts, np.diff(b_stops, prepend=0))]
        lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.astype(np.int32))) for at, values in columns]
        return pa.StructArray.from_arrays(lists, ["a", "b", "a_sizes", "b_sizes"])


def read_piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model; by default the 32k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def align_tokens(text: Column, spec: str, model: bytes) -> Column:
    """Ids of both tokenizers for each whole text (``a``, ``b``), and how many of each side every group has (``a_sizes``, ``b_sizes``).

    A group ends where tokens of both sides end.  ``spec`` is the JSON of a byte-level BPE tokenizer, ``model`` a sentencepiece
    model.  Special tokens are neither added nor looked for.  Null and empty texts have no tokens, nor do texts that a tokenizer changes.
    """
    vocabulary, kind = Vocabulary(spec), "struct<a:array<int>,b:array<int>,a_sizes:array<int>,b_sizes:array<int>>"

    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = TokenizerPair(vocabulary, model)
        for texts in batches:
            yield pa.concat_arrays([pair.align([]), *(pair.align(texts[first:last].to_pylist()) for first, last in slices(buffers(texts)[1]))])

    return F.arrow_udf(groups, kind)(text)


def flat_groups(alignment: pa.StructArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """``a``, ``b``, ``a_sizes`` and ``b_sizes`` of all texts in a row, and where each text starts in them (one more entry: the end)."""
    fields = alignment.flatten()
    starts = [np.concatenate(([0], np.cumsum(pc.list_value_length(f).to_numpy(zero_copy_only=False)))).astype(np.int64) for f in fields]
    return [f.flatten().to_numpy().astype(np.int64) for f in fields], starts


def _linked_pairs(alignment: pa.Array) -> pa.Array:
    (a, b, a_sizes, b_sizes), (*_, starts) = flat_groups(alignment)
    pairs = a[np.cumsum(a_sizes) - 1] << 32 | b[np.cumsum(b_sizes) - 1]
    found = [np.unique(pairs[first:end], return_counts=True) for first, end in zip(starts[:-1], starts[1:], strict=True)]
    ends = np.cumsum([0, *(len(n) for _, n in found)]).astype(np.int32)
    keys, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
    return pa.MapArray.from_arrays(pa.array(ends), pa.array(keys), pa.array(counts.astype(np.int32)))


def linked_pairs(alignment: Column) -> Column:
    """For each alignment how often it links which tokens: those that end together, as ``a`` id * 2**32 + ``b`` id."""
    return F.arrow_udf(_linked_pairs, "map<long,int>")(alignment)


def score_links(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in place of ``links``, a column as from ``linked_pairs``.

    A pair's count is how often all rows together link it.  ``count_sum`` adds up the counts over a row's links; ``n_best`` is how many of
    its links have the highest count among all pairs of their second token, ties included.  Rows without links get zeros.
    """
    path = new_run_dir(rows.sparkSession, "token-links")
    rows.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    links = stored.select("__row", F.explode("links").alias("pair", "n"))
    counts = materialized(links.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    highest = bounded_broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    counts = materialized(counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    is_frequent = F.col("count") >= FREQUENT_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    frequent = F.broadcast(counts.where(is_frequent))
    # No pair that is left holds more than a small share of all links, so none weighs down a task of the shuffled join.
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(~is_frequent), "pair")
    sums = links.join(frequent, "pair").unionByName(rare).groupBy("__row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(sums, "__row", "left").drop("__row").fillna(0, ["n_best", "count_sum"])
