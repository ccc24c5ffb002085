"""Byte-level BPE through a table of distinct words.

Texts are split into words (the pieces that merges never cross).  Each batch of
documents keeps a table of its distinct words; every one is encoded once, and the ids go
back to all positions of the word.  Decoding looks every id up in the vocabulary's table of
pieces and joins their bytes.  The word table never leaves its task: the number of distinct
words grows with a corpus, so it is neither broadcast nor collected, and no word position is
shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import buffers, slices

#: How byte-level BPE splits text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets its distinct words beyond this many and goes on with an empty table; results don't depend on it.
TABLE_WORDS = 50_000
#: Words that are looked up at once.
PART_WORDS = 100_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 as itself, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Pieces and special tokens of a byte-level BPE tokenizer whose ids follow the order of its merges."""

    def __init__(self, spec: str):
        parsed, letters = json.loads(spec), _byte_letters()
        self.ranks = {bytes(letters[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if all(c in letters for c in piece)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        for text in self.special:
            self.ranks.pop(text.encode(), None)
        merged = [self.ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in parsed["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow the order of its merges")

    def pieces(self) -> list[bytes]:
        """The bytes of each id."""
        table = {i: piece for piece, i in self.ranks.items()} | {i: text.encode() for text, i in self.special.items()}
        return [table.get(i, b"") for i in range(max(table) + 1)]


class WordTable:
    """Encodes texts with one BPE call for each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        import regex
        import tiktoken

        self.bpe = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)
        self.special = vocabulary.special
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.find = regex.compile(WORD_PATTERN).finditer
        self._forget()

    def _forget(self) -> None:
        """The table: each word's number, and by number where its ids start in ``ids`` and how many there are."""
        self.number: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def split(self, text: str) -> Iterator[str]:
        """The words of a text, one by one; special tokens stay whole."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return (m[0] for m in self.find(text))
        return (w for part in self.special_pattern.splititer(text) for w in ([part] if part in self.special else (m[0] for m in self.find(part))))

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start (one more entry: the end)."""
        if len(self.number) > TABLE_WORDS:
            self._forget()
        fresh = list(set(words) - self.number.keys())
        codes = [[self.special[w]] if w in self.special else self.bpe.encode_ordinary(w) for w in fresh]
        length = np.fromiter(map(len, codes), np.int64, len(codes))
        self.number.update(zip(fresh, range(len(self.number), len(self.number) + len(fresh)), strict=True))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(codes), np.int32, int(length.sum())))

        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        length = self.length[number]
        ends = np.concatenate(([0], np.cumsum(length)))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.start[number] - ends[:-1], length)], ends

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Ids of each text; null and empty texts have none.  The words of a very long text are looked up part by part."""
        parts, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        words, owners = [], []

        def look_up() -> None:
            ids, ends = self._look_up(words)
            parts.append(ids)
            np.add.at(counts, [k for k, _ in owners], np.diff(ends[np.cumsum([0, *(n for _, n in owners)])]))
            words.clear()
            owners.clear()

        for k, text in enumerate(texts):
            rest = self.split(text or "")
            while part := list(islice(rest, PART_WORDS)):
                words += part
                owners.append((k, len(part)))
                if len(words) >= PART_WORDS:
                    look_up()
        look_up()
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(np.concatenate(parts)))


def read_vocabulary(path: str | None = None) -> str:
    """The JSON of a byte-level BPE tokenizer; by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _encoded(texts: pa.Array, table: WordTable) -> pa.Array:
    parts = (table.encode(texts[first:last].to_pylist()) for first, last in slices(buffers(texts)[1]))
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])


def _decoded(rows: pa.Array, pieces: list[bytes]) -> pa.Array:
    return pa.array([b"".join(map(pieces.__getitem__, row.values.to_pylist())).decode("utf-8", "replace") if row.is_valid else None for row in rows], pa.string())


def encode(text: Column, spec: str) -> Column:
    """The ids of each whole text as array<int>, as the tokenizer's own encoding without added tokens; empty for null.

    ``spec`` is a tokenizer's JSON.  Its vocabulary is a few MB whatever the data, so it travels with the tasks.  Word tables
    live as long as their task.
    """
    vocabulary = Vocabulary(spec)

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(vocabulary)
        for texts in batches:
            yield _encoded(texts, table)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of each array of ids, special tokens included; bytes that are not UTF-8 become replacement characters."""
    vocabulary = Vocabulary(spec)

    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = vocabulary.pieces()
        for rows in batches:
            yield _decoded(rows, pieces)

    return F.arrow_udf(text, "string")(ids)


def round_trip(text: Column, spec: str) -> Column:
    """``ids`` as from ``encode`` and the ``text`` that they decode to, in one pass."""
    vocabulary = Vocabulary(spec)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, pieces = WordTable(vocabulary), vocabulary.pieces()
        for texts in batches:
            ids = _encoded(texts, table)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, pieces)], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids:array<int>,text:string>")(text)
