"""Passages of 50 words that an earlier document already has, found with an FM-index for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.fm_index import FMIndex
from pitwall.llm.passages import Piece, Windows, covered, with_repeats
from pitwall.llm.text_arrays import words

WINDOW_WORDS = 50
_WINDOWS = Windows(WINDOW_WORDS, 25, of_words=True)


def matching_statistics(pieces: list[Piece], size: int = WINDOW_WORDS) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """For each piece its windows, in runs, with the smallest document order in which they occur.

    All pieces are indexed, then each is streamed against the index.  What all windows of a run share occurs
    wherever one of them does, and the whole run only where all do.  If both have the same smallest order, so has every
    window between; otherwise the run is halved.  For a single window both are the window itself.
    """
    data = b"\n".join(p.data for p in pieces)
    starts = np.concatenate(([0], np.cumsum([len(p.data) + 1 for p in pieces])))
    starts[-1] -= 1
    found, _, _, bounds = words(np.frombuffer(data, np.uint8), starts, lower=False)
    _, symbols = np.unique(found, return_inverse=True)
    # A different separator after each piece keeps matches inside one piece.
    text = np.insert(symbols + len(pieces), bounds[1:], np.arange(len(pieces)))
    first, owner = bounds[:-1] + np.arange(len(pieces)), np.repeat(np.arange(len(pieces)), np.diff(bounds) + 1)
    index = FMIndex(text, int(text.max()) + 1)
    least = np.append(np.array([p.least for p in pieces])[owner[index.order]], 0)

    def earliest(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        low, high = index.search(text, start, end)
        by_place, out = np.argsort(low), np.empty(len(low), np.int64)  # else the gaps between ranges cost more than the ranges
        out[by_place] = np.minimum.reduceat(least, np.stack((low, high), axis=1)[by_place].ravel())[::2]
        return out

    spans: list[list[tuple[int, int, int]]] = [[] for _ in pieces]
    own = np.array([p.least for p in pieces])
    piece, at, end = np.arange(len(pieces)), np.zeros(len(pieces), np.int64), np.diff(bounds) - size + 1
    while len(piece):
        # No window can be later than its own piece, nor earlier than what all windows of the run share.
        shared, whole = earliest(first[piece] + end - 1, first[piece] + at + size), own[piece].copy()
        unsure = np.flatnonzero(shared < whole)
        whole[unsure] = earliest(first[piece[unsure]] + at[unsure], first[piece[unsure]] + end[unsure] - 1 + size)
        same = whole == shared
        for p, a, b, c in zip(piece[same].tolist(), at[same].tolist(), end[same].tolist(), whole[same].tolist(), strict=True):
            spans[p].append((a, b, c))
        piece, at, end = piece[~same], at[~same], end[~same]
        half = (at + end) // 2
        piece, at, end = np.concatenate((piece, piece)), np.concatenate((at, half)), np.concatenate((half, end))
    for p, found_spans in zip(pieces, spans, strict=True):
        yield p.content, found_spans


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row: each text without passages that an earlier document has.

    A word goes if one of the 50-word windows that cover it also starts in a document with a smaller doc_id; windows
    are judged on the texts as given.  Kept words are joined by one space.  Null texts count as empty.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2), strict=True):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                gone = covered(repeats, WINDOW_WORDS, len(found)) if repeats.is_valid else np.zeros(0, bool)
                counts.append(len(found))
                removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, g in zip(found, gone.tolist(), strict=True) if not g] if removed[-1] else found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    found = with_repeats(docs, _WINDOWS, matching_statistics, keep_first=True)
    return found.mapInArrow(keep, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")
