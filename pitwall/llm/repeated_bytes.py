"""Strings of 400 bytes that occur more than once in a corpus, found with suffix arrays for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.passages import Piece, Windows, covered, window_runs, with_repeats
from pitwall.llm.suffix_groups import suffix_array
from pitwall.llm.text_arrays import byte_items, mix, range_hashes

WINDOW_BYTES = 400
_WINDOWS = Windows(WINDOW_BYTES, 200, of_words=False)
#: Bytes that all windows of a run share within a shard; the suffix array holds them as one symbol.
_CORE = 360
_SHORT = WINDOW_BYTES - _CORE + 1


def _spread(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions first .. first + n - 1 of every row in turn, and their rows."""
    row = np.repeat(np.arange(len(n)), n)
    return first[row] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n), row


def _repeated_in_order(data: np.ndarray, core: np.ndarray, first: np.ndarray, n: np.ndarray, copies: np.ndarray, name: np.ndarray) -> np.ndarray:
    """For each window of the given runs in turn: does it occur more than once?  Neighbours in the suffix array tell.

    ``core`` is where each run's shared bytes start, ``name`` a number for them.
    """
    length = n + _SHORT - 1
    at, row = _spread(np.zeros(len(n), np.int64), length + 1)
    own = core - first
    source = first[row] + at + np.where(at > own[row], _CORE - 1, 0)
    symbols = data[np.minimum(source, len(data) - 1)].astype(np.int64) + 2
    symbols[at == own[row]] = 258 + name
    symbols[at == length[row]] = 1
    starts = np.cumsum(length + 1) - length - 1
    window, run = _spread(starts, n)
    number = np.full(len(symbols) + 1, -1)
    number[window] = np.arange(len(window))
    order = number[suffix_array(np.append(symbols, 0))]
    order = order[order >= 0]
    same = range_hashes(mix(symbols.astype(np.uint64)), window, window + _SHORT)[order]
    edges = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    total = np.add.reduceat(copies[run[order]], edges)
    out = np.zeros(len(window), bool)
    out[order] = np.repeat(total > 1, np.diff(np.append(edges, len(order))))
    return out


def repeated_windows(pieces: list[Piece]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """For each piece the runs of its windows that occur more than once among all pieces, copies included.

    Pieces are cut again into shorter runs, whose windows share most bytes.  Where all runs with the same shared bytes
    are equal, counting them is enough; one of each kind of the others goes into the suffix array.
    """
    data = np.frombuffer(b"".join(p.data for p in pieces), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(p.data) for p in pieces])))
    items = byte_items(data)
    piece, first, n, keys = window_runs(items, bounds, WINDOW_BYTES, _CORE)
    _, kind, number = np.unique(range_hashes(items, first, first + n + WINDOW_BYTES - 1), return_index=True, return_inverse=True)
    copies = np.bincount(number, np.array([p.copies for p in pieces])[piece]).astype(np.int64)
    _, name, kinds = np.unique(keys[kind], return_inverse=True, return_counts=True)
    flags_at = np.cumsum(n[kind]) - n[kind]
    flags = np.repeat(copies > 1, n[kind])
    mixed = np.flatnonzero(kinds[name] > 1)
    if len(mixed):
        start, size = first[kind[mixed]], n[kind[mixed]]
        near = np.minimum(start[:, None] + np.arange(_SHORT), len(items) - _CORE)
        marks = range_hashes(items, near.ravel(), near.ravel() + _CORE).reshape(near.shape)
        core = start + (marks == keys[kind[mixed]][:, None]).argmax(axis=1)
        where, _ = _spread(flags_at[mixed], size)
        flags[where] = _repeated_in_order(data, core, start, size, copies[mixed], name[mixed])
    repeated = np.zeros(len(data) + 1, np.int8)
    where, run = _spread(first, n)
    repeated[where] = flags[flags_at[number[run]] + where - first[run]]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated))))
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(bounds, begin, "right") - 1
    spans: list[list[tuple[int, int, int]]] = [[] for _ in pieces]
    for p, a, b in zip(owner.tolist(), (begin - bounds[owner]).tolist(), (end - bounds[owner]).tolist(), strict=True):
        spans[p].append((a, b, 0))
    for p, found in zip(pieces, spans, strict=True):
        yield p.content, found


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row: each text's UTF-8 bytes without repeated strings.

    A byte goes if one of the 400-byte strings that cover it also starts anywhere else, in the same text or another;
    strings are judged on the texts as given, so no copy stays.  ``n_spans`` counts maximal removed runs.  ``kept`` is
    binary, since a cut can fall inside a character.  Null texts count as empty.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1), batch.column(2), strict=True):
                own = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not repeats.is_valid:
                    rows.append((own, len(own), 0, 0))
                    continue
                gone = covered(repeats, WINDOW_BYTES, len(own))
                kept = np.frombuffer(own, np.uint8)[~gone].tobytes()
                rows.append((kept, len(own), len(own) - len(kept), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum())))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = with_repeats(docs, _WINDOWS, repeated_windows, keep_first=False)
    return found.mapInArrow(keep, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")
