"""An FM-index over word sequences, with the Burrows-Wheeler transform in a wavelet tree of packed bits.

Many patterns are searched at once: every step of the backward search handles one word of each.
"""

from __future__ import annotations

import numpy as np

_ONE, _FULL = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)


class BitVector:
    """Bits in 64-bit words with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1])).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many ones lie before each position."""
        word = at >> 6
        inside = self.words[word] & ((_ONE << (at & 63).astype(np.uint64)) - _ONE)
        return self.before[word] + np.bitwise_count(inside)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; it starts with as many symbols as 62 bits hold."""
    n, bits = len(symbols), int(symbols.max() + 1).bit_length()
    step = max(1, 62 // bits)
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(step, np.int64)))
    packed = padded[:n]
    for k in range(1, step):
        packed = packed << bits | padded[k:n + k]
    rank = np.unique(packed, return_inverse=True)[1]
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        pair = rank * (n + 1) + following
        order = np.argsort(pair)
        fresh = np.ones(n, np.int64)
        fresh[1:] = pair[order[1:]] != pair[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Finds where word sequences occur; symbols are 0 to ``alphabet`` - 1."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.order = suffix_order(symbols)
        transform = symbols[self.order - 1]
        self.levels, current = [], transform
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (current >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitVector(bits)))
            current = np.concatenate((current[bits == 0], current[bits == 1]))
        counts = np.bincount(symbols, minlength=alphabet)
        self.smaller = np.cumsum(counts) - counts
        # Where each symbol's block starts in the lowest level of the tree.
        self.block = np.zeros(alphabet, np.int64)
        starts = np.flatnonzero(np.concatenate(([True], current[1:] != current[:-1])))
        self.block[current[starts]] = starts

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of the backward search for one end of each pattern's range."""
        start = at
        for bit, vector in self.levels:
            ones = vector.ones(start)
            start = np.where(symbol >> bit & 1, vector.zeros + ones, start - ones)
        return self.smaller[symbol] + start - self.block[symbol]

    def search(self, symbols: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern symbols[first:end] the range of suffixes that start with it."""
        low, high = np.zeros(len(first), np.int64), np.full(len(first), len(self.order), np.int64)
        by_length = np.argsort(first - end, kind="stable")
        lengths = (end - first)[by_length]
        for done in range(int(lengths[0]) if len(lengths) else 0):
            live = by_length[:np.searchsorted(-lengths, -done)]
            symbol = symbols[end[live] - 1 - done]
            both = self.step(np.concatenate((symbol, symbol)), np.concatenate((low[live], high[live])))
            low[live], high[live] = both[:len(live)], both[len(live):]
        return low, high
