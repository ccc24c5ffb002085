"""Similar sets within one group, found by a dual traversal of a signature tree.

Leaves are sets; a node holds the bits of all sets below it and the range of their sizes.
Two nodes are opened together only if some pair below them could still overlap enough.
"""

from __future__ import annotations

import numpy as np

_WORDS, _FAN, _CHUNK, _SEEDS = 16, 8, 1 << 14, 8


class SimilarSets:
    """Groups sets whose Jaccard similarity, times 100, reaches ``percent``, directly or through others."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.order = percent, sorted(range(len(sets)), key=lambda k: len(sets[k]))
        self.sets = [sets[k] for k in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.root = np.arange(len(sets))

    def labels(self) -> np.ndarray:
        """For each set the position of one member of its group, the same for all members."""
        self._try_seeds()
        if (self.root != self.root[0]).any():
            self._traverse()
        out = np.empty(len(self.sets), np.int64)
        out[self.order] = np.array(self.order)[self.root]
        return out

    def _join(self, a: int, b: int) -> None:
        low, high = sorted((self.root[a], self.root[b]))
        self.root[self.root == high] = low

    def _similar(self, overlap, a, b):
        return 100 * overlap >= self.percent * (a + b - overlap)

    def _try_seeds(self) -> None:
        """Compare a few sets with all others first: copies of one text then count as one group below."""
        flat, starts = np.concatenate(self.sets), np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        alone = np.ones(len(self.sets), bool)
        for _ in range(_SEEDS):
            if not alone.any():
                return
            seed = int(np.flatnonzero(alone)[alone.sum() // 2])
            own = self.sets[seed]
            at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            near = self._similar(np.add.reduceat((own[at] == flat).astype(np.int64), starts), self.sizes, len(own))
            alone &= ~near
            for other in np.unique(self.root[near]):
                self._join(seed, int(other))

    def _levels(self) -> list[tuple[np.ndarray, ...]]:
        bits = np.zeros((len(self.sets), _WORDS * 64), bool)
        bits[np.repeat(np.arange(len(self.sets)), self.sizes), np.concatenate(self.sets) % np.uint64(_WORDS * 64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        level = (packed, self.sizes, self.sizes, self.sizes - bits.sum(axis=1), self.root)
        levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), _FAN)
            low, high = np.minimum.reduceat(level[4], at), np.maximum.reduceat(level[4], at)
            level = (np.bitwise_or.reduceat(level[0], at), np.minimum.reduceat(level[1], at), np.maximum.reduceat(level[2], at), np.maximum.reduceat(level[3], at), np.where(low == high, low, -1))
            levels.append(level)
        return levels

    def _traverse(self) -> None:
        levels = self._levels()
        stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            depth, a, b = stack.pop()
            if len(a) > _CHUNK:
                stack += [(depth, a[_CHUNK:], b[_CHUNK:])]
                a, b = a[:_CHUNK], b[:_CHUNK]
            signs, least, most, hidden, group = levels[depth]
            # Tokens that share a bit within a set are hidden from the count of common bits.
            overlap = np.bitwise_count(signs[a] & signs[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
            smaller, larger = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
            fits = ((100 + self.percent) * overlap >= self.percent * (smaller + larger)) & (100 * overlap >= self.percent * larger)
            fits &= (group[a] < 0) | (group[a] != group[b])
            a, b = a[fits], b[fits]
            if depth:
                below = len(levels[depth - 1][0])
                a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * _FAN + np.arange(_FAN)[:, None], b[:, None, None] * _FAN + np.arange(_FAN)))
                inside = (a <= b) & (b < below)
                if inside.any():
                    stack.append((depth - 1, a[inside], b[inside]))
                continue
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if self.root[i] != self.root[j]:
                    one, other = self.sets[i], self.sets[j]
                    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                    if self._similar(int((other[at] == one).sum()), len(one), len(other)):
                        self._join(i, j)
