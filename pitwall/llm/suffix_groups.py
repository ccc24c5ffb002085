"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

The Lyndon prefix of a suffix reaches to the next smaller suffix.  First all suffixes are grouped by
that prefix: groups are taken in descending order, and each lengthens the known prefixes of the nearest
suffixes before its members that belong to lower groups (the previous-smaller pointers).  Then the order is
emitted from the smallest suffix on: a suffix that gets its place gives the next free place of
their groups to those it ends the Lyndon prefixes of.  Nothing is renamed and no substring is sorted.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the last symbol must be smaller than all others."""
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    starts = np.searchsorted(sorted_symbols, sorted_symbols)
    n = len(symbols)
    place, group = np.empty(n, np.int64), np.empty(n, np.int64)
    place[order], group[order] = np.arange(n), starts
    # size[g]: members of the group whose places start at g.
    size = np.bincount(starts, minlength=n).tolist()
    order, place, group, previous = order.tolist(), place.tolist(), group.tolist(), list(range(-1, n - 1))
    _group_suffixes(order, place, group, size, previous)
    return np.array(_emit(group, previous))


def _group_suffixes(order: list[int], place: list[int], group: list[int], size: list[int], previous: list[int]) -> None:
    end = len(order)
    while end:
        start = group[order[end - 1]]
        reached: dict[int, int] = {}
        for suffix in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            before = previous[suffix]
            while before >= 0 and group[before] >= start:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                reached[before] = reached.get(before, 0) + 1
        end = start
        # Those that the group follows more often have the larger prefix and move up first.
        by_times: dict[int, list[int]] = {}
        for suffix, times in reached.items():
            by_times.setdefault(times, []).append(suffix)
        for times in sorted(by_times, reverse=True) if len(by_times) > 1 else by_times:
            moved: dict[int, list[int]] = {}
            for suffix in by_times[times]:
                moved.setdefault(group[suffix], []).append(suffix)
            for old, members in moved.items():
                left = size[old] - len(members)
                if not left:
                    continue
                last = old + size[old]
                for suffix in members:
                    last -= 1
                    at, other = place[suffix], order[last]
                    order[at], order[last], place[other], place[suffix] = other, suffix, at, last
                    group[suffix] = old + left
                size[old], size[old + left] = left, len(members)


def _emit(group: list[int], previous: list[int]) -> list[int]:
    n = len(group)
    out, free, placed = [-1] * n, list(range(n)), [False] * n
    out[0], placed[n - 1] = n - 1, True
    for k in range(n):
        suffix = out[k] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            out[free[own]], placed[suffix] = suffix, True
            free[own] += 1
            suffix = previous[suffix]
    return out
