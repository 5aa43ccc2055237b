"""Maximal repeats in a collection of byte strings, from an enhanced suffix array."""

from __future__ import annotations

import numpy as np


def _ranks(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, int]:
    """Rank of the first ``span`` bytes at every place, where span <= least < 2 * span. Strings end at ``ends``."""
    n = len(data)
    at = np.arange(n)
    span = 7 if least >= 7 else 1
    key = np.zeros(n, dtype=np.int64)
    for i in range(span):  # a byte takes 9 bits, as 0 stands for "after the end"
        inside = at + i < ends
        key = (key << 9) | np.where(inside, data[np.minimum(at + i, n - 1)].astype(np.int64) + 1, 0)
    rank = np.unique(key, return_inverse=True)[1] + 1
    while span * 2 <= least:
        key = rank * np.int64(n + 2) + np.where(at + span < ends, rank[np.minimum(at + span, n - 1)], 0)
        rank = np.unique(key, return_inverse=True)[1] + 1
        span *= 2
    return rank, span


def maximal_repeats(data: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of ``least`` bytes or more, as (group, place, length) with a row per occurrence.

    ``data`` holds the strings one after the other. A repeat is maximal if its occurrences are
    followed by different bytes and preceded by different bytes; the edge of a string differs
    from everything. The suffixes are sorted, and a stack scan over the common prefixes of
    neighbours walks their interval tree from the leaves up.
    """
    none = (np.zeros(0, np.int64),) * 3
    ends = np.repeat(np.cumsum(lengths), lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.flatnonzero(np.arange(len(data)) + least <= ends)
    if len(starts) < 2:
        return none
    rank, span = _ranks(data, ends, least)
    longest = int(lengths.max())

    def at(places: np.ndarray, offset: int) -> np.ndarray:
        return np.where(places + offset < ends[places], rank[np.minimum(places + offset, len(data) - 1)], 0)

    # Places without a partner that agrees in the first span bytes drop out before the sort.
    many = np.bincount(rank)[rank[starts]] > 1
    starts = starts[many]
    if len(starts) < 2:
        return none
    suffix = starts[np.lexsort([at(starts, o) for o in range(longest // span * span, -1, -span)])]
    same = (rank[suffix[1:]] == rank[suffix[:-1]]) & (at(suffix[1:], least - span) == at(suffix[:-1], least - span))
    # A run of suffixes with a common prefix of at least ``least`` is a subtree. If one byte precedes them all,
    # no repeat in it is maximal.
    run = np.concatenate([[0], np.cumsum(~same)])
    before = np.where(suffix > first[suffix], data[suffix - 1].astype(np.int64), -1 - suffix)
    differs = np.concatenate([[False], same & (before[1:] != before[:-1])])
    diverse = np.bincount(run, weights=differs) > 0
    use = diverse[run]
    suffix, before, run = suffix[use], before[use], run[use]
    if not len(suffix):
        return none
    common = _common_prefixes(data, ends, suffix, run, longest)
    low, high, length = _intervals(common, before)
    if not len(low):
        return none
    n = high - low + 1
    group = np.repeat(np.arange(len(n)), n)
    place = suffix[np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())]
    return group, place, np.repeat(length, n)


def _common_prefixes(data, ends, suffix, run, longest) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it, 0 between runs."""
    common = np.zeros(len(suffix) + 1, dtype=np.int64)
    offsets = np.arange(longest)
    pairs = np.flatnonzero(run[1:] == run[:-1]) + 1
    for i in range(0, len(pairs), 4096):
        p = pairs[i : i + 4096]
        a, b = suffix[p], suffix[p - 1]
        room = np.minimum(ends[a] - a, ends[b] - b)
        x = data[np.minimum(a[:, None] + offsets, len(data) - 1)] != data[np.minimum(b[:, None] + offsets, len(data) - 1)]
        common[p] = np.minimum(np.where(x.any(axis=1), x.argmax(axis=1), longest), room)
    return common


def _intervals(common: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stack scan: (first suffix, last suffix, common prefix) of the intervals whose preceding bytes differ."""
    found = []
    change = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix)
    for i, c in enumerate(common.tolist()):
        low = i - 1
        while stack and stack[-1][0] > c:
            length, low = stack.pop()
            if change[i - 1] != change[low]:
                found.append((low, i - 1, length))
        if c and (not stack or stack[-1][0] < c):
            stack.append((c, low))
    out = np.array(found, dtype=np.int64).reshape(-1, 3)
    return out[:, 0], out[:, 1], out[:, 2]
