"""Suffix arrays in linear time by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a string of integers in ascending order.

    Suffixes begin in groups by their first symbol.  The groups are taken in
    descending order; each hands its string on to the nearest earlier suffixes
    of smaller groups, whose prefixes grow by it, and these move to groups of
    their own.  In the end a group holds the suffixes with one Lyndon prefix.
    A second pass then puts each group in order by what follows that prefix;
    nothing is renamed and sorted again.
    """
    n = len(symbols)
    if not n:
        return np.empty(0, dtype=np.int64)
    order = np.argsort(symbols, kind="stable")
    new = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[0]] - 1))
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    group = np.empty(n, dtype=np.int64)
    group[order] = np.repeat(new, np.diff(np.append(new, n)))
    # Groups are known by the place of their first suffix; ``end`` is the place after the last one.
    end = dict(zip(new.tolist(), np.append(new[1:], n).tolist(), strict=True))
    at, place, group = order.tolist(), place.tolist(), group.tolist()
    smaller = [-1] * n

    top = n
    while top > 0:
        start = group[at[top - 1]]
        members = sorted(at[start:top])
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
        reached: defaultdict[int, list[int]] = defaultdict(list)
        for j, times in Counter(smaller[i] for i in members).items():
            if j >= 0:
                reached[times].append(j)
        for times in sorted(reached, reverse=True):
            moved: defaultdict[int, list[int]] = defaultdict(list)
            for j in reached[times]:
                moved[group[j]].append(j)
            for old, suffixes in moved.items():
                stop = end[old]
                first = stop - len(suffixes)
                if first == old:
                    continue
                # Swap them to the end of their group, which becomes a group of its own.
                last = stop - 1
                for j in suffixes:
                    other, hole = at[last], place[j]
                    at[hole], place[other] = other, hole
                    at[last], place[j] = j, last
                    last -= 1
                for j in suffixes:
                    group[j] = first
                end[old], end[first] = first, stop
        top = start

    free, placed, result = {}, [False] * n, [0] * n

    def put(j: int) -> None:
        while j >= 0 and not placed[j]:
            slot = free.get(group[j], group[j])
            free[group[j]], placed[j], result[slot] = slot + 1, True, j
            j = smaller[j]

    put(n - 1)
    for slot in range(n):
        put(result[slot] - 1)
    return np.array(result, dtype=np.int64)


def seen_before(symbols: np.ndarray) -> np.ndarray:
    """Whether each symbol also stands earlier in the string, read off its suffix array."""
    if not len(symbols):
        return np.zeros(0, dtype=bool)
    order = suffix_array(symbols)
    sorted_symbols = symbols[order]
    starts = np.flatnonzero(np.diff(sorted_symbols, prepend=sorted_symbols[0] - 1))
    firsts = np.minimum.reduceat(order, starts)
    out = np.ones(len(symbols), dtype=bool)
    out[firsts] = False
    return out
