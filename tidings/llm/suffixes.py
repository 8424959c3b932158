"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes form
    groups, and the groups with more than one member are sorted by the group of
    the suffix h bytes further on, which doubles h. Groups of one are left alone.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(first, kind="stable")
    # A suffix under eight bytes equals a longer one that goes on with zero bytes: sort by length too.
    tail = np.minimum(n - order, 8)
    new = np.ones(n, bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    if n:
        group = np.cumsum(new)
        again = np.lexsort((tail, group))
        order, tail, group = order[again], tail[again], group[again]
        new[1:] = (group[1:] != group[:-1]) | (tail[1:] != tail[:-1])
    rank = np.zeros(n + 1, np.int64)  # the empty suffix comes first
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    h = 8
    while True:
        single = new & np.append(new[1:], True)
        slots = np.flatnonzero(~single)
        if not len(slots):
            return order
        members = order[slots]
        key = rank[members] * (n + 2) + rank[np.minimum(members + h, n)]
        sort = np.argsort(key, kind="stable")
        key, members = key[sort], members[sort]
        order[slots] = members
        starts = np.ones(len(slots), bool)
        starts[1:] = key[1:] != key[:-1]
        new[slots] = starts
        rank[members] = np.maximum.accumulate(np.where(starts, slots, 0)) + 1
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in sorted order, the bytes it shares with the one before it, up to ``most``.

    Kasai's method: from one text position to the next the shared length drops
    by one at most, so it is carried along instead of counted anew. The text is
    cut at ``starts`` into pieces that take their steps together.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    eight = np.ndarray((n + 1,), "<u8", text.tobytes() + bytes(8), strides=(1,))
    shared = np.zeros(n, np.int64)
    ends = np.append(starts[1:], n)
    by_length = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[by_length], (ends - starts)[by_length]
    carried = np.zeros(len(starts), np.int64)
    for step in range(int(lengths[0]) if n else 0):
        alive = int(np.searchsorted(-lengths, -step, "left"))
        at = starts[:alive] + step
        other = before[at]
        length = np.maximum(carried[:alive] - 1, 0)
        growing = np.flatnonzero((other < n) & (length < most))
        while len(growing):  # eight bytes at a time; the lowest bit that differs tells how many are equal
            a, b = at[growing] + length[growing], other[growing] + length[growing]
            differing = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
            equal = np.where(differing, np.bitwise_count(differing ^ (differing - np.uint64(1))) - 1, 64) // 8
            equal = np.minimum(equal, n - np.maximum(a, b))
            length[growing] = np.minimum(length[growing] + equal, most)
            growing = growing[(equal == 8) & (length[growing] < most)]
        length[other == n] = 0
        shared[at] = carried[:alive] = length
    return shared[order]
