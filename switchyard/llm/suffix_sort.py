"""Suffix sorting by hashes, vectorised over many small groups at once.

Two suffixes are compared by the length of their common extension. Prefix
hashes answer "are these spans equal?" in constant time, so a binary search
finds that length in logarithmic time, whatever the suffixes' length. A
bottom-up mergesort orders the suffixes of every group with such comparisons.
"""

from __future__ import annotations

import numpy as np

from switchyard.llm.rolling import PrefixHashes


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` on equal those from ``b`` on, up to ``limit``."""
    low, high = np.zeros(len(a), np.int64), np.asarray(limit, np.int64).copy()
    while (undecided := low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.spans(a, a + middle) == hashes.spans(b, b + middle)
        low = np.where(undecided & equal, middle, low)
        high = np.where(undecided & ~equal, middle - 1, high)
    return low


def _not_after(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray, left: np.ndarray,
               right: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Whether suffix ``left`` comes before suffix ``right``; ``ties`` decides for equal ones."""
    a, b = starts[left], starts[right]
    limit = np.minimum(ends[left] - a, ends[right] - b)
    shared = common_extension(hashes, a, b, limit)
    inside = shared < limit
    last = hashes.size - 1
    smaller = hashes.data[np.minimum(a + shared, last)] < hashes.data[np.minimum(b + shared, last)]
    shorter, longer = ends[left] - a, ends[right] - b
    return np.where(inside, smaller, np.where(shorter == longer, ties, shorter < longer))


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray, group_of: np.ndarray) -> np.ndarray:
    """Suffix numbers, ordered within each group; groups are runs of equal ``group_of``."""
    order = np.arange(len(starts))
    if not len(starts):
        return order
    first = np.flatnonzero(np.append(True, group_of[1:] != group_of[:-1]))
    sizes = np.diff(np.append(first, len(starts)))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    place = order - base
    width = 1
    while width < sizes.max():
        at = np.flatnonzero(size > width)
        run, own = place[at] // width, order[at]
        sibling = (run ^ 1) * width
        low = np.minimum(sibling, size[at])
        high = np.minimum(sibling + width, size[at])
        begin, is_right = low.copy(), (run & 1) == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other = order[base[at[open_]] + middle]
            before = _not_after(hashes, starts, ends, other, own[open_], is_right[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        merged = order.copy()
        merged[base[at] + (run & ~1) * width + place[at] - run * width + low - begin] = own
        order = merged
        width *= 2
    return order


def longest_shared(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray, group_of: np.ndarray) -> np.ndarray:
    """For each suffix, the longest common extension with any other of its group.

    In sorted order that other one is a neighbour.
    """
    order = sort_suffixes(hashes, starts, ends, group_of)
    a, b = order[:-1], order[1:]
    limit = np.where(group_of[a] == group_of[b], np.minimum(ends[a] - starts[a], ends[b] - starts[b]), 0)
    shared = common_extension(hashes, starts[a], starts[b], limit)
    longest = np.zeros(len(starts), np.int64)
    longest[a] = shared
    longest[b] = np.maximum(longest[b], shared)
    return longest
