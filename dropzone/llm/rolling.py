"""Polynomial hashes of all stretches of a byte string, from one pass over its prefixes."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """The base's powers and their inverses modulo 2**64, grown as needed."""
    if len(_tables[0]) < size:
        size = 1 << size.bit_length()
        for which, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _tables[which] = np.cumprod(steps)
    return _tables


class PrefixHashes:
    """Hashes of any stretch of ``data`` in constant time; equal stretches have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverses = _powers(len(data) + 1)
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        count = len(self.data) - size + 1
        return (self.sums[size:] - self.sums[:count]) * self.inverses[:count]

    def common(self, left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, two suffixes share: a binary search over hashes of their prefixes."""
        shared, step = np.zeros(len(left), np.int64), 1 << (most.bit_length() - 1)
        while step:
            longer = np.minimum(shared + step, most)
            shared = np.where(self.of(left, left + longer) == self.of(right, right + longer), longer, shared)
            step >>= 1
        return shared


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with all bits well spread."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def merge_sorted(hashes: PrefixHashes, suffixes: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Sort suffixes by their first ``size`` bytes within each group by mergesort, all runs of a round at once.

    ``groups`` is ascending.  An element's place in a merged run is its place in
    its own run plus its rank in the other, found by binary search; a comparison
    looks up the common extension of two suffixes and then one byte.
    """
    order = suffixes.copy()
    places = np.arange(len(order))
    first = np.searchsorted(groups, groups)
    last = np.searchsorted(groups, groups, side="right")
    width, longest = 1, int((last - first).max(initial=0))
    while width < longest:
        run = (places - first) // width
        other = np.minimum(first + (run ^ 1) * width, last)
        low, high = other.copy(), np.minimum(other + width, last)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            mine, theirs = order[active], order[middle]
            shared = hashes.common(mine, theirs, size)
            at = np.minimum(shared, size - 1)
            ahead = hashes.data[theirs + at].astype(np.int64) - hashes.data[mine + at]
            # Of equal suffixes those of the left run come first.
            before = (ahead < 0) | ((shared == size) & (run[active] % 2 == 1))
            low[active] = np.where(before, middle + 1, low[active])
            high[active] = np.where(before, high[active], middle)
        merged = first + run // 2 * 2 * width + (places - first) % width + low - other
        following = np.empty_like(order)
        following[merged] = order
        order, width = following, width * 2
    return order
