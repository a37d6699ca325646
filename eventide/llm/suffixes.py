"""Shared strings around common anchors, by sorting the suffixes that begin there.

Two suffixes are compared by their common extension, which a binary search over prefix hashes finds in a
logarithmic number of steps. Python's sort is a merge sort, so a suffix is compared with few others.
Each extension that hashes report is verified against the bytes before it counts.
"""

from __future__ import annotations

from bisect import bisect
from functools import cmp_to_key
from itertools import pairwise

import numpy as np

from eventide.llm.repeats import Hashes

MASK = (1 << 64) - 1


class Suffixes:
    """Common extensions between places of one byte sequence."""

    def __init__(self, items: np.ndarray):
        self.data = items.tobytes()
        self.prefix, self.powers = memoryview(Hashes(items).prefix), memoryview(Hashes.powers(len(items) + 1))

    def equal(self, a: int, b: int, n: int) -> bool:
        """Whether the ``n`` bytes from ``a`` and from ``b`` have one hash."""
        one, two = self.prefix[a + n] - self.prefix[a], self.prefix[b + n] - self.prefix[b]
        return not (one * self.powers[b] - two * self.powers[a]) & MASK

    def common(self, a: int, b: int, most: int, back: bool = False) -> int:
        """How many bytes, up to ``most``, are equal from ``a`` and ``b`` on, or before them with ``back``."""
        low, high = 0, most
        while low < high:
            n = (low + high + 1) // 2
            if self.equal(a - n, b - n, n) if back else self.equal(a, b, n):
                low = n
            else:
                high = n - 1
        one, two = (self.data[a - low:a], self.data[b - low:b]) if back else (self.data[a:a + low], self.data[b:b + low])
        if one == two:
            return low
        if back:
            one, two = one[::-1], two[::-1]
        return next(i for i, (x, y) in enumerate(zip(one, two)) if x != y)  # different bytes had one hash

    def order(self, places: list[int], room: list[int], back: bool = False) -> list[int]:
        """Numbers of the ``places``, sorted by the ``room`` bytes that follow each, or precede it with ``back``."""
        def compare(i: int, j: int) -> int:
            a, b, most = places[i], places[j], min(room[i], room[j])
            n = self.common(a, b, most, back)
            if n == most:
                return room[i] - room[j]
            return self.data[a - n - 1] - self.data[b - n - 1] if back else self.data[a + n] - self.data[b + n]

        return sorted(range(len(places)), key=cmp_to_key(compare))

    def shared(self, places: list[int], before: list[int], after: list[int], length: int):
        """(i, begin, end) of the strings of ``length`` bytes or more around place ``i`` that another place has too.

        Places whose suffixes agree furthest are joined first. Each group is kept in the order of what stands
        before its places, and a joining place is compared with its neighbours there: any other place
        agrees with it no further. The smaller group joins the larger one, so n places take n log n comparisons.
        """
        forward, backward = self.order(places, after), self.order(places, before, back=True)
        rank = {i: r for r, i in enumerate(backward)}
        groups = [[rank[i]] for i in forward]
        group_of = dict(zip(forward, groups))
        links = [(self.common(places[i], places[j], min(after[i], after[j])), i, j) for i, j in pairwise(forward)]
        for ahead, i, j in sorted(links, reverse=True):
            small, large = sorted((group_of[i], group_of[j]), key=len)
            for place in small:
                at = bisect(large, place)
                one = backward[place]
                for other in large[max(0, at - 1):at + 1]:
                    two = backward[other]
                    behind = self.common(places[one], places[two], min(before[one], before[two]), back=True)
                    if behind + ahead >= length:
                        yield one, places[one] - behind, places[one] + ahead
                        yield two, places[two] - behind, places[two] + ahead
                large.insert(at, place)
                group_of[one] = large


def repeated_windows(items: np.ndarray, starts: np.ndarray, n: np.ndarray, anchors: np.ndarray, length: int,
                     anchor: int) -> np.ndarray:
    """Which windows of some paths occur in another path of the same anchor.

    Path ``k`` begins at ``starts[k]`` of ``items`` and has ``n[k]`` windows of ``length`` bytes, all of which hold
    the run of ``anchor`` bytes whose hash is ``anchors[k]``. Paths of an anchor stand next to each other.
    """
    size = n + length - 1
    runs = Hashes(items).windows(anchor)
    hits = np.flatnonzero(runs == np.repeat(anchors, size)[:len(runs)])
    places = hits[np.searchsorted(hits, starts + n - 1)]
    before, after = places - starts, starts + size - places
    suffixes = Suffixes(items)
    first = np.cumsum(n) - n
    change = np.zeros(n.sum() + 1, "i4")
    edges = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1], append=~anchors[-1:]))
    for low, high in pairwise(edges.tolist()):
        for i, begin, end in suffixes.shared(*(x[low:high].tolist() for x in (places, before, after)), length):
            at = first[low + i] + begin - starts[low + i]
            change[at] += 1
            change[at + end - begin - length + 1] -= 1
    return np.cumsum(change[:-1]) > 0
