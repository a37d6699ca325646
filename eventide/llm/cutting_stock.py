"""How many sequences of which mix of lengths hold a given stock of documents, by column generation.

A pattern says how many documents of each length class share a sequence. There are far too many patterns
to list, so a linear program starts from simple ones; its dual values price the length classes, and a
knapsack over the sequence's room finds the pattern that these prices make most worthwhile. It joins the
program until no pattern pays. The input is a histogram, so its size doesn't depend on the documents.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-9
GAP = 1e-4  # stop once the number of sequences is provably within this share of the least possible


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of ``sizes`` within ``room`` of the greatest total price, and that total."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for free in range(1, room + 1):
        fits = np.searchsorted(sizes, free, "right")
        best[free], last[free] = best[free - 1], -2  # one unit stays empty
        if fits:
            values = best[free - sizes[:fits]] + prices[:fits]
            pick = int(values.argmax())
            if values[pick] > best[free] + TOLERANCE:
                best[free], last[free] = values[pick], pick
    counts, free = np.zeros(len(sizes), "i8"), room
    while free > 0:
        if last[free] >= 0:
            counts[last[free]] += 1
            free -= sizes[last[free]]
        else:
            free -= 1
    return float(best[room]), counts


def patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each, a count per size) and how many sequences use each, cut to whole numbers.

    ``sizes`` ascend and are at most ``room``. Cutting to whole numbers leaves a few documents over, at
    most one sequence's worth for each size.
    """
    if not len(sizes):
        return np.zeros((0, 0), "i8"), np.zeros(0, "i8")
    used = np.diag(room // sizes)
    inverse = np.diag(1 / (room // sizes))
    amounts = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)  # every pattern costs one sequence
        value, column = best_pattern(sizes, prices, room)
        if value <= 1 + TOLERANCE or amounts.sum() * (1 - 1 / value) <= GAP * amounts.sum():
            break
        change = inverse @ column
        ratios = np.where(change > TOLERANCE, amounts / np.where(change > TOLERANCE, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        used[out] = column
    return used, np.floor(amounts + 1e-6).astype("i8")
