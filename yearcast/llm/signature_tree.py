"""All pairs of similar token sets in a bounded group, by dual traversal of a signature tree.

Leaves hold a few sets of like size.  Every node carries the OR of its sets'
bitmaps and their smallest and largest size.  Two nodes are descended into
only if the overlap their bitmaps allow could still make a similar pair.  A
bitmap has one bit for each token that at least two sets of the group share,
so the counts at the leaves are exact.
"""

from __future__ import annotations

import numpy as np

LEAF = 8
PAIRS_AT_ONCE = 1 << 15


def _bitmaps(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One row of bits per set over the tokens that occur in two sets or more."""
    _, column, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = seen > 1
    width = max(1, -(-int(shared.sum()) // 64)) * 8
    place = np.cumsum(shared) - 1
    keep = shared[column]
    rows = np.repeat(np.arange(len(sizes)), sizes)[keep]
    at = place[column[keep]]
    bits = np.zeros(len(sizes) * width, dtype=np.uint8)
    np.bitwise_or.at(bits, rows * width + at // 8, (1 << (at % 8)).astype(np.uint8))
    return bits.reshape(len(sizes), width).view(np.uint64)


def _could_match(bits_a, bits_b, low_a, low_b, share: tuple[int, int]) -> np.ndarray:
    """Whether an overlap of all common bits reaches the wanted share of the union."""
    found = np.empty(len(bits_a), dtype=np.int64)
    step = max(1, PAIRS_AT_ONCE * 16 // bits_a.shape[1])
    for k in range(0, len(bits_a), step):
        found[k : k + step] = np.bitwise_count(bits_a[k : k + step] & bits_b[k : k + step]).sum(axis=1)
    part, whole = share
    return found * (whole + part) >= part * (low_a + low_b)


def similar_pairs(sizes: np.ndarray, tokens: np.ndarray, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of the sets whose overlap is at least ``share`` of their union.

    ``sizes`` are the sets' sizes, ``tokens`` their members one set after
    another, ``share`` a fraction as (numerator, denominator).  Empty sets
    match nothing.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [(_bitmaps(sizes, tokens)[order], sizes[order], sizes[order])]
    fan = LEAF
    while len(levels[-1][0]) > 1:
        bits, low, high = levels[-1]
        cuts = np.arange(0, len(low), fan)
        levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))
        fan = 4
    part, whole = share
    a = b = np.zeros(1, dtype=np.int64)
    for depth in range(len(levels) - 2, -1, -1):
        fan = LEAF if depth == 0 else 4
        bits, low, high = levels[depth]
        found = []
        for k in range(0, len(a), PAIRS_AT_ONCE // fan):
            i, j = (np.repeat(x[k : k + PAIRS_AT_ONCE // fan] * fan, fan * fan) for x in (a, b))
            i += np.tile(np.repeat(np.arange(fan), fan), len(i) // fan**2)
            j += np.tile(np.arange(fan), len(j) // fan)
            near = (i < j if depth == 0 else i <= j) & (j < len(low))
            i, j = i[near], j[near]
            near = whole * high[i] >= part * low[j]  # sizes ascend, so i has the smaller ones
            i, j = i[near], j[near]
            near = _could_match(bits[i], bits[j], low[i], low[j], share)
            found.append((i[near], j[near]))
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found)) if found else (a[:0], b[:0])
    if len(levels) == 1:
        a = b = a[:0]
    some = sizes[order][a] > 0
    return order[a[some]], order[b[some]]


def group_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links ``(a, b)`` reach."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        new = np.minimum(new, new[labels])
        if (new == labels).all():
            return labels
        labels = new
