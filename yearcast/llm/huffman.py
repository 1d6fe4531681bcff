"""Canonical, length-limited Huffman codes over integer ids, coded and decoded in NumPy.

A coded sequence has a checkpoint, its bit offset, every ``STEP`` ids, so all
stretches between checkpoints decode side by side through one table.  Codes have
at most 16 bits, or as many as it takes to tell all ids apart.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
STEP = 128


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that don't occur (package-merge)."""
    used = np.flatnonzero(counts)
    limit = max(limit, len(used).bit_length())
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:taken].sum())
        lengths[used[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(MAX_BITS, int(self.lengths.max(initial=0)))
        self.bytes = (self.bits + 14) // 8  # that a code can touch
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        widths = np.int64(1) << (self.bits - self.lengths[order])
        aligned = np.cumsum(widths) - widths
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[order] = aligned >> (self.bits - self.lengths[order])
        self.symbol = np.zeros(1 << self.bits, dtype=np.int32)
        self.symbol[: widths.sum()] = np.repeat(order, widths)
        self.width = self.lengths[self.symbol]

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code each ``ids[bounds[i]:bounds[i + 1]]`` from a byte boundary on.

        Returns all bytes, where each sequence begins in them, all checkpoints
        (bit offsets from the sequence's beginning) and where each sequence's
        begin in those.
        """
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        counts = np.diff(bounds)
        size = (ends[bounds[1:]] - ends[bounds[:-1]] + 7) // 8
        begins = np.concatenate([[0], np.cumsum(size)])
        inner = ends[:-1] - np.repeat(ends[bounds[:-1]], counts)
        at = inner + np.repeat(begins[:-1] * 8, counts)
        value = self.codes[ids] << (8 * self.bytes - (at & 7) - bits)
        byte = at >> 3
        data = np.zeros(begins[-1] + self.bytes, dtype=np.int64)
        if len(ids):
            first = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
            for k in range(self.bytes):
                data[byte[first] + k] += np.add.reduceat((value >> 8 * (self.bytes - 1 - k)) & 255, first)
        marked = (np.arange(len(ids)) - np.repeat(bounds[:-1], counts)) % STEP == 0
        marks = np.concatenate([[0], np.cumsum(-(-counts // STEP))])
        return data[: begins[-1]].astype(np.uint8), begins, inner[marked], marks

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of stretches of at most ``STEP`` ids that begin at the bits ``starts``."""
        if not len(starts):
            return np.zeros(0, np.int32)
        padded = np.concatenate([data, np.zeros(self.bytes, np.uint8)]).astype(np.int32 if self.bytes < 4 else np.int64)
        windows = padded[: len(data) + 1]
        for k in range(1, self.bytes):
            windows = (windows << 8) | padded[k : len(data) + 1 + k]
        spare, mask = 8 * self.bytes - self.bits, (1 << self.bits) - 1
        out = np.zeros((len(starts), STEP), dtype=np.int32)
        at = starts.astype(np.int64)
        for k in range(int(counts.max())):
            code = (windows[np.minimum(at >> 3, len(data))] >> (spare - (at & 7))) & mask
            out[:, k] = self.symbol[code]
            at = at + self.width[code]
        return out[np.arange(STEP) < counts[:, None]]
