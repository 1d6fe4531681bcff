"""Hashes of words and word windows for whole Arrow columns of text, in NumPy.

A word is a run of characters other than blanks and the control characters
tab to carriage return; A-Z count as a-z.  The hash of a span is a polynomial
of its members modulo 2**64, read off one running sum, so a window costs the
same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``, lengths included."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Rows ``first .. first + len(n_words)`` of a batch as hashed words.

    ``words[bounds[i]:bounds[i + 1]]`` are the words of row ``first + i``.
    """

    first: int
    words: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word windows and their bounds per row.

        A row with fewer words, but at least one, is one window.
        """
        counts = np.diff(self.bounds)
        per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(per_row)])
        starts = np.repeat(self.bounds[:-1] - bounds[:-1], per_row) + np.arange(bounds[-1])
        ends = starts + np.repeat(np.minimum(counts, size), per_row)
        return span_hashes(self.words, starts, ends), bounds


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, row offsets)`` for runs of rows of about a megabyte; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of rows of bytes begin and end."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_BLANK[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends where its row does
    begins[cuts] = stops[cuts] = True
    return np.flatnonzero(begins), np.flatnonzero(stops)


def hashed_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The hashed words of every row of a text column, a run of rows at a time."""
    for first, data, offsets in text_bytes(column):
        starts, ends = word_spans(data, offsets)
        words = span_hashes(_BYTE_VALUES[_LOWER[data]], starts, ends)
        yield Texts(first, words, np.searchsorted(starts, offsets))
