"""Encode whole text columns with a tokenizer by encoding each distinct segment once.

Texts are cut where no token can cross.  Segments are recognised by hash in
NumPy; only those not seen before by this worker go to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from yearcast.llm.hashing import _BYTE_VALUES, span_hashes

#: Segments that one worker remembers; beyond that it starts afresh.
REMEMBERED = 1_500_000


class SegmentCache:
    """Token ids of segments, looked up for a run of rows at a time.

    ``cuts`` gives the positions in a byte array where a segment begins,
    ``encode`` the ids of a list of byte strings as one array and the number
    of ids of each.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.cuts, self.encode = cuts, encode
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self._forget()
        ids, lengths = self.encode(texts)
        self.entry = np.concatenate([self.entry, len(self.starts) + np.arange(len(hashes))])
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, ids.astype(np.int32)])
        self.known = np.concatenate([self.known, hashes])
        order = np.argsort(self.known, kind="stable")
        self.known, self.entry = self.known[order], self.entry[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of ``data`` one after another, and each row's bounds among them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[self.cuts(data)] = True
        begins[offsets] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        distinct, first, which = np.unique(
            span_hashes(_BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True
        )
        _, seen = self._find(distinct)
        if not seen.all():
            if len(self.known) > REMEMBERED:
                seen[:] = False
            new = first[~seen]
            raw = data.tobytes()
            self._learn(distinct[~seen], [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        entry = self.entry[self._find(distinct)[0]][which]
        lengths = self.lengths[entry]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.repeat(self.starts[entry] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]
