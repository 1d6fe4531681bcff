"""SentencePiece encoding and decoding of texts of any length.

A text up to ``CHUNK_CHARS`` characters is one chunk.  A longer one is split,
and its chunks are encoded in parallel, although pieces may cross the cuts:

1. The state at a cut is the piece that covers the character before it.  For
   each chunk a matrix tells which pairs of states a piece sequence can
   connect, and with how many pieces; all others are minus infinity.
2. The matrices of a text are multiplied in max-plus algebra.  Products from
   the left and from the right give the one state at each cut that lies on the
   best path through the whole text.
3. With both its states known, each chunk is encoded by itself.

No piece of the model holds a blank after another character, so a matrix
depends only on the words at the chunk's ends, unless it holds no blank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.hashing import text_bytes
from yearcast.llm.segments import SegmentCache
from yearcast.llm.store import saved

CHUNK_CHARS = 50_000
BLANK_PIECE = "▁"
CELLS = "array<struct<entry: int, exit: int, pieces: int>>"
OUTSIDE = -1

Matrix = dict[tuple[int, int], int]


class PieceModel:
    """A SentencePiece model that encodes any span of a text, not only whole texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        if any(BLANK_PIECE in p.lstrip(BLANK_PIECE) for p in pieces):
            raise ValueError("pieces with a blank after another character are not supported")
        self.longest = max(map(len, pieces))
        self.blank = self.model.piece_to_id(BLANK_PIECE)
        self.lead = len(self.model.encode("\n"))
        self.cache = SegmentCache(_word_starts, self._segments)
        self.bytes = [
            b"" if self.model.is_control(i) else bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK_PIECE, " ").encode()
            for i, p in enumerate(pieces)
        ]

    def span(self, text: str) -> list[int]:
        """Ids of a stretch of text; the model adds a blank before its input, so one is taken off or shielded."""
        if text == " ":
            return [self.blank]
        return self.model.encode(text[1:]) if text[:1] == " " else self.model.encode("\n" + text)[self.lead :]

    def _segments(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode([t[1:].decode() for t in texts], num_threads=1)
        found = [ids or [self.blank] for ids in found]
        return np.array([i for ids in found for i in ids], dtype=np.int32), np.array([len(ids) for ids in found])

    def states(self, text: str, cut: int) -> dict[int, tuple[int, int]]:
        """``(start, end)`` of each piece that covers the character before ``cut``, by state number."""
        found = {}
        for back in range(1, min(self.longest, cut) + 1):
            for length in range(back, min(self.longest, len(text) - cut + back) + 1):
                start, end = cut - back, cut - back + length
                if length == 1 or len(self.span(text[start:end])) == 1:
                    found[back * 256 + length] = (start, end)
        return found


def _word_starts(data: np.ndarray) -> np.ndarray:
    blank = data == 32
    return np.flatnonzero(blank[1:] & ~blank[:-1]) + 1


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def transfer_matrix(model: PieceModel, left: str, body: str, right: str) -> Matrix:
    """Pieces between each possible state at the beginning of ``body`` and at its end.

    ``left`` and ``right`` are the neighbouring characters, as many as the
    longest piece has; they are empty at the ends of the text.
    """
    text, a, b = left + body + right, len(left), len(left) + len(body)
    entries = model.states(text, a) if left else {OUTSIDE: (0, 0)}
    exits = model.states(text, b)
    words = [i for i in range(max(a, 1), b) if text[i] == " " != text[i - 1]]
    before, after = (words[0], words[-1]) if words else (None, None)

    def ends_in(ids: list[int], state: tuple[int, int]) -> bool:
        last = model.span(text[slice(*state)])
        return ids[-len(last) :] == last

    def begins_with(ids: list[int], state: tuple[int, int]) -> int | None:
        first = model.span(text[slice(*state)]) if state[1] else []
        return len(ids) - len(first) if ids[: len(first)] == first else None

    if before is None:
        cells = {}
        for i, entry in entries.items():
            for j, out in exits.items():
                ids = model.span(text[entry[0] : out[1]])
                if (pieces := begins_with(ids, entry)) is not None and ends_in(ids, out):
                    cells[i, j] = pieces
        return cells
    heads = {i: begins_with(model.span(text[s[0] : before]), s) for i, s in entries.items() if s[1] <= before}
    tails = {j: model.span(text[after : s[1]]) for j, s in exits.items() if s[0] >= after}
    return {
        (i, j): head + len(ids)
        for i, head in heads.items()
        if head is not None
        for j, ids in tails.items()
        if ends_in(ids, exits[j])
    }


def max_plus(a: Matrix, b: Matrix) -> Matrix:
    """The product of two matrices whose missing cells are minus infinity."""
    rows: dict[int, list[tuple[int, int]]] = {}
    for (k, j), v in b.items():
        rows.setdefault(k, []).append((j, v))
    out: Matrix = {}
    for (i, k), u in a.items():
        for j, v in rows.get(k, ()):
            out[i, j] = max(u + v, out.get((i, j), u + v))
    return out


def best_states(matrices: list[Matrix]) -> list[int]:
    """The state at the end of each chunk on the best path through all chunks."""
    forward = [matrices[0]]
    for m in matrices[1:]:
        forward.append(max_plus(forward[-1], m))
    backward = {j: 0 for _, j in forward[-1]}
    states = []
    for reach, m in zip(reversed(forward), reversed(matrices)):
        best = max(((v + backward[j], j) for (_, j), v in reach.items() if j in backward))[1]
        states.append(best)
        backward = {i: v for (i, j), v in m.items() if j == best}
    return states[::-1]


def _encode_short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for first, data, offsets in text_bytes(batch["text"]):
                ids, bounds = model.cache.ids(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(bounds) - 1), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))],
                    ["doc_id", "ids"],
                )

    return run


def _split(path: str, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = piece_model(path).longest
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                cuts = [len(text) * k // (len(text) // size) for k in range(len(text) // size + 1)]
                spans = list(zip(cuts[:-1], cuts[1:]))
                parts = [(text[max(0, a - margin) : a], text[a:b], text[b : b + margin]) for a, b in spans]
                yield pd.DataFrame(parts, columns=["before", "body", "after"]).assign(row=row, doc_id=doc_id, chunk=range(len(parts)))[
                    ["row", "doc_id", "chunk", "before", "body", "after"]
                ]

    return run


def _transfer(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(path)
        for batch in batches:
            cells = [
                [{"entry": i, "exit": j, "pieces": v} for (i, j), v in transfer_matrix(model, *parts).items()]
                for parts in zip(batch["before"], batch["body"], batch["after"])
            ]
            yield batch[["row", "chunk"]].assign(cells=cells)

    return run


def _choose(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk")
    exits = best_states([{(c["entry"], c["exit"]): c["pieces"] for c in cells} for cells in chunks["cells"]])
    return chunks[["row", "chunk"]].assign(entry=[OUTSIDE, *exits[:-1]], exit=exits)


def _encode_chunks(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(path)
        for batch in batches:
            found = []
            for before, body, after, entry, out in zip(*(batch[c] for c in ("before", "body", "after", "entry", "exit"))):
                text, a, b = before + body + after, len(before), len(before) + len(body)
                start = a - entry // 256 if entry != OUTSIDE else 0
                known = model.span(text[start : start + entry % 256]) if entry != OUTSIDE else []
                found.append(model.span(text[start : b - out // 256 + out % 256])[len(known) :])
            yield batch[["row", "doc_id", "chunk"]].assign(ids=found)

    return run


def encode_pieces(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, ids``: the piece ids of every text, equal to the library's own encoding.

    ``model`` is the path of a SentencePiece file on every worker.  Null and
    empty texts have no ids.  Repeated rows are encoded each; columns other
    than ``doc_id, text`` are ignored.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(BLANK_PIECE), F.lit(" "))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) >= 2 * chunk_chars
    short = docs.where(~is_long).mapInArrow(_encode_short(model), "doc_id long, ids array<int>")
    giant = docs.where(is_long).withColumn("row", F.monotonically_increasing_id())
    columns = "row long, doc_id long, chunk int, before string, body string, after string"
    chunks = saved(giant.select("row", "doc_id", "text").mapInPandas(_split(model, chunk_chars), columns), "text-chunks")
    spread = chunks.repartition("row", "chunk")
    matrices = spread.mapInPandas(_transfer(model), f"row long, chunk int, cells {CELLS}")
    states = matrices.groupBy("row").applyInPandas(_choose, "row long, chunk int, entry int, exit int")
    encoded = chunks.join(states, ["row", "chunk"]).mapInPandas(
        _encode_chunks(model), "row long, doc_id long, chunk int, ids array<int>"
    )
    whole = encoded.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return short.unionByName(whole.select("doc_id", F.flatten("parts.ids").alias("ids")))


def _texts_of(model: PieceModel, ids: pa.Array) -> list[str]:
    return [b"".join([model.bytes[i] for i in row or ()])[1:].decode("utf-8", "replace") for row in ids.to_pylist()]


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` for rows of ``doc_id, ids``; null ids give an empty text.

    Gives back the encoded text, with blanks for any U+2581 in it.  Bytes that
    are no UTF-8 become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(_texts_of(piece_model(model), batch["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def with_decoded(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids`` and the length and CRC-32 of the text that the ids decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                texts = _texts_of(piece_model(model), batch["ids"])
                columns = [
                    pc.cast(pc.list_value_length(batch["ids"]), pa.int64()),
                    batch["ids"],
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([zlib.crc32(t.encode()) for t in texts], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_pieces", "ids", "decoded_chars", "decoded_crc32"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, n_pieces long, ids array<int>, decoded_chars long, decoded_crc32 long"
    )
