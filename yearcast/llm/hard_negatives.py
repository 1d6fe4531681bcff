"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Anchors are dealt into blocks, and each block is joined by a minimum spanning
tree over the distances between its vectors.  The score of a candidate at an
anchor differs from that at the anchor's parent by no more than the length of
the edge times the length of the candidate.  Walking the tree from its root,
these bounds tell which candidates can lie in an anchor's score window, and
only those are scored again.  The window narrows as better rows are found.

Candidates stay where Spark has put them; each task reads the blocks of
anchors, which are of limited size, from shared storage one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.array_files import read_array, write_array
from yearcast.llm.store import saved
from yearcast.session import new_work_dir

BLOCK_ANCHORS = 512
CHUNK_ROWS = 4096
HELD_ROWS = 1 << 18
SCALE = 256
FOUND = "anchor_id long, slot int, vec_id long, score long"
_EXACT = float(1 << 52)


def whole_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as a matrix of ``floor(SCALE * x)``; shorter ones are filled up with zeros."""
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    values = vectors.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = np.floor(values.astype(np.float64) * SCALE)
    return out


def products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products as whole numbers."""
    if len(rows) and np.abs(rows).max() * np.abs(vector).sum() >= _EXACT:
        return rows.astype(np.int64) @ vector.astype(np.int64)
    return (rows @ vector).astype(np.int64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in an order where parents come first, each row's parent (-1: the root) and the edge to it."""
    n = len(vectors)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.full(n, np.inf)
    outside = np.ones(n, dtype=bool)
    at = 0
    for k in range(n):
        order[k] = at
        outside[at] = False
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        nearer = outside & (distance < edge)
        edge[nearer], parent[nearer] = distance[nearer], at
        at = int(np.argmin(np.where(outside, edge, np.inf)))
    edge[order[0]] = 0
    return order, parent, edge


@dataclass
class Candidates:
    """A chunk of rows to search."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


@dataclass
class Search:
    """What an anchor looks for: the best ``k`` rows with scores from ``low`` to ``high``."""

    low: int
    high: int
    k: int
    ids: np.ndarray
    scores: np.ndarray

    def floor(self, bounds: np.ndarray = np.zeros(0)) -> float:
        """The least score that still counts, given lower bounds of scores known to be at most ``high``."""
        floor = max(self.low, int(self.scores[-1])) if len(self.scores) == self.k else self.low
        if len(bounds) >= self.k:
            floor = max(floor, np.partition(bounds, -self.k)[-self.k])
        return floor

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= self.floor()) & (scores <= self.high)
        if not fit.any():
            return
        ids, scores = np.concatenate([self.ids, ids[fit]]), np.concatenate([self.scores, scores[fit]])
        if len(scores) > 4 * self.k:
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[enough], scores[enough]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


@dataclass
class AnchorBlock:
    """Anchors with their tree, and the score windows of each: one for every slot, empty where ``low > high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def searches(self, i: int) -> list[tuple[int, Search]]:
        none = np.zeros(0, np.int64)
        slots = np.flatnonzero(self.low[i] <= self.high[i]).tolist()
        return [(slot, Search(int(self.low[i, slot]), int(self.high[i, slot]), self.k, none, none)) for slot in slots]


def search_block(block: AnchorBlock, chunks: list[Candidates]) -> Iterator[tuple[int, int, Search]]:
    """The searches of all anchors of a block over the chunks, as ``(anchor row, slot, search)``."""
    searches = [block.searches(i) for i in range(len(block.ids))]
    for rows in chunks:
        low: dict[int, np.ndarray] = {}
        high: dict[int, np.ndarray] = {}
        waiting = np.bincount(block.parent[block.parent >= 0], minlength=len(block.ids))
        for i in block.order.tolist():
            wanted = searches[i]
            parent = int(block.parent[i])
            allowed = (rows.labels == block.labels[i]) == block.same_label
            allowed &= rows.ids != block.ids[i]
            if parent < 0:
                near = np.arange(len(rows.ids))
                below = np.full(len(rows.ids), -np.inf)
                above = np.full(len(rows.ids), np.inf)
            else:
                slack = block.edge[i] * rows.lengths * (1 + 1e-9) + 1e-6
                below, above = low[parent] - slack, high[parent] + slack
                fit = np.zeros(len(rows.ids), dtype=bool)
                for _, search in wanted:
                    fit |= (above >= search.floor(below[allowed & (above <= search.high)])) & (below <= search.high)
                near = np.flatnonzero(fit & allowed)
                waiting[parent] -= 1
                if not waiting[parent]:
                    del low[parent], high[parent]
            if len(near):
                scores = products(rows.vectors[near] if len(near) < len(rows.ids) else rows.vectors, block.vectors[i])
                below[near] = above[near] = scores
                ids, mine = rows.ids[near], allowed[near]
                for _, search in wanted:
                    search.add(ids[mine], scores[mine])
            if waiting[i]:
                low[i], high[i] = below, above
    for i, wanted in enumerate(searches):
        for slot, search in wanted:
            yield i, slot, search


ARRAYS = {"ids": np.int64, "labels": np.int64, "vectors": np.float64, "order": np.int64, "parent": np.int64, "edge": np.float64}


def write_blocks(anchors: DataFrame, width: int, folder: str) -> None:
    """Write every block of anchors, at most about ``BLOCK_ANCHORS`` each, with its spanning tree."""

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        vectors = whole_components(pa.array(rows["embedding"].tolist(), pa.list_(pa.float64())), width)
        order, parent, edge = spanning_tree(vectors)
        parts = [rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, order, parent, edge]
        for (name, kind), values in zip(ARRAYS.items(), parts):
            write_array(f"{folder}/{rows['block'].iloc[0]}", name, values.astype(kind))
        return pd.DataFrame({"n": [len(rows)]})

    anchors.groupBy("block").applyInPandas(write, "n long").agg(F.sum("n")).collect()


def write_windows(positives: DataFrame, slots: int, percent: tuple[int, int], folder: str) -> None:
    """Write the score window that each positive sets for the negatives of its anchor."""

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        path = f"{folder}/{rows['block'].iloc[0]}"
        ids = read_array(path, "ids", np.int64)
        windows = np.zeros((2, len(ids), slots), np.int64)
        windows[0] = 1
        at, slot, score = np.searchsorted(ids, rows["anchor_id"]), rows["slot"].to_numpy(), rows["score"].to_numpy()
        windows[0, at, slot] = -(-percent[0] * score // 100)
        windows[1, at, slot] = percent[1] * score // 100
        write_array(path, "windows", windows)
        return pd.DataFrame({"n": [len(rows)]})

    positives.groupBy("block").applyInPandas(write, "n long").agg(F.sum("n")).collect()


def read_block(path: str, width: int, slots: int, k: int) -> AnchorBlock | None:
    """A block with the windows of its positives, or with one open window an anchor when ``slots`` is 0."""
    parts = {name: np.array(read_array(path, name, kind)) for name, kind in ARRAYS.items()}
    n = len(parts["ids"])
    if not n:
        return None
    parts["vectors"] = parts["vectors"].reshape(n, width)
    limits = np.iinfo(np.int64)
    if not slots:
        low, high = np.full((n, 1), limits.min), np.full((n, 1), limits.max)
    elif len(windows := read_array(path, "windows", np.int64)):
        low, high = windows.reshape(2, n, slots)
    else:
        return None
    return AnchorBlock(**parts, low=low, high=high, same_label=not slots, k=k)


def best_rows(rows: DataFrame, folder: str, blocks: int, width: int, slots: int, k: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score, rank``: the ``k`` best rows of every window of every anchor."""

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in held:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                vectors = whole_components(part["embedding"], width)
                lengths = np.sqrt((vectors**2).sum(axis=1))
                chunks.append(Candidates(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors, lengths))
        for b in range(blocks):
            block = read_block(f"{folder}/{b}", width, slots, k)
            if block is None:
                continue
            found = [(int(block.ids[i]), slot, s) for i, slot, s in search_block(block, chunks) if len(s.ids)]
            if found:
                sizes = [len(s.ids) for _, _, s in found]
                columns = [np.repeat([i for i, _, _ in found], sizes), np.repeat([slot for _, slot, _ in found], sizes)]
                columns += [np.concatenate([s.ids for _, _, s in found]), np.concatenate([s.scores for _, _, s in found])]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                names = ["anchor_id", "slot", "vec_id", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD_ROWS:
                yield from search(held)
                held = []
        if held:
            yield from search(held)

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(run, FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the positive's score window.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells
    the anchors among them.  A score is the inner product of the vectors of
    ``floor(256 * x)``, which must fit 64 bits.  An anchor's positives are its
    best other rows of the same label.  A negative scores from ``percent[0]``
    to ``percent[1]`` percent of the positive.  Ties go to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label, vector or component, or one that is not
    finite, take no part.  Of rows with the same id the one with the smallest
    label, then vector, does.  Shorter vectors are filled up with zeros.
    """
    spark = rows.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    parts = max(spark.sparkContext.defaultParallelism, rows.count() // HELD_ROWS + 1)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).repartition(parts, "vec_id")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding", "anchor")).alias("row"))
    rows = saved(rows.select("vec_id", "row.*"), "negative-candidates")
    shape = rows.agg(F.max(F.size("embedding")).alias("width"), F.count_if("anchor").alias("anchors")).first()
    width, blocks = shape["width"] or 0, shape["anchors"] // BLOCK_ANCHORS + 1
    folder = new_work_dir(spark, "anchor-blocks")
    block = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks)).alias("block")
    write_blocks(rows.where("anchor").select("*", block("vec_id")), width, folder)
    candidates = rows.select("vec_id", "label", "embedding")
    near = best_rows(candidates, folder, blocks, width, 0, positives)
    near = saved(near.select("anchor_id", (F.col("rank") - 1).alias("slot"), "vec_id", "score"), "anchor-positives")
    write_windows(near.select("*", block("anchor_id")), positives, percent, folder)
    found = best_rows(candidates, folder, blocks, width, positives, negatives)
    found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    near = near.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    return found.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
