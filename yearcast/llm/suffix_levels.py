"""Passages that occur more than once in a text collection, found with a growing suffix index.

Passages have a fixed length in bytes or in words (``Measure``).  One is
recognised by one suffix that begins in it: the one whose first few units have
the smallest hash.  Equal passages have the same such suffix at the same place,
so for 400 bytes an index needs only about every 185th suffix.

New batches of suffixes are sorted and merge-scanned against the levels of the
index; then the batch becomes a level, and levels of equal size merge, so that
each suffix is rewritten a logarithmic number of times.  Suffixes found more
than once are looked at closely: their surroundings are compared unit by unit,
by the hashes of all passages in them.  Those of one suffix meet in one task,
unless it has very many; then the different passage hashes of each run of texts
are dealt out by hash, and those met again come back as sorted arrays.

What a document needs from other documents lies in sorted arrays that workers
map into memory, so texts are read three times but never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.array_files import new_array_folder, read_array, write_array
from yearcast.llm.hashing import _BYTE_VALUES, span_hashes, text_bytes, word_spans
from yearcast.llm.store import saved

LENGTH = 400
BATCHES = 4
#: Different surroundings of one suffix that are compared in one task, at most.
TASK_SURROUNDINGS = 2000
CROWDED = -1
#: Passages of crowded suffixes that are compared in one task, about.
TASK_PASSAGES = 1_000_000
ENTRY = "doc_id long, at int, n int, key long, mark long"
_PLACE = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Measure:
    """Passages of ``length`` bytes or words, found by suffixes of ``seed`` of them."""

    length: int
    seed: int
    words: bool = False

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A value for each unit of some texts, the texts' bounds in units, and where units begin and end."""
        values = _BYTE_VALUES[data]
        if not self.words:
            at = np.arange(len(data) + 1)
            return values, offsets, at[:-1], at[1:]
        starts, ends = word_spans(data, offsets)
        return span_hashes(values, starts, ends), np.searchsorted(starts, offsets), starts, ends


BYTES = Measure(LENGTH, 32)
#: Repeats of over 50 words, whatever blanks are between them.
WORDS = Measure(51, 8, words=True)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    blocks = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def _entries(measure: Measure):
    """For every document its chosen suffixes, with the run of passages that each stands for."""
    length, seed = measure.length, measure.seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_bytes(batch["text"]):
                values, offsets, *_ = measure.units(data, offsets)
                row = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
                if not len(row):
                    continue
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                passages = np.arange(len(row)) - np.repeat(begins, np.diff([*begins, len(row)])) + offsets[row]
                at = np.arange(len(values) - seed + 1)
                seeds = span_hashes(values, at, at + seed)
                chosen = _sliding_least((seeds & ~_PLACE) | at.astype(np.uint64), length - seed + 1)[passages] & _PLACE
                start = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
                n = np.diff([*start, len(row)])
                places = passages[start]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(offsets) - 1).take(pa.array(row[start])),
                        pa.array((places - offsets[row[start]]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(seeds[chosen[start].astype(np.int64)].view(np.int64)),
                        pa.array(span_hashes(values, places, places + n + length - 1).view(np.int64)),
                    ],
                    ["doc_id", "at", "n", "key", "mark"],
                )

    return run


class SuffixIndex:
    """Sorted suffix keys in levels of 1, 2, 4, ... batches."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch; return the keys that it holds twice or that a level holds already."""
        batch = saved(suffixes.groupBy("key").agg(F.count("*").alias("times")).sortWithinPartitions("key"), "suffix-batch")
        found = batch.where("times > 1").select("key")
        for _, level in self.levels:
            found = found.unionByName(batch.join(level, "key", "left_semi").select("key"))
        rank, merged = 1, batch.select("key")
        while self.levels and self.levels[-1][0] == rank:
            merged = merged.unionByName(self.levels.pop()[1])
            rank *= 2
        if rank > 1:
            merged = saved(merged.distinct().sortWithinPartitions("key"), "suffix-level")
        self.levels.append((rank, merged))
        return found


class Ranges:
    """Ranges of documents as sorted arrays in shared files, dealt out by ``doc_id``."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self.folder = new_array_folder(spark, "ranges")
        self.files = max(12, int(spark.conf.get("spark.sql.shuffle.partitions")))
        target = self.folder

        def store(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["doc_id", "at"])
            k = part["file"].iloc[0]
            write_array(target, f"places-{k}", part[["at", "n", "bucket"]].to_numpy(np.int32))
            write_array(target, f"ids-{k}", part["doc_id"].to_numpy(np.int64))
            return part[["file"]].head(1)

        dealt = rows.select("doc_id", "at", "n", "bucket", F.pmod("doc_id", F.lit(self.files)).cast("int").alias("file"))
        self.stored = {r["file"] for r in dealt.groupBy("file").applyInPandas(store, "file int").collect()}

    def reader(self) -> Callable[[int | None], np.ndarray]:
        """A function that gives the ``(at, n, bucket)`` rows of a document."""
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.zeros((0, 3), np.int32)

        def of(doc_id: int | None) -> np.ndarray:
            k = None if doc_id is None else doc_id % self.files
            if k not in self.stored:
                return none
            if k not in kept:
                kept[k] = read_array(self.folder, f"ids-{k}", np.int64), read_array(self.folder, f"places-{k}", np.int32).reshape(-1, 3)
            ids, places = kept[k]
            return places[np.searchsorted(ids, doc_id) : np.searchsorted(ids, doc_id, side="right")]

        return of


def _wanted_passages(wanted: Ranges, measure: Measure, crowded: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For runs of texts the wanted ranges, as document, place, length and bucket, and the hashes of all passages in them."""
    of = wanted.reader()
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for first, data, offsets in text_bytes(batch["text"]):
            ranges = [of(i) for i in ids[first : first + len(offsets) - 1]]
            ranges = [r[(r[:, 2] == CROWDED) == crowded] for r in ranges]
            sizes = [len(r) for r in ranges]
            if not sum(sizes):
                continue
            values, offsets, *_ = measure.units(data, offsets)
            at, n, bucket = np.concatenate(ranges).T.astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(n)
            places = np.arange(ends[-1]) + np.repeat(offsets[row] + at - (ends - n), n)
            docs = batch["doc_id"].slice(first, len(sizes)).take(pa.array(row))
            yield docs, at, n, bucket, span_hashes(values, places, places + measure.length)


def _passage_hashes(wanted: Ranges, measure: Measure):
    """A row for each wanted range, with the hashes of its passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, at, n, bucket, hashes in _wanted_passages(wanted, measure, False, batches):
            raw, ends = hashes.tobytes(), np.cumsum(n)
            packed = [raw[8 * a : 8 * b] for a, b in zip((ends - n).tolist(), ends.tolist())]
            columns = [docs, pa.array(at.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "bucket", "hashes"])

    return run


def _crowded_hashes(wanted: Ranges, measure: Measure, parts: int):
    """The different passage hashes of each run of texts, by part; those met twice in the run are in it twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, hashes in _wanted_passages(wanted, measure, True, batches):
            hashes, times = np.unique(hashes, return_counts=True)
            hashes = np.repeat(hashes, np.minimum(times, 2))
            part = hashes % np.uint64(parts)
            some = np.unique(part)
            packed = [hashes[part == k].tobytes() for k in some]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "hashes"])

    return run


def _crowded_runs(wanted: Ranges, measure: Measure, folder: str, parts: int):
    """Runs of passages whose hash is in the stored arrays of those that occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored: dict[int, np.ndarray] = {}
        for docs, at, n, _, hashes in _wanted_passages(wanted, measure, True, batches):
            again = np.zeros(len(hashes), dtype=bool)
            part = hashes % np.uint64(parts)
            for k in np.unique(part).tolist():
                if k not in stored:
                    stored[k] = read_array(folder, f"again-{k}", np.uint64)
                own = part == k
                if len(stored[k]):
                    found = np.minimum(np.searchsorted(stored[k], hashes[own]), len(stored[k]) - 1)
                    again[own] = stored[k][found] == hashes[own]
            row, begin, length = _runs(again, n)
            places = at[row] + begin - (np.cumsum(n) - n)[row]
            columns = [docs.take(pa.array(row)), pa.array(places.astype(np.int32)), pa.array(length.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "n"])

    return run


def _runs(again: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and length of each run of true values; rows have ``sizes`` values and end a run."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (again[1:] != again[:-1])]))
    length = np.diff([*begin, len(again)])
    begin, length = begin[again[begin]], length[again[begin]]
    return row[begin], begin, length


def _repeated_crowded(docs: DataFrame, wanted: Ranges, measure: Measure, passages: int) -> DataFrame:
    """Repeated passages around suffixes with very many surroundings, of which there are ``passages``."""
    folder, parts = new_array_folder(docs.sparkSession, "passages"), passages // TASK_PASSAGES + 1

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, times = np.unique(np.frombuffer(b"".join(rows["hashes"]), np.uint64), return_counts=True)
        write_array(folder, f"again-{rows['part'].iloc[0]}", hashes[times > 1])
        return rows[["part"]].head(1)

    hashes = docs.mapInArrow(_crowded_hashes(wanted, measure, parts), "part int, hashes binary")
    hashes.groupBy("part").applyInPandas(store, "part int").collect()
    return docs.mapInArrow(_crowded_runs(wanted, measure, folder, parts), "doc_id long, at int, n int")


def _repeated_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of passages whose hash occurs at least twice among ``rows``."""
    sizes = rows["hashes"].str.len().to_numpy() // 8
    _, which, times = np.unique(np.frombuffer(b"".join(rows["hashes"]), np.uint64), return_inverse=True, return_counts=True)
    row, begin, n = _runs(times[which] > 1, sizes)
    at = rows["at"].to_numpy()[row] + begin - (np.cumsum(sizes) - sizes)[row]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "at": at.astype(np.int32), "n": n.astype(np.int32)})


def _removed(
    repeated: list[tuple[Measure, Ranges]], use: Callable[..., tuple], names: list[str], kinds: list[pa.DataType], others: list[str]
):
    """``use`` of each document's bytes and of each measure's mask of those inside repeated passages, beside the columns ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [(measure, ranges.reader()) for measure, ranges in repeated]
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first, data, offsets in text_bytes(batch["text"]):
                masks = []
                for measure, of in readers:
                    edges = np.zeros(len(data) + 1, dtype=np.int32)
                    places = [of(i) for i in ids[first : first + len(offsets) - 1]]
                    sizes = [len(p) for p in places]
                    if sum(sizes):
                        _, bounds, starts, ends = measure.units(data, offsets)
                        at, n, _ = np.concatenate(places).T.astype(np.int64)
                        at += np.repeat(bounds[:-1], sizes)
                        np.add.at(edges, starts[at], 1)
                        np.add.at(edges, ends[at + n + measure.length - 2], -1)
                    masks.append(np.cumsum(edges)[:-1] > 0)
                found = [use(data[a:b], *(gone[a:b] for gone in masks)) for a, b in zip(offsets[:-1], offsets[1:])]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), kinds)]
                rows = batch.slice(first, len(found))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), *columns], [*others, *names])

    return run


def repeated_ranges(docs: DataFrame, measure: Measure = BYTES, batches: int = BATCHES) -> Ranges:
    """Where passages as long as ``measure`` says begin that also begin anywhere else."""
    buckets = max(12, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * 4
    entries = saved(docs.mapInArrow(_entries(measure), ENTRY), "suffixes")
    index, keys = SuffixIndex(), None
    for k in range(batches):
        found = index.add(entries.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
        keys = found if keys is None else keys.unionByName(found)
    # Equal marks: equal bytes around the suffix, so all its passages occur again.
    kinds = entries.groupBy("key", "mark").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "at", "n")).alias("one"))
    kinds = saved(kinds.join(keys.distinct(), "key"), "suffix-kinds")
    again = kinds.where("times > 1").select("key", "mark")
    whole = entries.join(again, ["key", "mark"]).select("doc_id", "at", "n")
    several = saved(kinds.groupBy("key").agg(F.count("*").alias("marks")).where("marks > 1"), "suffix-surroundings")
    bucket = F.when(F.col("marks") > TASK_SURROUNDINGS, CROWDED).otherwise(F.pmod("key", F.lit(buckets))).cast("int")
    close = saved(kinds.join(several, "key").select("one.*", bucket.alias("bucket")), "suffix-places")
    wanted = Ranges(close)
    hashes = docs.mapInArrow(_passage_hashes(wanted, measure), "doc_id long, at int, bucket int, hashes binary")
    found = whole.unionByName(hashes.groupBy("bucket").applyInPandas(_repeated_runs, "doc_id long, at int, n int"))
    passages = close.where(F.col("bucket") == CROWDED).agg(F.sum("n")).first()[0]
    if passages:
        found = found.unionByName(_repeated_crowded(docs, wanted, measure, passages))
    return Ranges(found.withColumn("bucket", F.lit(0)))


def _ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, n_repeated`` for every document.

    ``kept`` are the UTF-8 bytes outside all passages of ``LENGTH`` bytes that
    begin more than once in the collection; every copy of those goes.
    ``n_repeated`` counts the bytes inside repeats of over 50 words, which may
    be shorter than that and stay in ``kept``.  A null text counts as empty.  ``doc_id`` must not repeat with different texts;
    documents without one are compared but not cut.
    """

    def use(data: np.ndarray, gone: np.ndarray, worded: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
        return len(data), int(gone.sum()), spans, data[~gone].tobytes(), int(worded.sum())

    docs = _ids_and_texts(docs)
    repeated = [(measure, repeated_ranges(docs, measure)) for measure in (BYTES, WORDS)]
    names, kinds = ["n_bytes", "n_removed", "n_spans", "kept", "n_repeated"], [pa.int64()] * 3 + [pa.binary(), pa.int64()]
    run = _removed(repeated, use, names, kinds, ["doc_id"])
    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, n_repeated long")


def cut_repeats(docs: DataFrame, measures: tuple[Measure, ...] = (BYTES,)) -> DataFrame:
    """``docs`` with repeated passages of any of ``measures`` taken out of ``text``; a character cut in two goes whole.

    All columns stay.  A text without repeats is unchanged, a null text becomes empty.
    """

    def use(data: np.ndarray, *gone: np.ndarray) -> tuple:
        return (data[~np.any(gone, axis=0)].tobytes().decode("utf-8", "ignore"),)

    others = [c for c in docs.columns if c != "text"]
    repeated = [(measure, repeated_ranges(_ids_and_texts(docs), measure)) for measure in measures]
    run = _removed(repeated, use, ["text"], [pa.string()], others)
    return docs.mapInArrow(run, docs.select(*others, F.col("text").cast("string")).schema).select(docs.columns)
