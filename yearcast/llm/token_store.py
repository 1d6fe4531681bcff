"""Token ids of a document table as Huffman-coded files in document order.

A store is a folder of Parquet tables: ``blocks`` holds runs of whole
documents by ascending ``doc_id``, each block readable by itself, and
``code`` the code lengths.  Codes follow from the counts of all ids.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.llm.hashing import text_bytes
from yearcast.llm.huffman import STEP, Code, code_lengths
from yearcast.llm.segments import SegmentCache
from yearcast.session import new_work_dir

END_ID = 0
BLOCK_BYTES = 1 << 17
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[ord(c) for c in string.ascii_letters]] = True
BLOCK_TYPE = "part int, before long, n_ids long, doc_ids array<long>, counts array<int>, sizes array<int>, checkpoints array<int>, data binary"


def _wide_blank_before(data: np.ndarray) -> np.ndarray:
    """Positions after a character that may be white space outside ASCII."""
    a = np.concatenate([np.zeros(3, np.uint8), data[:-1]])
    one, two, three = a[2:], a[1:-1], a[:-2]
    return ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | np.isin(three, (0xE1, 0xE2, 0xE3)) & np.isin(two, (0x9A, 0x80, 0x81))


def _blank_starts(data: np.ndarray) -> np.ndarray:
    """Where blanks follow another character: no token of a byte-level vocabulary crosses there."""
    blank = _BLANK[data]
    before = np.concatenate([[True], blank[:-1]])
    return np.flatnonzero(blank & ~before & ~_wide_blank_before(data))


def _marks_to_cut_at(tokenizer) -> np.ndarray:
    """Punctuation, by byte, before which a word always ends: none that special tokens hold."""
    marks = np.zeros(256, dtype=bool)
    rules = json.loads(tokenizer.to_str())
    splitter = rules["pre_tokenizer"] or {}
    if splitter.get("type") == "ByteLevel" and splitter.get("use_regex"):
        special = "".join(token["content"] for token in rules["added_tokens"])
        marks[[ord(c) for c in string.punctuation if c not in special]] = True
    return marks


def _word_ends(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where one of ``marks`` follows a letter from A to z or from À to ÿ."""
    at = np.flatnonzero(marks[data[2:]]) + 2
    last, lead = data[at - 1], data[at - 2]
    return at[_LETTER[last] | ((lead == 0xC3) & (last != 0x97) & (last != 0xB7))]


@lru_cache(maxsize=2)
def _byte_level_cache(path: str) -> SegmentCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    width = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        width[i] = len(token)

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Segments that begin with a blank and end with none can be encoded joined together.
        joined = np.array([_BLANK[t[0]] and 32 < t[-1] < 128 for t in texts], dtype=bool)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        run = [texts[i] for i in order[: joined.sum()]]
        parts = [b"".join(run[k : k + 500]).decode() for k in range(0, len(run), 500)]
        parts += [texts[i].decode() for i in order[joined.sum() :]]
        found = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.array([i for part in found for i in part], dtype=np.int32)
        ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum([len(texts[i]) for i in order])) + 1
        counts = np.diff(ends, prepend=0)
        # Back to the order of the texts.
        lengths = np.zeros(len(texts), dtype=np.int64)
        lengths[order] = counts
        begin = np.zeros(len(texts), dtype=np.int64)
        begin[order] = ends - counts
        total = np.cumsum(lengths) - lengths
        return ids[np.repeat(begin - total, lengths) + np.arange(len(ids))], lengths

    marks = _marks_to_cut_at(tokenizer)
    return SegmentCache(lambda data: np.concatenate([_blank_starts(data), _word_ends(data, marks)]), encode)


def _tokenize(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _byte_level_cache(path)
        for batch in batches:
            for first, data, offsets in text_bytes(batch["text"]):
                ids, bounds = cache.ids(data, offsets)
                ids = np.insert(ids, bounds[1:], END_ID).astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
                ends = (bounds + np.arange(len(bounds))) * ids.itemsize
                raw = ids.tobytes()
                rows = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(rows)), pa.array([ids.itemsize] * len(rows), pa.int32()), pa.array(rows, pa.binary())],
                    ["doc_id", "width", "ids"],
                )

    return run


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of ``width, ids`` rows, and the rows' bounds."""
    rows = [np.frombuffer(x, dtype=np.uint16 if w == 2 else np.uint32) for w, x in zip(batch["width"].to_pylist(), batch["ids"].to_pylist())]
    return np.concatenate(rows).astype(np.int64), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            seen = np.bincount(_ids_of(batch)[0], minlength=len(total))
            seen[: len(total)] += total
            total = seen
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])


def _compress(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                ids, bounds = _ids_of(batch)
                data, begins, checkpoints, marks = code.encode(ids, bounds)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["part"],
                        batch["doc_id"],
                        pa.array(np.diff(bounds).astype(np.int32)),
                        pa.ListArray.from_arrays(marks.astype(np.int32), pa.array(checkpoints.astype(np.int32))),
                        pa.array([raw[a:b] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())], pa.binary()),
                    ],
                    ["part", "doc_id", "n", "checkpoints", "data"],
                )

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coded documents in order to blocks of about ``BLOCK_BYTES`` bytes."""
    names = [c.split()[0] for c in BLOCK_TYPE.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, pa.binary()]
    docs, size, before, part = [], 0, 0, 0

    def packed() -> pa.RecordBatch:
        ids, counts, checkpoints, data = zip(*docs)
        values = [part, before, sum(counts), ids, counts, [len(d) for d in data], [c for x in checkpoints for c in x], b"".join(data)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

    for batch in batches:
        for part, *doc in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "n", "checkpoints", "data"))):
            docs.append(doc)
            size += len(doc[-1])
            if size >= BLOCK_BYTES:
                yield packed()
                before += sum(doc[1] for doc in docs)
                docs, size = [], 0
    if docs:
        yield packed()


def write_token_store(docs: DataFrame, tokenizer: str, path: str | None = None) -> str:
    """Tokenize ``doc_id, text`` and write the ids, with an end id after each document.

    ``tokenizer`` is the path of a byte-level tokenizer file on every worker.
    Null texts count as empty: such documents are their end id alone.  Rows
    without a ``doc_id`` come first.  Returns the folder of the store.
    """
    spark = docs.sparkSession
    path = path or new_work_dir(spark, "token-store")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = rows.mapInArrow(_tokenize(tokenizer), "doc_id long, width int, ids binary")
    tokens.write.option("compression", "zstd").parquet(f"{path}/unsorted")
    tokens = spark.read.parquet(f"{path}/unsorted")
    totals = tokens.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in totals), default=0) + 1, dtype=np.int64)
    for row in totals:
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    # Spark reads what it sorts by range twice, so ids are coded only after that.
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    compress = _compress(lengths)
    ordered.mapInArrow(lambda batches: _pack(compress(batches)), BLOCK_TYPE).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    return path


def _expand(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts, sizes = np.array(row["counts"]), np.array(row["sizes"])
                stretches = -(-counts // STEP)
                begins = np.cumsum(sizes) - sizes
                last = np.cumsum(stretches) - 1
                each = np.full(int(stretches.sum()), STEP)
                each[last] = counts - STEP * (stretches - 1)
                starts = np.array(row["checkpoints"]) + 8 * np.repeat(begins, stretches)
                ids = code.decode(np.frombuffer(row["data"], np.uint8), starts, each)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + bounds[:-1]),
                        pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return run


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids before it in the store."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], dtype=np.uint8)
    blocks = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))  # one row per written partition
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))
    return placed.mapInArrow(_expand(lengths), "doc_id long, start long, ids array<int>")
