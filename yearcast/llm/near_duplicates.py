"""Groups of documents whose sets of word shingles overlap strongly.

``shingle_groups`` finds every pair of documents whose Jaccard similarity on
five-word shingles is 0.75 or more, and returns the groups such pairs form.

1. Documents with equal sets are folded into one representative.
2. Min-hash bands bring documents together that may be similar.  With 40
   bands of 4 values a pair of exactly 0.75 is missed with a probability of
   3e-7, a pair of 0.8 with one of 1e-9.
3. Inside each cluster of such documents a signature tree finds the similar
   pairs by exact counts (see :mod:`yearcast.llm.signature_tree`).  A cluster
   too large for one task is dealt out to many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.graph import components
from yearcast.llm.hashing import hashed_texts, mix
from yearcast.llm.signature_tree import group_labels, similar_pairs
from yearcast.llm.store import saved

SHINGLE_WORDS = 5
SHARE = (75, 100)
BANDS, BAND_ROWS = 40, 4
NODE_DOCS = 1024
PIVOTS = 64
_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), dtype=np.uint32) | np.uint32(1)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, distinct shingles row by row, their number per row)``."""
    for texts in hashed_texts(column):
        shingles, bounds = texts.windows(size)
        sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield texts.first, np.concatenate(sets), np.array([len(s) for s in sets])


def _band_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set one key per band, made of the band's min-hashes."""
    low = (tokens >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for k, (offset, factor) in enumerate(_SEEDS):
        least = np.minimum.reduceat((low ^ offset) * factor, starts)
        band = keys[:, k // BAND_ROWS]
        keys[:, k // BAND_ROWS] = mix(band + least + np.uint64(k + 1))
    return keys


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, counts in _shingle_sets(batch["text"], size):
                some = counts > 0
                starts = (np.cumsum(counts) - counts)[some]
                marks = np.zeros((2, len(counts)), dtype=np.uint64)
                bands = np.zeros((int(some.sum()), BANDS), dtype=np.uint64)
                if len(starts):
                    marks[0, some] = np.add.reduceat(mix(tokens), starts)
                    marks[1, some] = np.bitwise_xor.reduceat(tokens, starts)
                    bands = _band_keys(tokens, starts)
                offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(counts)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(marks[0].view(np.int64)),
                        pa.array(marks[1].view(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "mark", "mark2", "bands"],
                )

    return run


def _sets(size: int):
    """Rows ``doc_id, cluster`` with the document's shingle set as bytes in place of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, counts in _shingle_sets(batch["text"], size):
                ends = np.concatenate([[0], np.cumsum(counts)]) * 8
                data = tokens.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(counts)),
                        batch["cluster"].slice(first, len(counts)),
                        pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "cluster", "tokens"],
                )

    return run


def _links_in_clusters(share: tuple[int, int]):
    """Links of each cluster in a task: every document to the first of its group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(rows["doc_id"].to_numpy()[:0],) * 2]
        for _, part in rows.groupby("cluster", sort=False):
            ids, blobs = part["doc_id"].to_numpy(), part["tokens"].to_list()
            sizes = np.array([len(x) // 8 for x in blobs])
            i, j = similar_pairs(sizes, np.frombuffer(b"".join(blobs), dtype=np.uint64), share)
            labels = group_labels(len(ids), i, j)
            linked = labels != np.arange(len(ids))
            found.append((ids[linked], ids[labels[linked]]))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    return run


def _cluster_links(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Similar documents inside clusters, as links ``a, b`` that span every group."""
    sets = saved(sets, "shingle-sets")
    compare = lambda rows: rows.groupBy("task").applyInPandas(_links_in_clusters(share), "a long, b long")
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("docs"))
    small = sizes.where(F.col("docs") <= NODE_DOCS)
    tasks = max(1, (small.agg(F.sum("docs")).first()[0] or 0) // NODE_DOCS)
    links = saved(
        compare(sets.join(small, "cluster").withColumn("task", F.pmod(F.xxhash64("cluster"), F.lit(tasks)))), "links"
    )
    large = saved(sizes.where(F.col("docs") > NODE_DOCS), "large-clusters")
    if large.isEmpty():
        return links
    # A large cluster is dealt out to nodes.  All nodes also get the same few
    # pivots, which joins most of a group of copies at once; what is then
    # outside the largest group is compared with every node.
    nodes = lambda n: F.ceil(n / F.lit(NODE_DOCS)).cast("int")
    order = F.xxhash64("doc_id")
    big = sets.join(large, "cluster").withColumn("node", F.pmod(order, nodes(F.col("docs"))))
    is_pivot = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("pivot")), F.greatest(F.lit(1), F.floor(F.col("docs") / PIVOTS))) == 0
    all_of = lambda n: F.explode(F.sequence(F.lit(0), nodes(n) - 1).cast("array<bigint>"))
    dealt = big.where(~is_pivot).unionByName(big.where(is_pivot).withColumn("node", all_of(F.col("docs"))))
    first = saved(compare(dealt.withColumn("task", F.xxhash64("cluster", "node"))), "links")
    groups = components(first)
    big = big.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    counted = big.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("others")
    )
    big = big.join(saved(largest.where("others > 0"), "largest"), "cluster")
    others = big.where("component != largest").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), nodes(F.col("others"))))
    left = others.withColumn("node", all_of(F.col("docs")))
    right = big.withColumn("part", all_of(F.col("others")))
    pairs = left.unionByName(right).dropDuplicates(["cluster", "part", "node", "doc_id"])
    rest = compare(pairs.withColumn("task", F.xxhash64("cluster", "part", "node")))
    return links.unionByName(first).unionByName(saved(rest, "links"))


def shingle_groups(docs: DataFrame, size: int = SHINGLE_WORDS, share: tuple[int, int] = SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are lower-cased (A-Z) runs of characters other than blanks.  A text
    with fewer than ``size`` words is one shingle; a null or wordless text has
    none and stays alone.  Documents link when their sets share at least
    ``share`` of their union, and ``component_id`` is the smallest ``doc_id``
    that links reach.  Rows without a ``doc_id`` are left out, rows that
    repeat one are compared each and returned each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = saved(
        docs.mapInArrow(
            _signatures(size), "doc_id long, n_shingles long, mark long, mark2 long, bands array<long>"
        ),
        "shingle-signatures",
    )
    same = ["n_shingles", "mark", "mark2"]
    kinds = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    kinds = saved(kinds, "shingle-kinds")
    # Dealt by key once; the aggregate and the join below both use that shuffle.
    keys = kinds.select(F.col("first_id").alias("a"), F.explode("bands").alias("key")).repartition("key")
    hubs = keys.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    clusters = components(keys.join(hubs, "key").select("a", "b"))
    members = docs.join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    sets = members.mapInArrow(_sets(size), "doc_id long, cluster long, tokens binary").dropDuplicates(["doc_id"])
    groups = components(_cluster_links(sets, share))
    found = kinds.drop("bands").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    found = found.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return signed.drop("bands").join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
