"""An interpolated modified Kneser-Ney model of word pairs, and text scores under it.

Counting runs in Spark over packed arrays.  The model is a folder of sorted
arrays that workers map into memory: the hashes of all words with their
counts, the keys of all pairs with theirs, and what each first word is
followed by.  A word's number is its place among the sorted hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.array_files import read_array, write_array
from yearcast.llm.hashing import Texts, hashed_texts
from yearcast.llm.store import saved
from yearcast.session import new_work_dir

END = np.uint64(0x5851F42D4C957F2D)
HELD_KEYS = 4_000_000
PACKED = "shard int, keys binary, counts binary"


def tokens_with_end(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All words with one end token after each text, and the texts' bounds."""
    return np.insert(texts.words, texts.bounds[1:], END), texts.bounds + np.arange(len(texts.bounds))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(shard_of: Callable[[np.ndarray], np.ndarray], keys: list, counts: list) -> pa.RecordBatch:
    keys, counts = _merged(keys, counts)
    shards = shard_of(keys)
    order = np.argsort(shards, kind="stable")
    keys, counts, shards = keys[order], counts[order].astype(np.uint32), shards[order]
    names, at = np.unique(shards, return_index=True)
    at = [*at.tolist(), len(keys)]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), cut(keys), cut(counts)], ["shard", "keys", "counts"])


def _counter(shard_of, keys_of: Callable[[Texts], np.ndarray]):
    """Count keys of texts, handing on sorted packs whenever ``HELD_KEYS`` are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for texts in hashed_texts(batch["text"]):
                found, n = np.unique(keys_of(texts), return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held >= HELD_KEYS:
                    yield _packed(shard_of, keys, counts)
                    keys, counts, held = [], [], 0
        if keys:
            yield _packed(shard_of, keys, counts)

    return run


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _merged([np.frombuffer(k, np.uint64) for k in rows["keys"]], [np.frombuffer(c, np.uint32).astype(np.int64) for c in rows["counts"]])


def _times(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more.

    Falls back to the usual constants where a small corpus has no such counts.
    """
    n1, n2, n3, n4 = (float(t) for t in times)
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


class Vocabulary:
    """Sorted word hashes in ``len(sizes)`` files by leading bits; absent words have number -1."""

    def __init__(self, folder: str, sizes: list[int]):
        self.parts = [read_array(folder, f"words-{k}", np.uint64) for k in range(len(sizes))]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.shift = np.uint64(64 - (len(sizes) - 1).bit_length())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """``hashes`` must ascend."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        shards = (hashes >> self.shift).astype(np.int64)
        edges = np.searchsorted(shards, np.arange(len(self.parts) + 1))
        for k, part in enumerate(self.parts):
            asked = hashes[edges[k] : edges[k + 1]]
            if len(asked) and len(part):
                at = np.minimum(np.searchsorted(part, asked), len(part) - 1)
                found[edges[k] : edges[k + 1]] = np.where(part[at] == asked, at + self.offsets[k], -1)
        return found


@dataclass(frozen=True)
class PairModel:
    """Where a model's arrays lie, and the few numbers that complete them."""

    folder: str
    sizes: tuple[int, ...]
    tokens: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    pair_kinds: int
    left_over: float

    @property
    def words(self) -> int:
        return sum(self.sizes)


@lru_cache(maxsize=2)
def _vocabulary(folder: str, sizes: tuple[int, ...]) -> Vocabulary:
    return Vocabulary(folder, list(sizes))


def _pair_keys(folder: str, sizes: tuple[int, ...]):
    def keys(texts: Texts) -> np.ndarray:
        tokens, bounds = tokens_with_end(texts)
        distinct, which = np.unique(tokens, return_inverse=True)
        numbers = _vocabulary(folder, sizes).numbers(distinct)[which]
        return _pairs(numbers, bounds, sum(sizes))[0]

    return keys


def _pairs(numbers: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each token with the one before it (``start`` for the first), and those before."""
    before = np.concatenate([[start], numbers[:-1]]) if len(numbers) else numbers
    before[bounds[:-1]] = start
    return (before.astype(np.uint64) << np.uint64(32)) | (numbers.astype(np.uint64) & np.uint64(0xFFFFFFFF)), before


def train_pair_model(docs: DataFrame) -> PairModel:
    """Count all words and word pairs of ``docs.text`` and store the model.

    Words are lower-cased (A-Z) runs of non-blanks; each text ends with an end
    token and its first word follows a start mark.  Null texts count as empty.
    A task holds the pairs of some first words, at most one for each distinct
    word that follows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pair-model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    bits = max(5, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    shards = 1 << bits
    texts = docs.select("text")

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _unpacked(rows)
        k = int(rows["shard"].iloc[0])
        write_array(folder, f"words-{k}", keys)
        write_array(folder, f"word-counts-{k}", counts)
        return pd.DataFrame({"shard": [k], "words": [len(keys)], "tokens": [int(counts.sum())]})

    by_word = texts.mapInArrow(_counter(lambda k: k >> np.uint64(64 - bits), lambda t: tokens_with_end(t)[0]), PACKED)
    stored = by_word.groupBy("shard").applyInPandas(store_words, "shard int, words long, tokens long").collect()
    sizes = [0] * shards
    for row in stored:
        sizes[row["shard"]] = row["words"]
    sizes = tuple(sizes)
    if sum(sizes) >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")
    for k in range(shards):
        if not sizes[k]:
            for name in ("words", "word-counts", "followers"):
                write_array(folder, f"{name}-{k}", np.zeros(0, np.int64))
    offsets = np.concatenate([[0], np.cumsum(sizes)])

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _unpacked(rows)
        k = int(rows["shard"].iloc[0])
        write_array(folder, f"pairs-{k}", keys)
        write_array(folder, f"pair-counts-{k}", counts.astype(np.uint32))
        first = keys >> np.uint64(32)
        at = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        write_array(folder, f"contexts-{k}", first[at])
        sums = [np.add.reduceat(x.astype(np.int64), at) for x in (counts, counts == 1, counts == 2, counts > 2)]
        write_array(folder, f"context-counts-{k}", np.stack(sums, axis=1))
        second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        shard = np.searchsorted(offsets, second, side="right") - 1
        names, cut = np.unique(shard, return_index=True)
        cut = [*cut.tolist(), len(second)]
        blobs = lambda v: [v[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]
        return pd.DataFrame({"shard": names, "keys": blobs(second), "counts": blobs(before.astype(np.uint32)), "times": [_times(counts)] + [[0] * 4] * (len(names) - 1)})

    # A first word's pairs go to one shard, dealt out by a hash of its number.
    by_first = texts.mapInArrow(_counter(_pair_shard(shards), _pair_keys(folder, sizes)), PACKED)
    followers = by_first.groupBy("shard").applyInPandas(store_pairs, f"{PACKED}, times array<long>")
    followers = saved(followers, "followers")
    existing = _stored_shards(folder, shards)
    for k in set(range(shards)) - existing:
        for name in ("pairs", "pair-counts", "contexts", "context-counts"):
            write_array(folder, f"{name}-{k}", np.zeros(0, np.int64))
    pair_times = np.array([followers.agg(*[F.sum(F.col("times")[i]) for i in range(4)]).first()], dtype=float)[0]

    def store_followers(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _unpacked(rows)
        k = int(rows["shard"].iloc[0])
        dense = np.zeros(sizes[k], dtype=np.int64)
        dense[keys.astype(np.int64) - offsets[k]] = counts
        write_array(folder, f"followers-{k}", dense)
        return pd.DataFrame({"times": [_times(dense)], "three": [int((dense > 2).sum())], "total": [int(dense.sum())]})

    found = followers.groupBy("shard").applyInPandas(store_followers, "times array<long>, three long, total long").collect()
    times = np.sum([r["times"] for r in found], axis=0) if found else np.zeros(4)
    cut, total = discounts(times), sum(r["total"] for r in found)
    left_over = cut[1] * times[0] + cut[2] * times[1] + cut[3] * sum(r["three"] for r in found) if found else 0.0
    return PairModel(folder, sizes, sum(r["tokens"] for r in stored), tuple(discounts(np.nan_to_num(pair_times))), tuple(cut), total, float(left_over))


def _stored_shards(folder: str, shards: int) -> set[int]:
    """Shards whose pairs are stored."""
    system, path = fs.FileSystem.from_uri(folder)
    infos = system.get_file_info([f"{path}/pairs-{k}" for k in range(shards)])
    return {k for k, info in enumerate(infos) if info.type != fs.FileType.NotFound}


def _pair_shard(shards: int):
    return lambda keys: (((keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shards)


class _Scorer:
    def __init__(self, model: PairModel):
        self.model, self.vocabulary = model, _vocabulary(model.folder, model.sizes)
        read = lambda name, kind: [read_array(model.folder, f"{name}-{k}", kind) for k in range(len(model.sizes))]
        self.word_counts, self.followers = read("word-counts", np.int64), read("followers", np.int64)
        self.pairs, self.pair_counts = read("pairs", np.uint64), read("pair-counts", np.uint32)
        self.contexts = read("contexts", np.uint64)
        self.context_counts = [x.reshape(-1, 4) for x in read("context-counts", np.int64)]
        self.shard_of = _pair_shard(len(model.sizes))

    def _by_number(self, arrays: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        """Values of ascending word numbers; 0 for -1."""
        out = np.zeros(len(numbers), dtype=np.int64)
        edges = np.searchsorted(numbers, self.vocabulary.offsets)
        for k, array in enumerate(arrays):
            if edges[k + 1] > edges[k]:
                out[edges[k] : edges[k + 1]] = array[numbers[edges[k] : edges[k + 1]] - self.vocabulary.offsets[k]]
        return out

    def _by_key(self, names: list[np.ndarray], values: list[np.ndarray], keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Values of keys that ascend within each shard; 0 for absent ones."""
        out = np.zeros((len(keys), *values[0].shape[1:]), dtype=np.int64)
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange(len(names) + 1))
        for k, known in enumerate(names):
            asked = order[edges[k] : edges[k + 1]]
            if len(asked) and len(known):
                at = np.minimum(np.searchsorted(known, keys[asked]), len(known) - 1)
                there = known[at] == keys[asked]
                out[asked[there]] = values[k][at[there]]
        return out

    def score(self, texts: Texts) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by single words, and by the model."""
        m = self.model
        tokens, bounds = tokens_with_end(texts)
        distinct, which = np.unique(tokens, return_inverse=True)
        numbers = self.vocabulary.numbers(distinct)
        known = numbers >= 0
        count, before = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        count[known] = self._by_number(self.word_counts, numbers[known])
        before[known] = self._by_number(self.followers, numbers[known])
        single = np.log10((count + 1) / (m.tokens + m.words + 1))
        cut = np.array(m.word_discounts)[np.minimum(before, 3)]
        lower = (before - cut + m.left_over / (m.words + 1)) / m.pair_kinds if m.pair_kinds else np.full(len(distinct), 1 / (m.words + 1))
        keys, first = _pairs(numbers[which], bounds, m.words)
        keys[(first < 0) | (numbers[which] < 0)] = np.uint64(0xFFFFFFFFFFFFFFFF)
        pair, of_pair = np.unique(keys, return_inverse=True)
        seen = self._by_key(self.pairs, self.pair_counts, pair, self.shard_of(pair))[of_pair]
        context, of_context = np.unique(first, return_inverse=True)
        context = context.astype(np.uint64)
        order = np.argsort(context, kind="stable")
        sums = np.zeros((len(context), 4), np.int64)
        sums[order] = self._by_key(self.contexts, self.context_counts, context[order], self.shard_of(context[order] << np.uint64(32)))
        total, *kinds = sums[of_context].T
        cuts = np.array(m.pair_discounts)
        spare = sum(d * k for d, k in zip(cuts[1:], kinds))
        known_context = total > 0
        total = np.maximum(total, 1)
        direct = (seen - cuts[np.minimum(seen, 3)]) / total
        model = np.log10(np.where(known_context, direct + spare / total * lower[which], lower[which]))
        sums = [np.add.reduceat(v, bounds[:-1]) for v in (known[which].astype(np.int64), single[which], model)]
        return [np.diff(bounds), *sums]


@lru_cache(maxsize=1)
def _scorer(model: PairModel) -> _Scorer:
    return _Scorer(model)


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every document.

    ``score`` is the text's log10 probability under the model, ``base_score``
    that of its single words with add-one smoothing.  A null or empty text is
    its end token alone.  The perplexity is ``10 ** (-score / n_tokens)``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for texts in hashed_texts(batch["text"]):
                ids = batch["doc_id"].slice(texts.first, len(texts.bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, scorer.score(texts))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
