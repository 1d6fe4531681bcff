"""Word phrases that stick together, mined exactly by sampling first (Toivonen's method).

A phrase is a run of words within a piece of text between punctuation marks.
Phrases that are common in a sample of the documents are proposed.  A pass over
all documents then counts the proposed phrases and their negative border
exactly: every phrase whose parts without the first and without the last word
were both proposed.  When a border phrase turns out to be common, phrases that
hold it were not counted yet.  Another pass counts those, and all that may be
common if they are, so that the border is closed.  The result does not depend on the sample; a poor sample only
costs further passes.

Phrases are counted by a 64-bit hash of language and words.  Which hashes were
proposed is kept in bit tables of at most ``MAX_BITS`` bits on shared storage.
A wrong bit only makes a pass count more than it needs to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.array_files import read_array, write_array
from yearcast.llm.hashing import BASE, mix, span_hashes, text_bytes
from yearcast.llm.store import saved
from yearcast.session import new_work_dir

NO_LANGUAGE = "und"
SAMPLE_SHARE = 16
HELD_ROWS = 200_000
MAX_BITS = 30
SEGMENT_BITS = 22

#: Keys leave their three lowest bits free for the number of words.
KEY = ~np.uint64(7)

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class PieceWords:
    """The words of some rows: where they are, their piece, their hash with the language, and the language's number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray
    language: np.ndarray
    languages: list[str]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For sizes from 1: the key of the words from each word on, and whether they lie in one piece."""
        key, whole = self.hashes, np.ones(len(self.hashes), dtype=bool)
        yield 1, key, whole
        for size in range(2, longest + 1):
            key = np.append(joined_key(key[:-1], key[1:]), key[-1:])
            last = len(key) - size + 1
            whole = np.zeros(len(key), dtype=bool)
            whole[: max(last, 0)] = self.piece[: max(last, 0)] == self.piece[size - 1 :]
            yield size, key, whole

    def phrase(self, first: int, size: int) -> str:
        words = zip(self.starts[first : first + size].tolist(), self.ends[first : first + size].tolist())
        return b" ".join(self.data[a:b].tobytes() for a, b in words).decode()


def joined_key(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of its parts without the last and without the first word."""
    return mix(head * np.uint64(BASE) + tail) & KEY


def language_key(lang: str) -> int:
    """The key of the empty phrase of a language, which occurs once for each word."""
    name = np.frombuffer(lang.encode(), np.uint8)
    return int((span_hashes(_BYTE_VALUES[name], np.array([0]), np.array([len(name)])) & KEY)[0])


def piece_words(batch: pa.RecordBatch) -> Iterator[PieceWords]:
    """The words of the columns ``text`` and ``lang``, a run of rows at a time."""
    langs = batch["lang"].fill_null(NO_LANGUAGE).dictionary_encode()
    names = langs.dictionary.to_pylist()
    of_row = langs.indices.to_numpy()
    seeds = np.array([language_key(name) for name in names], dtype=np.uint64)
    for first, data, offsets in text_bytes(batch["text"]):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_GAP[data]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = stops[cuts] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        row = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts] + row
        language = of_row[first + row]
        hashes = mix(span_hashes(_BYTE_VALUES[data], starts, ends) * np.uint64(BASE) + seeds[language]) & KEY
        yield PieceWords(data, starts, ends, piece, hashes, language, names)


def _tables(folders: Sequence[str]) -> list[np.ndarray]:
    return [_table(folder) for folder in folders]


@lru_cache(maxsize=6)
def _table(folder: str) -> np.ndarray:
    """The bit table in ``folder``; the folder's name ends in its size as a power of two."""
    bits = int(folder.rsplit("-", 1)[1])
    table = np.zeros(1 << (bits - 3), dtype=np.uint8)
    step = min(len(table), 1 << (SEGMENT_BITS - 3))
    for k in range(len(table) // step):
        part = read_array(folder, str(k), np.uint8)
        table[k * step : k * step + len(part)] = part
    return table


def _marked(keys: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Which keys any of the tables has."""
    found = np.zeros(len(keys), dtype=bool)
    turned = (keys >> np.uint64(32)) | (keys << np.uint64(32))
    for table in tables:
        free = np.uint64(64 - 3 - (len(table).bit_length() - 1))
        bits = [table[k >> free >> np.uint64(3)] >> (k >> free & np.uint64(7)).astype(np.uint8) for k in (keys, turned)]
        found |= bits[0] & bits[1] & 1 == 1
    return found


def write_key_table(keys: DataFrame, rows: int) -> str:
    """Mark every ``key`` by two bits of a new table, which has 64 or more a key up to the largest size."""
    bits = min(max(int(64 * rows).bit_length(), 16), MAX_BITS)
    folder = f"{new_work_dir(keys.sparkSession, 'phrase-keys')}-{bits}"
    segment = min(bits, SEGMENT_BITS)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        at = group["place"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
        part = np.zeros(1 << segment, dtype=bool)
        part[(at & np.uint64((1 << segment) - 1)).astype(np.int64)] = True
        write_array(folder, str(int(at[0]) >> segment), np.packbits(part, bitorder="little"))
        return pd.DataFrame({"n": [len(group)]})

    turned = F.shiftrightunsigned("key", 32).bitwiseOR(F.shiftleft("key", 32))
    places = keys.select(F.explode(F.array("key", turned)).alias("place"))
    shard = F.shiftrightunsigned("place", 64 - bits + segment) if bits > segment else F.lit(0)
    places.groupBy(shard.alias("shard")).applyInPandas(write, "n long").agg(F.sum("n")).collect()
    return folder


def _summed(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of key arrays and the sums of their counts."""
    values, counts = np.concatenate(values, axis=1), np.concatenate(counts)
    order = np.lexsort(values) if len(values) > 1 else np.argsort(values[0])
    values, counts = values[:, order], counts[order]
    if not len(order):
        return values, counts
    first = np.flatnonzero(np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)]))
    return values[:, first], np.add.reduceat(counts, first)


def sample_counts(docs: DataFrame, longest: int) -> DataFrame:
    """``key, n`` of all phrases shorter than ``longest`` words; the longest are no part of others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in piece_words(batch):
                keys = [key[whole] for _, key, whole in words.phrases(longest - 1)]
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    counted = docs.select("text", "lang").mapInArrow(run, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def border_counts(docs: DataFrame, longest: int, before: list[str], now: list[str]) -> DataFrame:
    """``head, tail, n`` of all phrases that may be common given the phrases marked ``now``, unless counted ``before``.

    A phrase may be common if both next shorter parts are marked, or may be
    common and are counted in this pass.  The first pass, with nothing marked
    before, counts only phrases with marked parts, every word (with its
    language as head) and the words of each language.  ``tail`` holds the
    number of words in its lowest bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, new = _tables(before), _tables(now)
        pairs, counts = [np.zeros((2, 0), np.uint64)], [np.zeros(0, np.int64)]

        def held() -> pa.RecordBatch:
            """The counts so far, which are then forgotten."""
            (head, tail), n = _summed(pairs, counts)
            del pairs[1:], counts[1:]
            return pa.RecordBatch.from_arrays([pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), pa.array(n)], ["head", "tail", "n"])

        for batch in batches:
            for words in piece_words(batch):
                seeds = np.array([language_key(lang) for lang in words.languages], dtype=np.uint64)
                open_, done = np.zeros((2, len(words.hashes)), dtype=bool)
                shorter = words.hashes
                found = []
                for size, key, whole in words.phrases(longest):
                    if size > 1:
                        fit = whole[:-1] & open_[:-1] & open_[1:] & ~(done[:-1] & done[1:])
                        at = np.flatnonzero(fit)
                        found.append(np.stack([shorter[at], shorter[at + 1] | np.uint64(size)]))
                    elif not before:
                        found.append(np.stack([seeds[words.language], key | np.uint64(1)]))
                        pairs.append(np.stack([seeds, seeds]))
                        counts.append(np.bincount(words.language, minlength=len(seeds)))
                    if size < longest:
                        done = whole & _marked(key, old)
                        open_ = whole & _marked(key, new)
                        if before and size > 1:
                            open_[:-1] |= fit
                    shorter = key
                if found:
                    pair, n = _summed(found, [np.ones(f.shape[1], np.int64) for f in found])
                    pairs.append(pair)
                    counts.append(n)
                if sum(map(len, counts)) >= HELD_ROWS:
                    yield held()
        yield held()

    counted = docs.select("text", "lang").mapInArrow(run, "head long, tail long, n long")
    return counted.groupBy("head", "tail").agg(F.sum("n").alias("n"))


def _with_keys(found: DataFrame, longest: int, folders: list[str]) -> DataFrame:
    """``key, size, head, tail, a``, and whether a phrase that can be part of others was ``missed`` by the tables."""
    names = ["key", "size", "head", "tail", "a", "missed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(folders)
        for batch in batches:
            head, tail = (batch[c].to_numpy().view(np.uint64) for c in ("head", "tail"))
            size, tail = tail & ~KEY, tail & KEY
            key = np.where(size > 1, joined_key(head, tail), tail)
            missed = (size > 0) & (size < longest) & ~_marked(key, tables)
            columns = [*(c.view(np.int64) for c in (key, size, head, tail)), batch["n"], missed]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return found.mapInArrow(run, "key long, size long, head long, tail long, a long, missed boolean")


def _phrase_texts(docs: DataFrame, longest: int, table: str) -> DataFrame:
    """``key, lang, phrase`` of the phrases marked in a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables([table])
        for batch in batches:
            texts: dict[int, tuple[str, str]] = {}
            for words in piece_words(batch):
                for size, key, whole in words.phrases(longest):
                    at = np.flatnonzero(whole & _marked(key, tables))
                    found, first = np.unique(key[at], return_index=True)
                    for k, i in zip(found.view(np.int64).tolist(), at[first].tolist()):
                        if k not in texts:
                            texts[k] = words.languages[words.language[i]], words.phrase(i, size)
            columns = [list(texts), [lang for lang, _ in texts.values()], [phrase for _, phrase in texts.values()]]
            kinds = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["key", "lang", "phrase"])

    return docs.select("text", "lang").mapInArrow(run, "key long, lang string, phrase string").distinct()


def common_counts(docs: DataFrame, support: int, longest: int, sample_share: int) -> DataFrame:
    """Exact counts ``a`` of all phrases of up to ``longest`` words with ``support`` occurrences or more.

    The second pass follows each common phrase that the sample missed to all
    longer phrases that it may lead to, whatever their size, so it closes the border.
    """
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_share)) == 0)
    enough = max(support // (2 * sample_share) + 1, 2)
    proposed = saved(sample_counts(sample, longest).where(F.col("n") >= enough), "phrases-proposed")
    first = [write_key_table(proposed, proposed.count())]
    common = lambda *tables: border_counts(docs, longest, *tables).where(F.col("n") >= support)
    counted = saved(_with_keys(common([], first), longest, first), "phrases-counted")
    missed = counted.where("missed")
    n_missed = missed.count()
    if not n_missed:
        return counted
    tables = [*first, write_key_table(missed, n_missed)]
    return counted.unionByName(saved(_with_keys(common(first, tables), longest, tables), "phrases-counted"))


def _with_part_counts(counted: DataFrame, longest: int) -> DataFrame:
    """Common phrases of two or more words with the counts ``heads`` and ``tails`` of their first and last 1, 2, ... words."""
    shorter = counted.where("size = 1").select("key", F.col("head").alias("language"), F.array("a").alias("heads"), F.array("a").alias("tails"))
    levels = []
    for size in range(2, longest + 1):
        first = shorter.select(F.col("key").alias("head"), "heads", "language")
        last = shorter.select(F.col("key").alias("tail"), "tails")
        level = counted.where(F.col("size") == size).join(first, "head").join(last, "tail")
        level = saved(level.withColumns({c: F.concat(c, F.array("a")) for c in ("heads", "tails")}), "phrases-level")
        levels.append(level)
        shorter = level.select("key", "language", "heads", "tails")
    return reduce(DataFrame.unionByName, levels)


def collocations(
    docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, inside_percent: int = 80, sample_share: int = SAMPLE_SHARE
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language that stick together best.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l``
    and ``r`` times; its score is ``floor(2000000 * a / (l + r))`` at the cut
    where that is least (of equals, after the fewest words).  A phrase is left
    out if ``inside_percent`` of its occurrences or more lie in one longer
    phrase that is common too.  Returns ``lang, rank, phrase, a, l, r, n,
    score``; ``n`` counts the words of the language.  Ties go by ``a``, then
    the phrase's bytes.

    Null texts are empty, a null language is ``und``, and repeated rows count
    each time.  A table without common phrases gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = common_counts(docs, support, longest, sample_share)
    common = _with_part_counts(counted, longest)
    # Products may pass 64 bits, so the scores are computed as decimals.
    cut = lambda k: F.struct(
        F.expr(f"cast(2000000 * cast(a as decimal(19, 0)) div (cast(heads[{k - 1}] as decimal(19, 0)) + tails[size - {k + 1}]) as bigint)").alias("score"),
        F.lit(k).alias("k"), F.col("heads")[k - 1].alias("l"), F.get("tails", F.col("size") - k - 1).alias("r"),
    )
    cuts = F.array_compact(F.array(*[F.when(F.col("size") > k, cut(k)) for k in range(1, longest)]))
    # Of the longer phrases around a phrase, one with a single word more is the most common.
    grown = common.where("size > 2")
    around = grown.select(F.col("head").alias("key"), "a").unionByName(grown.select(F.col("tail").alias("key"), "a"))
    around = around.groupBy("key").agg(F.max("a").alias("longer"))
    apart = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    kept = common.join(around, "key", "left").where(apart).select("key", "language", "a", F.array_min(cuts).alias("cut"))
    kept = kept.select("key", "language", "a", "cut.*", F.pmod(F.xxhash64("key"), F.lit(64)).alias("part"))
    for by in (["language", "part"], ["language"]):
        best = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"))
        kept = kept.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    kept = saved(kept.drop("rank", "part"), "phrases-kept")
    texts = _phrase_texts(docs, longest, write_key_table(kept, kept.count()))
    words = counted.where("size = 0").select(F.col("key").alias("language"), F.col("a").alias("n"))
    named = kept.join(texts, "key").join(words, "language")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return named.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
