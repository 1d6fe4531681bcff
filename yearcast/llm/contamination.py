"""Find benchmark text inside documents, in DataFrame expressions only.

Every run of ten words of a benchmark item is a window; an item with fewer
words is one window.  The hashes of all runs of three words in the windows, called
anchors, are marked in a bit table that is sent to the tasks inside the plan; it has
a largest size, whatever the benchmark's.  A window of ten words holds eight
anchors, so looking up every eighth place of a document meets each window once.
Only the few places around marked ones that pass are compared word by word with
the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.store import saved

WINDOW_WORDS = 10
ANCHOR_WORDS = 3
#: Size of the largest table of marked hashes as a power of two, in bits.
MAX_BITS = 24
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, NOT_WORD), lambda w: w != "")


def _exact_words(text: Column) -> Column:
    """Words with A-Z, and no other letters, in lower case."""
    return _words(F.translate(text, UPPER, LOWER))


def _lower(text: Column) -> Column:
    """Lower case that is the same for a word alone and inside a text: sigma has one form, also at a word's end."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, length, gram`` for each window, and hashes of its first words as ``anchors``.

    A window's later anchors are the first ones of the next windows; an item's last window lists all of its own.
    """
    items = benchmark.where("text is not null").select("item_id", _exact_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.lit(size), F.size("words")))
    items = items.withColumn("last", F.size("words") - F.col("length") + 1)
    starts = items.withColumn("at", F.explode(F.sequence(F.lit(1), "last")))
    anchor_words = F.least("length", F.lit(ANCHOR_WORDS))
    last_anchor = F.when(F.col("at") < F.col("last"), F.col("at")).otherwise(F.size("words") - anchor_words + 1)
    anchor = lambda at: F.xxhash64(F.transform(F.slice("words", at, anchor_words), _lower))
    return starts.select(
        "item_id",
        "length",
        F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("gram"),
        F.transform(F.sequence("at", last_anchor), anchor).alias("anchors"),
    ).distinct()


def _marked_anchors(windows: DataFrame) -> tuple[Column, int]:
    """A bit table of the windows' anchors as a constant array of 64-bit numbers, and its size in bits."""
    anchors = windows.select(F.explode("anchors").alias("anchor")).distinct()
    bits = 1 << min(max((64 * anchors.count()).bit_length(), 12), MAX_BITS)
    place = F.pmod("anchor", F.lit(bits))
    marked = anchors.select(F.floor(place / 64).cast("int").alias("at"), (place % 64).cast("int").alias("bit"))
    marked = marked.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    table = [0] * (bits // 64)
    for row in marked.collect():  # at most one row for each number of the table
        table[row["at"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), bits


def _starts(table: Column, bits: int, lengths: list[int]) -> Column:
    """Places ``(at, length)`` in the array ``low`` where a window may begin."""

    def of(length: int) -> Column:
        words = min(length, ANCHOR_WORDS)
        step = length - words + 1  # anchors in a window

        def marked(at: Column) -> Column:
            place = F.pmod(F.xxhash64(F.slice("low", at, words)), F.lit(bits))
            return F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1

        def may_begin(at: Column) -> Column:
            return (at + length - 1 <= F.size("low")) & marked(at) & marked(at + step - 1)

        met = F.filter(F.sequence(F.lit(1), F.greatest(F.size("low"), F.lit(1)), F.lit(step)), marked)
        around = F.flatten(F.transform(met, lambda at: F.sequence(F.greatest(at - step + 1, F.lit(1)), at)))
        return F.transform(F.filter(around, may_begin), lambda at: F.struct(at.alias("at"), F.lit(length).alias("length")))

    return F.concat(*map(of, lengths))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window, ``items`` lists the ids of the items with such windows.  Null texts
    have no words, wordless items no windows.  Rows that share a ``doc_id``
    are reported together, with the longest text's ``n_words``; columns other than the ids and texts are ignored.
    """
    windows = saved(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    low = _words(_lower(F.coalesce("text", F.lit(""))))
    split = docs.select("doc_id", "text", low.alias("low"))
    if not lengths:
        return split.groupBy("doc_id").agg(
            F.max(F.size("low")).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"),
            F.array().cast(windows.select(F.array("item_id")).schema[0].dataType).alias("items"),
        )
    places = split.select("doc_id", "text", F.size("low").alias("n_words"), _starts(*_marked_anchors(windows), lengths).alias("places"))
    gram = lambda words: F.transform(
        "places",
        lambda p: F.struct(p["at"].alias("at"), p["length"].alias("length"), F.array_join(F.slice(words, p["at"], p["length"]), " ").alias("gram")),
    )
    exact = F.transform(F.array(_exact_words(F.col("text"))), gram)[0]
    checked = places.select("doc_id", "n_words", F.explode_outer(F.when(F.size("places") > 0, exact)).alias("place")).select(
        "doc_id", "n_words", "place.*"
    )
    known = windows.groupBy("length", "gram").agg(F.collect_set("item_id").alias("items"))
    # A text without places gets a key of its own that no window has: null keys would all meet in one task.
    keyed = checked.fillna(0, ["length"]).withColumn("gram", F.coalesce("gram", F.col("doc_id").cast("string")))
    hits = keyed.join(known, ["length", "gram"], "left")
    place = F.when(F.col("items").isNotNull(), F.struct("at", "length"))
    found = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(place).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
