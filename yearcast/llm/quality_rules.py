"""Quality rules on whole texts, in DataFrame expressions only.

``text_profile`` counts words, symbols, repeated lines and repeated word
windows, and keeps two histograms per text: character classes and the common
words of its language.  ``judge_quality`` compares both with the average
histogram of the language by Jensen-Shannon distance (0: alike, 1: nothing in
common).  Texts too short for a steady histogram are not compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.store import saved

BLANKS = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
GUARD_WORDS = 50
MAX_CHAR_DISTANCE = 0.27
#: A text of n words may be as far as sqrt(WORD_DRIFT ** 2 + WORD_CHANCE ** 2 / n) from the common words
#: of its language: texts differ a little by subject, and short ones by chance as well.
WORD_DRIFT, WORD_CHANCE = 0.16, 2.0
SYMBOLS = r"[#*$%&|<>]+"
CHAR_CLASSES = ["[a-z]+", "[A-Z]+", "[0-9]+", r"[\x00-\x20]+", SYMBOLS, r"[^\x00-\x7F]+"]
#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ["das", "den", "der", "die", "ein", "eine", "für", "in", "ist", "mit", "nicht", "sich", "und", "von", "zu"],
    "en": ["and", "are", "as", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "with"],
    "es": ["con", "de", "del", "el", "en", "es", "la", "las", "los", "para", "por", "que", "se", "un", "una", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une"],
}


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _chars_in(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _covered(starts: Column) -> Column:
    """Positions covered by windows that begin at the ascending ``starts``."""
    gap = lambda x, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(REPEAT_WINDOW)))
    return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, x: total + x)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""

    def starts(ranked: Column) -> Column:
        again = lambda x, k: F.get(ranked, k - 1)["hash"].eqNullSafe(x["hash"]) | F.get(ranked, k + 1)["hash"].eqNullSafe(x["hash"])
        return F.sort_array(F.transform(F.filter(ranked, again), lambda x: x["at"]))

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = _bind(_bind(ranked, starts), _covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(repeated)


def _common_counts(words: Column, lang: Column) -> Column:
    """How often each common word of the text's language occurs; null for other languages."""

    def counts(known: list[str]) -> Column:
        common = F.array(*[F.lit(w) for w in known])
        hits = F.filter(F.transform(words, F.lower), lambda w: w.isin(known))
        return _bind(hits, lambda h: F.transform(common, lambda c: F.size(F.filter(h, lambda w: w == c))))

    cases = [(lang == code, counts(known)) for code, known in COMMON_WORDS.items()]
    return reduce(lambda chain, case: chain.when(*case), cases[1:], F.when(*cases[0]))


def text_profile(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text: one row per row of ``docs``.

    A word is a run of characters other than blanks.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside eight-word windows found at least twice in the text.  A null text
    counts as empty; columns other than ``doc_id, text, lang`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text")).withColumn(
        "words", F.filter(F.split("text", BLANKS), lambda w: w != "")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(F.length("text"), *[_chars_in(F.col("text"), p) for p in CHAR_CLASSES]).alias("chars"),
        _common_counts(F.col("words"), F.col("lang")).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.size("hashes") - REPEAT_WINDOW + 1
    windows = F.when(
        last > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice("hashes", i, REPEAT_WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    classes = len(CHAR_CLASSES)
    inside = F.aggregate(F.slice("chars", 2, classes), F.lit(0), lambda a, b: a + b)
    return counted.withColumn("windows", windows).select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        F.col("chars")[1 + CHAR_CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"),
        "n_dup_lines",
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.concat(F.slice("chars", 2, classes), F.array(F.col("chars")[0] - inside)).alias("chars"),
        F.concat("common", F.array(F.col("n_words").cast("int") - F.aggregate("common", F.lit(0), lambda a, b: a + b))).alias(
            "common"
        ),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _bind(total, lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def max_word_distance(n_words: Column) -> Column:
    """How far a text of ``n_words`` words may be from the common words of its language."""
    return F.sqrt(F.lit(WORD_DRIFT**2) + F.lit(WORD_CHANCE**2) / n_words)


def judge_quality(docs: DataFrame) -> DataFrame:
    """The profile of every text with ``base_failed``, the two distances and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them repeated.
    ``kept`` is false for those and for texts of at least 50 words that are
    further from their language than ``MAX_CHAR_DISTANCE`` by characters or
    than ``max_word_distance`` by common words.  Rows without a language are compared by the
    characters of all such rows; languages without a word list by characters.
    """
    profile = saved(text_profile(docs), "text-profile")
    sums = lambda name, n: F.array(*[F.coalesce(F.sum(F.col(name)[i]), F.lit(0)).cast("double") for i in range(n)])
    widest = max(map(len, COMMON_WORDS.values())) + 1
    reference = profile.withColumn("common", F.concat("common", F.array_repeat(F.lit(0), widest))).groupBy("lang").agg(
        sums("chars", len(CHAR_CLASSES) + 1).alias("lang_chars"), sums("common", widest).alias("lang_common")
    )
    reference = reference.withColumnRenamed("lang", "of_lang")
    pad = lambda c: F.slice(F.concat(c, F.array_repeat(F.lit(0), widest)), 1, widest)
    long_enough = F.col("n_words") >= GUARD_WORDS
    joined = profile.join(reference, profile["lang"].eqNullSafe(reference["of_lang"]))
    measured = joined.select(
        *[c for c in profile.columns if c not in ("chars", "common")],
        F.when(long_enough, js_distance(_shares(F.col("chars")), _shares(F.col("lang_chars")))).alias("char_distance"),
        F.when(long_enough, js_distance(_shares(pad(F.col("common"))), _shares(F.col("lang_common")))).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strange = F.coalesce(F.col("char_distance") > MAX_CHAR_DISTANCE, F.lit(False)) | F.coalesce(
        F.col("word_distance") > max_word_distance(F.col("n_words")), F.lit(False)
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~strange)
