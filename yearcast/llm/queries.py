"""The text-collection jobs over the tables of a folder, with production settings."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm.contamination import find_benchmark_text
from yearcast.llm.hard_negatives import hard_negatives
from yearcast.llm.kneser_ney import score_texts, train_pair_model
from yearcast.llm.near_duplicates import shingle_groups
from yearcast.llm.personal_data import BASE_KINDS, find_personal_data, fit_field
from yearcast.llm.phrases import collocations
from yearcast.llm.piece_encoding import encode_pieces, with_decoded
from yearcast.llm.quality_rules import judge_quality
from yearcast.llm.suffix_levels import repeated_bytes
from yearcast.llm.token_store import read_token_store, write_token_store
from yearcast.llm.toxicity import fit_toxicity, score_toxicity
from yearcast.llm.url_trust import Rule, judge_urls
from yearcast.session import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_groups(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items it comes from."""
    found = find_benchmark_text(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    named = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return judge_quality(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    found = repeated_bytes(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")


def _id_part(modulus: int) -> Column:
    """A fixed share of documents by their id: its CRC-32 as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model that has not seen one in seven."""
    docs = read_table(spark, root, "documents")
    model = train_pair_model(docs.where(_id_part(7) != 2))
    return score_texts(docs, model).select(
        "doc_id",
        (_id_part(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents by a classifier that has not seen one in four."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(_id_part(4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (_id_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic"
    )


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as coded token ids and describe each as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = read_token_store(spark, write_token_store(read_table(spark, root, "documents"), tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            checks = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch["doc_id"], batch["start"], pa.array(bounds[1:].astype("int64") - bounds[:-1]), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def piece_encoding(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, and the length and checksum of the text they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_decoded(encode_pieces(read_table(spark, root, "documents"), model), model)


def anchor_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, with one label in seven moved on to test the search on mixed labels."""
    rows = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in each document, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, fit_field(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def common_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stick together best."""
    return collocations(read_table(spark, root, "documents"))
