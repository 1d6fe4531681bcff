"""Cleans a document table for training a language model, and encodes what is left.

Every stage takes and returns the columns of its documents, whatever else they
hold; only the last returns piece ids.  Rows without a ``doc_id`` are dropped by
the first stage, as are null, empty and very short texts.  A row that is
stored more than once stays once from the second stage on.  An empty table
gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm.contamination import find_benchmark_text
from yearcast.llm.near_duplicates import shingle_groups
from yearcast.llm.piece_encoding import encode_pieces
from yearcast.llm.quality_rules import judge_quality
from yearcast.llm.store import saved
from yearcast.llm.suffix_levels import BYTES, WORDS, cut_repeats
from yearcast.session import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, once if its row is repeated."""
    firsts = shingle_groups(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("times"))
    firsts = saved(firsts, "group-firsts")
    repeated = firsts.where("times > 1")
    if repeated.isEmpty():
        return docs.join(firsts, "doc_id", "left_semi")
    copies = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(firsts.where("times = 1"), "doc_id", "left_semi").unionByName(copies)


def repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of over 50 words or 400 bytes that occur more than once; those with no word left go."""
    left = cut_repeats(docs, (BYTES, WORDS)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark text."""
    found = find_benchmark_text(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.where("n_hit = 0").select("doc_id"), "doc_id", "left_semi")


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining texts as piece ids of the model in the folder ``TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
