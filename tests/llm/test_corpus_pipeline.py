"""The stages of the corpus pipeline, one after the other, over small made-up rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.samples import SCHEMA, prose, rows, with_clashing_columns


def test_a_document_stored_twice_stays_once(spark):
    rows = [(1, prose(1, 120), "en"), (2, prose(2, 120), "en"), (3, prose(3, 120), "en")]
    docs = spark.createDataFrame([*rows, rows[1], rows[1], (4, rows[2][1], "en")], SCHEMA)
    docs = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2, 3]
    left = corpus_pipeline.repeated_text(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(i, text) for i, text, _ in rows]


def test_repeats_of_over_fifty_words_go_and_shorter_ones_stay(spark):
    cut, kept = " ".join(prose(50, 51).split(" ")), " ".join(prose(60, 50).split(" "))
    assert len(cut) < 400
    around = [[prose(10 * k + part, 40) + f" edge{k}{part}" for part in range(3)] for k in range(2)]
    texts = [f"{a}\n{cut}\nnext{k} {b} {kept} then{k} {c}" for k, (a, b, c) in enumerate(around)]
    docs = spark.createDataFrame([*((k, text, "en") for k, text in enumerate(texts)), (5, cut + "\n", "en")], SCHEMA)
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, docs, "").collect()}
    assert left == {k: text.replace(cut, "") for k, text in enumerate(texts)}


LEAK = "seventeen violet kettles whistle above the old harbour while nobody listens"


def good(seed: int, extra: str = "") -> str:
    """Prose made up for the test that the quality rules keep."""
    return f"{prose(seed, 120)}. {extra}".strip()


def written(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    items = [("q1", LEAK), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_run_keeps_clean_documents_and_drops_copies_leaks_and_junk(spark, scratch_dir):
    clean = {k: good(k) for k in (1, 2, 3)}
    made = [*clean.items(), (1, clean[1]), (7, clean[2]), (8, good(8, LEAK)), (9, "# # #"), (10, None), (11, ""), (None, good(12))]
    docs = with_clashing_columns(spark.createDataFrame([(k, t, "en") for k, t in made], SCHEMA))
    got = corpus_pipeline.run(spark, written(spark, f"{scratch_dir}/tables", docs)).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 2, 3]


def test_run_on_an_empty_table(spark, scratch_dir):
    root = written(spark, f"{scratch_dir}/tables", spark.createDataFrame([], SCHEMA))
    assert corpus_pipeline.run(spark, root).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_returns_the_columns_of_its_documents(spark, scratch_dir, name, stage):
    docs = with_clashing_columns(spark.createDataFrame(rows(), SCHEMA).selectExpr("*", "length(text) + 0L as n_chars"))
    root = written(spark, f"{scratch_dir}/tables", docs)
    left = stage(spark, docs, root)
    assert sorted(left.columns) == sorted(docs.columns)
    ids = [r["doc_id"] for r in left.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r[0] for r in rows()}
