"""Operators on text collections against brute-force versions over small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import SCHEMA, TO_LOWER, prose, rows, with_clashing_columns, words
from yearcast.llm import contamination, graph, near_duplicates, suffix_levels, toxicity
from yearcast.llm.contamination import find_benchmark_text
from yearcast.llm.hashing import hashed_texts
from yearcast.llm.kneser_ney import discounts, score_texts, train_pair_model
from yearcast.llm.quality_rules import judge_quality
from yearcast.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(spark.createDataFrame(rows(), SCHEMA)).cache()


def groups_of(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("node_docs", [near_duplicates.NODE_DOCS, 4])
def test_similar_documents_form_the_same_groups_as_comparing_all_pairs(spark, docs, monkeypatch, node_docs):
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", node_docs)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.shingle_groups(docs).collect()}
    assert found == groups_of({i: text for i, text, _ in rows()})


@pytest.mark.parametrize("task_links", [graph.TASK_LINKS, 5])
def test_components_reach_the_smallest_id_along_links(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    chain = [(k + 1, k) for k in range(10, 40)]
    links = [*chain, *chain[:3], (7, 7), (None, 3), (-5, 90), (91, 90), (92, -5), (50, 60)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 41)} | {k: -5 for k in (-5, 90, 91, 92)} | {50: 50, 60: 50}
    assert graph.components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("surroundings", [2000, 1])
def test_repeated_passages_are_those_of_a_plain_count(spark, docs, monkeypatch, surroundings):
    monkeypatch.setattr(suffix_levels, "TASK_SURROUNDINGS", surroundings)
    monkeypatch.setattr(suffix_levels, "TASK_PASSAGES", 500)
    texts = {i: (text or "").encode() for i, text, _ in rows()}
    size = suffix_levels.LENGTH
    seen = Counter(t[k : k + size] for t in texts.values() for k in range(len(t) - size + 1))
    found = {r.doc_id: r for r in suffix_levels.repeated_bytes(docs).collect()}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(t), gone.sum(), spans, kept)


def test_passages_of_a_crowded_suffix_travel_in_few_rows(spark):
    texts = [(i, prose(i, 20) + "z" * 9 + prose(-1, 150) + prose(i + 50, 20)) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    places = spark.createDataFrame([(i, 0, 300, suffix_levels.CROWDED) for i, _ in texts], "doc_id long, at int, n int, bucket int")
    packed = suffix_levels._crowded_hashes(suffix_levels.Ranges(places), suffix_levels.BYTES, 3)
    assert 1 <= docs.mapInArrow(packed, "part int, hashes binary").count() <= 3


def test_bytes_in_repeats_of_over_fifty_words_are_counted(spark, docs):
    spans = {i: [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode())] for i, text, _ in rows()}
    texts = {i: (text or "").encode() for i, text, _ in rows()}
    passage = lambda i, k: tuple(texts[i][a:b] for a, b in spans[i][k : k + 51])
    seen = Counter(passage(i, k) for i in texts for k in range(len(spans[i]) - 50))
    found = {r.doc_id: r.n_repeated for r in suffix_levels.repeated_bytes(docs).collect()}
    for i, text in texts.items():
        inside = np.zeros(len(text), bool)
        for k in range(len(spans[i]) - 50):
            if seen[passage(i, k)] > 1:
                inside[spans[i][k][0] : spans[i][k + 50][1]] = True
        assert found[i] == inside.sum()


def test_cut_texts_keep_all_columns_and_lose_only_repeats(spark, docs):
    cut = suffix_levels.cut_repeats(docs)
    assert cut.columns == docs.columns
    kept = {r.doc_id: bytes(r.kept).decode("utf-8", "ignore") for r in suffix_levels.repeated_bytes(docs).collect()}
    assert {r.doc_id: r.text for r in cut.collect()} == kept


def test_benchmark_text_is_found_word_by_word(spark, docs):
    items = [(1, " ".join(prose(0, 90).split(" ")[20:45])), (2, "One"), (2, "One"), (3, None), (4, ""), (10, prose(99, 80).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(TO_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        m = min(10, len(w))
        for k in range(len(w) - m + 1 if m else 0):
            windows[tuple(w[k : k + m])].add(item)
    found = {r.doc_id: r for r in find_benchmark_text(docs, benchmark).collect()}
    for i, text, _ in rows():
        w = cut(text)
        hit, from_items = set(), set()
        for gram, known in windows.items():
            for k in range(len(w) - len(gram) + 1):
                if tuple(w[k : k + len(gram)]) == gram:
                    hit |= set(range(k, k + len(gram)))
                    from_items |= known
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(w), len(hit), from_items)


def test_a_benchmark_of_many_windows_is_searched_like_a_small_one(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(1010))) for i in range(120)]
    texts = [(i, f"start {' '.join(text.split(' ')[i : i + 5 + i])} end w0x3 w0x4") for i, text in items]
    found = find_benchmark_text(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        size = r.doc_id + 5
        hit = size if size >= 10 else 0
        assert (r.n_words, r.n_hit, r["items"]) == (size + 4, hit, [r.doc_id] if hit else [])


@pytest.mark.parametrize("size", [contamination.WINDOW_WORDS, 2])
def test_benchmark_items_of_any_length_are_found_at_any_place(spark, size):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 24)]
    texts = {(n, before): " ".join(["x"] * before + [text] + ["y"] * (before % 3)) for n, text in items for before in range(12)}
    docs = spark.createDataFrame([(100 * n + before, text) for (n, before), text in texts.items()], "doc_id long, text string")
    found = find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {100 * n + k: (n + k + k % 3, n, [n]) for n, k in texts}


def test_text_with_only_the_first_words_of_windows_is_not_compared(spark):
    words = [f"w{k}" for k in range(30)]
    windows = contamination.benchmark_windows(spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    parts = [w for k in range(21) for w in [*words[k : k + 3], *["other"] * 7]]
    texts = spark.createDataFrame([(1, words), (2, parts)], "doc_id long, low array<string>")
    starts = contamination._starts(*contamination._marked_anchors(windows), [10])
    found = {r.doc_id: [p["at"] for p in r.places] for r in texts.select("doc_id", starts.alias("places")).collect()}
    assert found == {1: list(range(1, 22)), 2: []}


def test_benchmark_search_reports_null_and_repeated_ids_together(spark):
    item = prose(5, 12)
    texts = [(None, item), (None, None), (1, item), (1, item), (2, f"x {item}"), (2, "y"), (3, None), (4, "")]
    found = find_benchmark_text(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item), (None, item)], "item_id long, text string"))
    hit = (12, [7])
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {None: (12, *hit), 1: (12, *hit), 2: (13, *hit), 3: (0, 0, []), 4: (0, 0, [])}


def test_benchmark_text_in_greek_capitals_is_found(spark):
    item = "Ο.Σ. ΤΗΣ ΠΟΛΗΣ ΕΙΝΑΙ ΜΕΓΑΛΟΣ ΚΑΙ ΑΥΤΟΣ ΜΙΚΡΟΣ.ΕΝΑΣ"
    table = lambda key: spark.createDataFrame([(1, item)], f"{key} long, text string")
    assert find_benchmark_text(table("doc_id"), table("item_id")).first().n_hit == 10


def test_quality_counts_match_plain_python(spark, docs):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == len(rows())
    for i, text, _ in rows():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r.base_failed and r.kept)


def test_long_lists_without_common_words_are_not_kept(spark):
    texts = [prose(seed, 300) for seed in range(40)]
    listed = " ".join(w for w in prose(50, 500).split(" ") if w not in ("the", "of", "and"))
    made = [(i, text, "en") for i, text in enumerate([*texts, listed, " ".join(listed.split(" ")[:55])])]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(made, SCHEMA)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i, r in found.items() if not r.kept] == [40]


def test_pair_model_gives_the_probabilities_of_its_formula(spark, docs):
    texts = [[*words(text), 0] for _, text, _ in rows()]
    single = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([1, *t], t))
    context, before = defaultdict(lambda: np.zeros(4)), Counter(w for _, w in pairs)
    for (a, _), n in pairs.items():
        context[a] += [n, n == 1, n == 2, n > 2]
    times = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    d2, d1 = discounts(times(pairs)), discounts(times(before))
    spare = sum(d1[min(n, 3)] for n in before.values())

    def p(a, w):
        low = (before[w] - d1[min(before[w], 3)] + spare / (len(single) + 1)) / len(pairs)
        total, *kinds = context[a]
        return (pairs[a, w] - d2[min(pairs[a, w], 3)] + d2[1:] @ kinds * low) / total

    model = train_pair_model(docs)
    assert (model.tokens, model.words) == (sum(single.values()), len(single))
    for r, t in zip(sorted(score_texts(docs, model).collect(), key=lambda r: r.doc_id), texts):
        assert r.n_tokens == r.n_known == len(t)
        assert isclose(r.score, sum(log10(p(a, w)) for a, w in zip([1, *t], t)), rel_tol=1e-9)
        assert isclose(r.base_score, sum(log10((single[w] + 1) / (model.tokens + len(single) + 1)) for w in t), rel_tol=1e-9)


@pytest.mark.parametrize("kinds", [1, 25])
def test_toxicity_is_learned_and_holds_for_unseen_documents(spark, kinds):
    # With 25 kinds each telling word is in one text of 125.
    telling = lambda i: " awful" + "x" * (i // 5 % kinds)
    made = [(i, prose(i, 60) + (telling(i) if i % 5 == 0 else ""), "en", int(i % 5 == 0)) for i in range(1500)]
    table = spark.createDataFrame(made, SCHEMA + ", toxic int")
    model = fit_toxicity(table.drop("toxic"), table.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    held = score_toxicity(table, model).where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)


def test_toxicity_scores_do_not_depend_on_partitions(spark):
    made = [(i, prose(i, 40) + (f" awful{i % 9}" if i % 4 == 0 else ""), "en", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, SCHEMA + ", toxic int")
    scores = []
    for frame in (table.repartition(1), table.repartition(7, "text")):
        model = fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
        scores.append({r.doc_id: r.score for r in score_toxicity(table, model).collect()})
    assert scores[0] == scores[1]


def test_toxicity_model_counts_all_labelled_texts_of_every_shard(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_DOCS", 3000)
    table = spark.range(13_000).selectExpr("id as doc_id", "concat('common ', if(id % 4 = 0, 'awful', 'nice')) as text", "'en' as lang")
    model = fit_toxicity(table, table.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    rows = toxicity.word_rows(next(hashed_texts(pa.array(["common awful nice"]))).words)
    common, awful, nice = model.having[rows]
    assert common == awful + nice and 0.78 * 13_000 < common < 0.82 * 13_000
    assert model.toxic[rows].tolist() == [awful, awful, 0]
    assert all((r.score >= 0.3) == r.toxic == (r.doc_id % 4 == 0) for r in score_toxicity(table.limit(40), model).collect())


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates.shingle_groups(none),
        suffix_levels.repeated_bytes(none),
        find_benchmark_text(none, items),
        judge_quality(none),
        score_texts(none, train_pair_model(none)),
        score_toxicity(none, fit_toxicity(none, none.selectExpr("doc_id", "1 as toxic"))),
    ):
        assert result.count() == 0
    assert find_benchmark_text(docs, items).where("n_hit > 0").isEmpty()
