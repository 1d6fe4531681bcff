"""Hard negatives, personal data and phrases against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, TO_LOWER, rows, with_clashing_columns
from yearcast.llm import hard_negatives as H
from yearcast.llm import personal_data as P
from yearcast.llm import queries
from yearcast.llm.phrases import collocations

VECTORS = "vec_id long, label int, embedding array<float>"


def vectors() -> list[tuple[int | None, int | None, list | None]]:
    """Close groups, copies, ties, repeated rows and vectors that take no part."""
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    out = [(i, draw.randrange(3), [c + draw.gauss(0, 0.3) for c in centres[i % 5]]) for i in range(300)]
    out += [(300 + i, i % 3, list(out[7][2])) for i in range(40)]
    out += [(400, None, centres[0]), (401, 1, None), (402, 1, [None, 1.0]), (403, 1, [math.nan] * 6), (404, 2, [math.inf] * 6)]
    return [*out, out[10], out[10], (None, 1, centres[1]), (500, 1, centres[2][:3]), (510, 2, []), (520, 0, [0.0] * 6)]


def negatives_of(rows, anchor_every: int) -> list[tuple]:
    sound = {(i, l, tuple(v)) for i, l, v in rows if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    floored = lambda v: [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (6 - len(v))
    rows = [(i, label, floored(v)) for i, label, v in sorted(sound)]
    out = []
    for a, label, v in rows:
        if a % anchor_every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, chunk", [(H.BLOCK_ANCHORS, H.CHUNK_ROWS), (4, 16)])
def test_hard_negatives_equal_scoring_every_pair(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(H, "CHUNK_ROWS", chunk)
    frame = with_clashing_columns(spark.createDataFrame(vectors(), VECTORS))
    found = sorted(map(tuple, H.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    assert found == negatives_of(vectors(), 10)
    assert H.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_bounds_along_the_tree_leave_most_far_candidates_unscored(monkeypatch):
    draw = np.random.default_rng(1)
    anchors = np.floor(1000 + draw.normal(0, 1, (50, 8)))
    order, parent, edge = H.spanning_tree(anchors)
    open_window = np.full((50, 1), 0)
    block = H.AnchorBlock(np.arange(50), np.zeros(50, int), anchors, order, parent, edge, open_window, open_window + 10**9, True, 5)
    far = np.floor(draw.normal(0, 400, (2000, 8)))
    rows = H.Candidates(np.arange(100, 2100), np.zeros(2000, int), far, np.sqrt((far**2).sum(axis=1)))
    scored = []
    monkeypatch.setattr(H, "products", lambda r, v, exact=H.products: scored.append(len(r)) or exact(r, v))
    best = {i: search.ids.tolist() for i, _, search in H.search_block(block, [rows])}
    assert best == {i: (100 + np.lexsort((np.arange(2000), -(far @ anchors[i])))[:5]).tolist() for i in range(50)}
    assert sum(scored) < 0.2 * 50 * 2000


def phrases_of(rows, support: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts.update((lang, tuple(w[i : i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    common = {k: a for k, a in counts.items() if a >= support}
    inside = {(lang, p[i : i + n]) for (lang, p), a in common.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * common[lang, p[i : i + n]]}
    out = {}
    for (lang, p), a in common.items():
        if len(p) > 1 and (lang, p) not in inside:
            parts = [(common[lang, p[:k]], common[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("sample_share", [1, 3, 10**9])
def test_phrases_equal_counting_everything_whatever_the_sample(spark, sample_share):
    odd = [(90, "und de, de und! und de", "de"), (91, "de und; de und", "und"), (92, "de.und de\vund", None)] * 3
    made = [*rows(), *odd]
    frame = with_clashing_columns(spark.createDataFrame(made, SCHEMA))
    found = sorted(map(tuple, collocations(frame, support=4, top=40, sample_share=sample_share).collect()))
    assert found == phrases_of(made, 4, 40)


def test_phrases_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


# Made-up personal data.
CARD, TYPO, SECRET = "4283648832092189", "4283648832092187", "b44e15e09fd311c3cf3163b66d5a9875"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if fits[kind](m.group())]


def test_pattern_spans_equal_the_plain_patterns():
    draw = random.Random(8)
    bits = ["a", "b.c", "@", "@x-1.org", ".", "-", " ", "+", "(", ")", "%", "1", "25", "256", "0", "+1 (555) 555-0271", CARD, "1.2.3.4", "é", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randrange(14)))
        assert P.pattern_spans(text) == plain_spans(text), text
    long = "9" * 100_000 + "a" * 100_000 + "@" * 1000 + "+1" + " " * 100_000
    assert P.pattern_spans(long) == []


@pytest.fixture(scope="module")
def model():
    draw = random.Random(3)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    tokens = P.Tokens()
    for _ in range(400):
        card = next(c for c in iter(lambda: digits(16), None) if luhn(c))
        secret = "".join(draw.choices("0123456789abcdef", k=32))
        parts = [f"to {card} of", f"to {digits(16)} of", f"ip 10.{draw.randrange(99)}.0.7", f"in {draw.randrange(2050)} the", f'token = "{secret}" and {secret}', f"a{digits(2)}@mail.org"]
        parts += [f"to {card} of {card}", f"in {card[:7]} of {card[:7]}"]
        text = " word ".join(draw.choices(parts, k=4))
        tokens.add(text, P.known_spans(text))
    field = P.SkipChainField.untrained()
    field.train(tokens)
    return field


def test_links_to_plainer_tokens_complete_what_patterns_miss(model):
    added = lambda text: [(kind, text[a:b]) for kind, a, b in next(P.complete_spans([text], model))[1]]
    assert added(f"to {CARD} of words to {TYPO} of") == [("card", TYPO)]
    assert added(f"to {TYPO} of words") == []
    assert added(f'token = "{SECRET}" word and ({SECRET})') == [("secret", SECRET)] * 2
    assert added("in 1999 the 4.0. version") == []


def test_messages_on_a_tree_give_the_exact_marginals(model):
    tokens = P.Tokens()
    text = f"to {CARD} of words in 1999 2001 the {TYPO} of"
    tokens.add(text, [])
    assert {kind for _, _, kind in tokens.edges} == {P.CHAIN, P.SIMILAR}
    n = len(tokens.starts)
    exact = np.zeros((n, P.LABELS))
    for labels in itertools.product(range(P.LABELS), repeat=n):
        score = sum(model.features[rows, k].sum() for rows, k in zip(tokens.features, labels))
        for a, b, kind in tokens.edges:
            same = model.link[0] * P.LINK_STRENGTH[kind] * (labels[a] == labels[b])
            score += model.chain[labels[a], labels[b]] if kind == P.CHAIN else same
        exact[np.arange(n), labels] += math.exp(score)
    assert np.allclose(model.marginals(tokens, rounds=60), exact / exact.sum(axis=1, keepdims=True), atol=1e-6)


def test_personal_data_of_odd_rows(spark):
    made = [*rows(), (7000, f"{CARD} a@b.org", None), (7000, f"{CARD} a@b.org", None), (None, "1.2.3.4", "en")]
    docs = with_clashing_columns(spark.createDataFrame(made, SCHEMA))
    found = P.find_personal_data(docs, P.fit_field(docs)).collect()
    plain = lambda text: [tuple(s) for s in plain_spans(text or "")]
    assert sorted((repr(r.doc_id), repr([tuple(s) for s in r.base])) for r in found) == sorted((repr(i), repr(plain(text))) for i, text, _ in made)
    none = docs.limit(0)
    assert P.find_personal_data(none, P.fit_field(none)).isEmpty()


def test_personal_data_query_counts_and_digests_the_pattern_matches(spark, sf0001):
    found = queries.personal_data_spans(spark, sf0001).collect()
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id] or "")
        named = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert r.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(r.spans.split(",")) | {""}
