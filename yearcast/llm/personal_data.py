"""Personal data in texts: exact patterns, and a skip-chain conditional random field that completes them.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  They
miss what only the rest of the document gives away: a card number with a
mistyped digit, or an access token that is repeated without its name.  The
random field labels every token that holds a digit or ``@``.  Neighbouring
tokens share a potential, and so do distant tokens that are equal or similar,
so a label spreads to where it is less plain.  Marginals come from loopy belief
propagation over all documents of a batch at once, as they share no edge.

The field learns from the patterns' own matches in a bounded sample of
documents, by pseudo-likelihood.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]
NONE = len(KINDS)
LABELS = len(KINDS) + 1

TRAIN_DOCUMENTS = 20_000
TRAIN_TOKENS = 500  # documents with more tokens of interest are not learned from
FEATURE_ROWS = 1 << 12
EPOCHS = 300
SURE = 0.9
CERTAIN = 50.0
ROUNDS = 12
CHAIN, SAME, SIMILAR = range(3)
LINK_STRENGTH = np.array([0, 1, 0.75])  # similar tokens pull on each other less than equal ones

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?:token|secret|password|passwd|key)[\"']?\x20?[=:]\x20?[\"']?([A-Za-z0-9+/_-]{16,}+)", re.IGNORECASE)
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_AROUND = "\"'`()[]{}<>,.;:!?#$%&*|=_~^/\\"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """The pattern matches of a text by kind, then start; each kind's matches do not overlap."""
    if not _MARKED.search(text):
        return []
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip("0") or "0" for q in m.group().split(".")))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


@dataclass
class Tokens:
    """Tokens of interest of some documents, and the edges between them."""

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    edges: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, text: str, spans: list[Span]) -> None:
        """Add the tokens of a document, labelled by the spans that they touch."""
        last: dict[tuple, int] = {}
        spans = sorted((a, b, KINDS.index(kind)) for kind, a, b in spans)
        at, before = 0, -1
        for found in _TOKEN.finditer(text):
            core = found.group().strip(_AROUND)
            if not _MARKED.search(core):
                continue
            i = len(self.starts)
            start = found.start() + found.group().index(core)
            end = start + len(core)
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            touching = [kind for a, b, kind in spans[at : at + LABELS] if a < end and b > start]
            self.starts.append(start)
            self.ends.append(end)
            self.labels.append(min(touching, default=NONE))
            self.features.append(self._features(text, found, core))
            if before >= 0 and not text[before:start].strip(_AROUND + " \t"):
                self.edges.append((i - 1, i, CHAIN))
            before = end
            # Equal tokens are linked to the one before; similar ones share a half with it.
            plain = re.sub(r"[^0-9a-z@]", "", core.lower())
            half = len(plain) // 2
            keys = [(SAME, plain)]
            if half >= 4:
                keys += [(SIMILAR, len(plain), 0, plain[:half]), (SIMILAR, len(plain), 1, plain[half:])]
            linked = set()
            for key in keys if len(plain) >= 6 else []:
                other = last.get(key)
                last[key] = i
                if other is not None and other not in linked:
                    linked.add(other)
                    self.edges.append((other, i, key[0]))

    def _features(self, text: str, found: re.Match, core: str) -> list[int]:
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", core[:40]))
        left = text[max(0, found.start() - 40) : found.start()].split()
        length = min(len(core), 40)
        names = [f"shape {shape}", f"length {length}", f"runs {re.sub('9+', '9', shape)}", f"left {left[-1].lower() if left else ''}"]
        return [0, *(1 + zlib.crc32(name.encode()) % (FEATURE_ROWS - 1) for name in names)]


@dataclass
class SkipChainField:
    """Weights of token features, of neighbouring labels, and of equal labels at both ends of a skip edge."""

    features: np.ndarray
    chain: np.ndarray
    link: np.ndarray

    @classmethod
    def untrained(cls) -> SkipChainField:
        return cls(np.zeros((FEATURE_ROWS, LABELS)), np.zeros((LABELS, LABELS)), np.zeros(1))

    def train(self, tokens: Tokens, rate: float = 0.05, decay: float = 1e-3) -> None:
        """Raise each label's probability given its token and the labels linked to it.

        Every token is learned from twice, once with all features but the first
        hidden, so that links are trusted where the token itself says little.
        A token without a pattern match that equals one with a match is left out:
        what it is remains open.
        """
        if not tokens.labels:
            return
        n = len(tokens.labels)
        labels = np.array(tokens.labels)
        truth = np.eye(LABELS)[labels]
        rows = np.array(tokens.features)
        edges = np.array(tokens.edges, dtype=np.int64).reshape(-1, 3)
        left, right = edges[edges[:, 2] == CHAIN, :2].T
        same = edges[edges[:, 2] == SAME, :2]
        same = np.concatenate([same, same[:, ::-1]])
        truth[same[(labels[same[:, 0]] == NONE) & (labels[same[:, 1]] != NONE), 0]] = 0
        known = truth.sum(axis=1, keepdims=True)
        linked = np.zeros((n, LABELS))
        for a, b in ((0, 1), (1, 0)):
            np.add.at(linked, edges[:, a], truth[edges[:, b]] * LINK_STRENGTH[edges[:, 2], None])
        weights = [self.features, self.chain, self.link]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, EPOCHS + 1):
            slopes = [decay * w for w in weights]
            for seen in (rows, rows[:, :1]):
                score = self.features[seen].sum(axis=1) + linked * self.link
                np.add.at(score, right, self.chain[labels[left]])
                np.add.at(score, left, self.chain.T[labels[right]])
                error = (_normal(score) * known - truth) / (2 * n)
                np.add.at(slopes[0], seen, error[:, None])
                np.add.at(slopes[1], labels[left], error[right])
                np.add.at(slopes[1].T, labels[right], error[left])
                slopes[2] += (linked * error).sum()
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def marginals(self, tokens: Tokens, rounds: int = ROUNDS) -> np.ndarray:
        """Each token's label probabilities after ``rounds`` of messages along all edges, both ways.

        Tokens that a pattern matched keep their label.
        """
        own = self.features[np.array(tokens.features)].sum(axis=1)
        matched = np.array(tokens.labels) != NONE
        own[matched, np.array(tokens.labels)[matched]] += CERTAIN
        edges = np.array(tokens.edges, dtype=np.int64).reshape(-1, 3)
        if not len(edges):
            return _normal(own)
        pair = np.stack([self.chain, *(w * self.link * np.eye(LABELS) for w in LINK_STRENGTH[1:])])[edges[:, 2]]
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        pair = np.exp(np.concatenate([pair, pair.transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.einsum("ej,ejk->ek", _normal(belief[source] - messages[back]), pair)
            messages = 0.5 * messages + 0.5 * np.log(sent / sent.sum(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _normal(belief)


def _normal(score: np.ndarray) -> np.ndarray:
    out = np.exp(score - score.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def known_spans(text: str) -> list[Span]:
    """Pattern matches, and values given to a name like ``token`` or ``password``."""
    found = pattern_spans(text)
    order = sorted((a, b) for _, a, b in found)
    starts, reach = [a for a, _ in order], [0, *accumulate((b for _, b in order), max)]
    named = (m.span(1) for m in _SECRET.finditer(text) if _MARKED.search(m.group(1)))
    return found + [("secret", a, b) for a, b in named if reach[bisect_left(starts, b)] <= a]


def fit_field(docs: DataFrame, documents: int = TRAIN_DOCUMENTS) -> SkipChainField:
    """Train a field on at most ``documents`` documents, chosen by a hash of their id."""
    n = docs.count()
    order = F.xxhash64("doc_id")
    share = F.pmod(order, F.lit(1 << 20)) < int((1 << 20) * min(1.0, documents / max(n, 1)))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            marked = texts.map(lambda text: bool(_MARKED.search(text)) and sum(1 for _ in _TOKEN.finditer(text)) <= TRAIN_TOKENS)
            parts = [_document(row.at, text) for row, text in zip(batch[marked].itertuples(), texts[marked])]
            yield pd.DataFrame(parts, columns=["at", "labels", "features", "edges"])

    chosen = docs.select(order.alias("at"), "text").where(share)
    schema = "at long, labels array<int>, features array<array<int>>, edges array<array<int>>"
    rows = chosen.mapInPandas(pick, schema).orderBy("at", "labels", "features").limit(documents).collect()
    tokens = Tokens()
    for row in rows:
        first = len(tokens.labels)
        tokens.labels += row.labels
        tokens.features += row.features
        tokens.edges += [(a + first, b + first, kind) for a, b, kind in row.edges]
    model = SkipChainField.untrained()
    model.train(tokens)
    return model


def _document(at: int, text: str) -> tuple[int, list, list, list]:
    tokens = Tokens()
    tokens.add(text, known_spans(text))
    return at, tokens.labels, tokens.features, [list(edge) for edge in tokens.edges]


def complete_spans(texts: list[str], model: SkipChainField) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text its pattern matches, and the spans that the field adds to them."""
    tokens, bounds, known = Tokens(), [0], []
    for text in texts:
        spans = known_spans(text)
        tokens.add(text, spans)
        bounds.append(len(tokens.starts))
        known.append(spans)
    chances = model.marginals(tokens) if tokens.starts else np.zeros((0, LABELS))
    best = chances.argmax(axis=1)
    sure = (best != NONE) & (chances.max(axis=1, initial=0) >= SURE)
    beside = {(a, b) for a, b, kind in tokens.edges if kind == CHAIN}
    for spans, first, last in zip(known, bounds[:-1], bounds[1:]):
        base = [s for s in spans if s[0] in BASE_KINDS]
        added = [s for s in spans if s[0] not in BASE_KINDS]
        before = -1
        for i in (first + np.flatnonzero(sure[first:last] & (np.array(tokens.labels[first:last], dtype=int) == NONE))).tolist():
            kind = KINDS[best[i]]
            if before == i - 1 and (i - 1, i) in beside and added and added[-1][0] == kind:
                added[-1] = (kind, added[-1][1], tokens.ends[i])
            else:
                added.append((kind, tokens.starts[i], tokens.ends[i]))
            before = i
        yield base, added


def find_personal_data(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: arrays of ``kind, start, end`` in characters, by kind, then start.

    ``base`` has the pattern matches, ``spans`` also what the field adds.  An
    added span never touches a pattern match.  A null text is empty and has no
    span; rows are judged one by one, so repeated rows give equal results, and
    other columns are ignored.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank = {kind: i for i, kind in enumerate(KINDS)}
        order = lambda s: (rank[s[0]], s[1])
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=order)]
        for batch in batches:
            found = list(complete_spans(batch["text"].fillna("").tolist(), model))
            base, spans = [named(b) for b, _ in found], [named(b + a) for b, a in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": base, "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, base {span}, spans {span}")
