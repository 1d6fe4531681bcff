"""A convolutional text classifier for toxic documents, trained on all labelled ones.

Every word has an embedding, in the row that its hash names.  The first value
of a row is counted, not trained: the share of toxic texts among those with the
word, drawn towards the overall share where few texts have it.  So words of
small languages count as soon as a few texts show what they mean.  Filters over
one, two and three neighbouring words slide over the whole text, each keeps its
largest value, and a logistic layer turns those into a score.
Decisions use one threshold per language, chosen on texts kept out of training.

The labelled texts are dealt into shards by hash.  In every round each shard
takes the common weights through its texts once, and the weights of all shards
are averaged; counts and thresholds come from sums over all shards.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.array_files import new_array_folder, read_array, write_array
from yearcast.llm.hashing import hashed_texts
from yearcast.llm.store import saved
from yearcast.llm.suffix_levels import Ranges

#: Labelled documents of one shard, about.
SHARD_DOCS = 4_000
#: Embedding rows are numbered by so many leading bits of a word's hash.
ROW_BITS = 20
#: Texts with the overall share of toxic ones that are added to those with a word.
PRIOR_TEXTS = 3
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
ROUNDS, BATCH_DOCS, RATE = 5, 64, 0.005
PAD = max(WIDTHS) - 1
DEFAULT_THRESHOLD = 0.5
#: Weight changes are added up as whole multiples of 1 / UNIT, so that their order makes no difference.
UNIT = 1 << 32
SHARD = "held boolean, langs array<string>, toxic array<int>, sizes array<int>, words binary"
CHANGES = [f"change{k}" for k in range(DIMENSIONS)]


def _padded(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows with ``PAD`` empty ones after each text, and the padded bounds.

    An empty text becomes one empty row.
    """
    counts = np.diff(bounds)
    sizes = np.maximum(counts, 1) + PAD
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(ends[-1], dtype=np.int64)
    out[np.arange(len(rows)) + np.repeat(ends[:-1] - bounds[:-1], counts)] = rows
    return out, ends


def word_rows(hashes: np.ndarray) -> np.ndarray:
    """The embedding row of each word."""
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64) + 1


@dataclass
class ToxicityModel:
    """Row 0 of ``embeddings`` stands for no word.

    ``having`` and ``toxic`` count the training texts, and the toxic ones, with a word of each row.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    thresholds: dict[str | None, float]
    having: np.ndarray
    toxic: np.ndarray
    overall: float = 0.0

    @classmethod
    def untrained(cls, seed: int = 5) -> ToxicityModel:
        draw = np.random.Generator(np.random.PCG64(seed))
        filters = [draw.normal(0, 0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        for weights in filters:
            weights[:, 0] = np.abs(weights[:, 0])
        features = FILTERS * len(WIDTHS)
        output = np.array([0.3] * features + [-2], np.float32)
        n = (1 << ROW_BITS) + 1
        counts = [np.zeros(n, np.int64) for _ in range(2)]
        return cls(np.zeros((n, DIMENSIONS), np.float32), filters, np.zeros(features, np.float32), output, {}, *counts)

    def __getstate__(self) -> dict:
        """Only rows of words that training texts hold, the others being alike."""
        known = np.flatnonzero(self.having)
        small = {name: getattr(self, name)[known] for name in ("embeddings", "having", "toxic")}
        return self.__dict__ | small | {"known": known}

    def __setstate__(self, state: dict) -> None:
        known = state.pop("known")
        self.__dict__.update(state)
        for name in ("embeddings", "having", "toxic"):
            whole = np.zeros(((1 << ROW_BITS) + 1, *state[name].shape[1:]), state[name].dtype)
            whole[known] = state[name]
            setattr(self, name, whole)
        self.set_shares()

    def set_shares(self) -> None:
        """The first value of every row, from the counts."""
        self.embeddings[:, 0] = (self.toxic + PRIOR_TEXTS * self.overall) / (self.having + PRIOR_TEXTS)
        self.embeddings[0] = 0

    def pooled(self, vectors: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest value of each filter in each text, and all filter values by width."""
        n = len(vectors) - PAD
        last = np.zeros(len(vectors), dtype=bool)
        for k in range(1, PAD + 1):
            last[ends[1:] - k] = True
        values = []
        for filters in self.filters:
            found = sum(vectors[k : k + n] @ weights for k, weights in enumerate(filters))
            found[last[:n]] = -np.inf
            values.append(found)
        return np.concatenate([np.maximum.reduceat(v, ends[:-1]) for v in values], axis=1), values

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows, ends = _padded(rows, bounds)
        active = np.maximum(self.pooled(self.embeddings[rows], ends)[0] + self.biases, 0)
        return 1 / (1 + np.exp(-(active @ self.output[:-1] + self.output[-1]).astype(np.float64)))

    @property
    def dense(self) -> list[np.ndarray]:
        return [*self.filters, self.biases, self.output]

    def train(self, texts: list[np.ndarray], labels: np.ndarray, seed: int) -> np.ndarray:
        """Logistic loss with Adam steps over small batches, each text once; return the embedding rows that changed.

        While it is trained on, a text is left out of the shares of its own words.
        """
        share = lambda own, label: (self.toxic[own] - label + PRIOR_TEXTS * self.overall) / (self.having[own] - 1 + PRIOR_TEXTS)
        weights = [self.embeddings, *self.dense]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        changed = np.zeros(len(self.embeddings), dtype=bool)
        order = np.random.Generator(np.random.PCG64(seed)).permutation(len(texts))
        for step, k in enumerate(range(0, len(order), BATCH_DOCS), 1):
            chosen = order[k : k + BATCH_DOCS]
            sizes = [len(texts[i]) for i in chosen]
            rows, ends = _padded(np.concatenate([texts[i] for i in chosen]), np.concatenate([[0], np.cumsum(sizes)]))
            vectors = self.embeddings[rows]
            vectors[:, 0] = np.where(rows > 0, share(rows, np.repeat(labels[chosen], np.diff(ends))), 0)
            touched, gradients = self._gradients(rows, vectors, ends, labels[chosen])
            changed[touched] = True
            for w, g, m, s, at in zip(weights, gradients, mean, square, [touched] + [...] * len(weights)):
                m[at] += 0.1 * (g - m[at])
                s[at] += 0.001 * (g * g - s[at])
                w[at] -= RATE * (m[at] / (1 - 0.9**step)) / (np.sqrt(s[at] / (1 - 0.999**step)) + 1e-8)
        return np.flatnonzero(changed)

    def _gradients(self, rows: np.ndarray, vectors: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The embedding rows that matter, and the gradients of those and of all other weights."""
        pooled, values = self.pooled(vectors, ends)
        active = np.maximum(pooled + self.biases, 0)
        error = 1 / (1 + np.exp(-(active @ self.output[:-1] + self.output[-1]))) - labels
        error = (error / len(labels)).astype(np.float32)
        back = error[:, None] * self.output[:-1] * (active > 0)
        places, parts = [], []
        d_filters = [np.zeros_like(f) for f in self.filters]
        for w, found in enumerate(values):
            part = slice(w * FILTERS, (w + 1) * FILTERS)
            for d in range(len(labels)):
                best = ends[d] + np.argmax(found[ends[d] : min(ends[d + 1], len(found))], axis=0)
                for k, weights in enumerate(self.filters[w]):
                    d_filters[w][k] += vectors[best + k].T * back[d, part]
                    places.append(rows[best + k])
                    parts.append(back[d, part][:, None] * weights.T)
        touched, which = np.unique(np.concatenate(places), return_inverse=True)
        d_embeddings = np.zeros((len(touched), DIMENSIONS), np.float32)
        np.add.at(d_embeddings, which, np.concatenate(parts))
        d_embeddings[touched == 0] = 0
        d_embeddings[:, 0] = 0  # counted, not trained
        output = np.concatenate([active.T @ error, [error.sum()]]).astype(np.float32)
        return touched, [d_embeddings, *d_filters, back.sum(axis=0), output]


def best_threshold(scores: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, half-way to the next lower score; the default without both labels.

    ``texts`` and ``toxic`` say how many texts, and toxic ones, have each of the different ``scores``.
    """
    if not 0 < toxic.sum() < texts.sum():
        return DEFAULT_THRESHOLD
    order = np.argsort(-scores)
    ranked, hits = scores[order], np.cumsum(toxic[order])
    k = int(np.argmax(2 * hits / (np.cumsum(texts[order]) + toxic.sum())))
    return float((ranked[k] + (ranked[k + 1] if k + 1 < len(ranked) else 0)) / 2)


def _hash_words(labelled: Ranges):
    """Labels and embedding rows of the texts that have a label, so that no other text is moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = labelled.reader()
        for batch in batches:
            labels = [of(i)[:, 0] for i in batch["doc_id"].to_pylist()]
            at = np.repeat(np.arange(len(labels)), [len(found) for found in labels])
            if not len(at):
                continue
            batch, toxic = batch.take(pa.array(at)), pa.array(np.concatenate(labels), pa.int32())
            for texts in hashed_texts(batch["text"]):
                n = len(texts.bounds) - 1
                rows = batch.slice(texts.first, n)
                words = word_rows(texts.words).astype(np.int32).tobytes()
                words = [words[4 * a : 4 * b] for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())]
                columns = [rows["place"], rows["lang"], toxic.slice(texts.first, n), pa.array(words, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["place", "lang", "toxic", "words"])

    return run


def _shard(key: tuple, rows: pa.Table) -> pa.Table:
    """The texts of a shard as one row, in the order of their hashes."""
    rows = rows.sort_by("place")
    words = rows["words"].to_pylist()
    kinds = [pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
    values = [key[0].as_py(), rows["lang"].to_pylist(), rows["toxic"].to_pylist(), [len(w) // 4 for w in words], b"".join(words)]
    return pa.table([pa.array([v], t) for v, t in zip(values, kinds)], names=[c.split()[0] for c in SHARD.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Languages, labels, embedding rows and the texts' bounds among those, of each shard."""
    for batch in batches:
        for row in batch.to_pylist():
            bounds = np.concatenate([[0], np.cumsum(row["sizes"])])
            yield row["langs"], np.array(row["toxic"]), np.frombuffer(row["words"], np.int32).astype(np.int64), bounds


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and toxic ones, hold a word of each embedding row; row 0 stands for all texts."""
    for _, toxic, words, bounds in _shards(batches):
        once = np.unique(np.repeat(np.arange(len(toxic)), np.diff(bounds)) << 32 | words)
        row, which, having = np.unique(once & 0xFFFFFFFF, return_inverse=True, return_counts=True)
        bad = np.bincount(which, weights=toxic[once >> 32], minlength=len(row)).astype(np.int64)
        columns = [np.append(row, 0), np.append(having, len(toxic)), np.append(bad, toxic.sum())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "having", "toxic"])


def _train_shards(folder: str, seed: int):
    """What a round over each shard changes: embedding rows, then the other weights in rows of the same width.

    The round's model lies in ``folder``, once for all workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(read_array(folder, f"model-{seed}", np.uint8))
        for _, toxic, words, bounds in _shards(batches):
            own = copy.deepcopy(model)
            rows = own.train(np.split(words, bounds[1:-1]), toxic, seed)
            change = np.concatenate([own.embeddings[rows] - model.embeddings[rows], _in_rows(own.dense) - _in_rows(model.dense)])
            rows = np.concatenate([rows, len(model.embeddings) + np.arange(len(change) - len(rows))])
            units = np.rint(change.astype(np.float64) * UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.ascontiguousarray(c)) for c in units.T)], ["row", *CHANGES])

    return run


def _in_rows(weights: list[np.ndarray]) -> np.ndarray:
    flat = np.concatenate([w.reshape(-1) for w in weights])
    return np.concatenate([flat, np.zeros(-len(flat) % DIMENSIONS, np.float32)]).reshape(-1, DIMENSIONS)


def _score_shards(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, toxic, words, bounds in _shards(batches):
            for k in range(0, len(toxic), BATCH_DOCS):
                ends = bounds[k : k + BATCH_DOCS + 1]
                scores = model.scores(words[ends[0] : ends[-1]], ends - ends[0])
                columns = [pa.array(langs[k : k + BATCH_DOCS], pa.string()), pa.array(scores), pa.array(toxic[k : k + BATCH_DOCS], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "score", "toxic"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents.

    Four fifths train the weights, the rest sets the threshold of each
    language.  The rows' order and partitions make no difference.  Rows with a
    null label are skipped; without any label the model is untrained.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("at"))
    labelled = labelled.where("doc_id is not null and at is not null")
    found = Ranges(labelled.withColumns({"n": F.lit(0), "bucket": F.lit(0)}))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", F.xxhash64("doc_id", "text").alias("place"))
    hashed = rows.mapInArrow(_hash_words(found), "place long, lang string, toxic int, words binary")
    n = labelled.count() // SHARD_DOCS + 1
    shard = F.pmod(F.xxhash64("place"), F.lit(n)).alias("shard")
    shards = saved(hashed.groupBy((F.pmod("place", F.lit(5)) == 0).alias("held"), shard).applyInArrow(_shard, SHARD), "toxicity-texts")
    training, held = shards.where("not held"), shards.where("held")

    model = ToxicityModel.untrained()
    counts = training.mapInArrow(_count_texts, "row long, having long, toxic long")
    counts = counts.groupBy("row").agg(F.sum("having").alias("having"), F.sum("toxic").alias("toxic")).toArrow()
    if not len(counts):
        return model
    at = counts["row"].to_numpy()
    model.having[at], model.toxic[at] = counts["having"].to_numpy(), counts["toxic"].to_numpy()
    model.overall = model.toxic[0] / model.having[0]
    model.set_shares()
    folder = new_array_folder(docs.sparkSession, "toxicity-models")
    for k in range(ROUNDS):
        write_array(folder, f"model-{k}", np.frombuffer(pickle.dumps(model), np.uint8))
        changes = training.mapInArrow(_train_shards(folder, k), f"row long, {', '.join(f'{c} long' for c in CHANGES)}")
        means = [(F.sum(c) / F.count("*") / UNIT).cast("float").alias(c) for c in CHANGES]
        changes = changes.groupBy("row").agg(*means).orderBy("row").toArrow()
        at, change = changes["row"].to_numpy(), np.stack([changes[c].to_numpy() for c in CHANGES], axis=1)
        words = at < len(model.embeddings)
        model.embeddings[at[words]] += change[words]
        flat = change[~words].reshape(-1)
        for w in model.dense:
            w += flat[: w.size].reshape(w.shape)
            flat = flat[w.size :]

    scored = held.mapInArrow(_score_shards(model), "lang string, score double, toxic int")
    scored = scored.groupBy("lang", F.round("score", 4).alias("score")).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    scored = scored.toPandas()
    for lang, found in scored.groupby("lang", dropna=False):
        found = [found[c].to_numpy() for c in ("score", "texts", "toxic")]
        model.thresholds[lang if isinstance(lang, str) else None] = best_threshold(*found)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, toxic`` for every document.

    ``score`` depends on the whole text alone; ``toxic`` compares it with the
    threshold of the document's language.  Null and empty texts are scored as
    one empty row.  Repeated rows are scored each, other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in hashed_texts(batch["text"]):
                rows = batch.slice(texts.first, len(texts.bounds) - 1)
                scores = model.scores(word_rows(texts.words), texts.bounds)
                cuts = np.array([model.thresholds.get(lang, DEFAULT_THRESHOLD) for lang in rows["lang"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores), pa.array(scores >= cuts)], ["doc_id", "score", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    return rows.mapInArrow(run, "doc_id long, score double, toxic boolean")
