"""Document quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import corpus_sum, labelled_sample, with_fields
from equilens.llm.tokens import PIECES, Words, words

SLOTS = 1 << 14  # words share this many vectors by their hash
WIDTH = 32
POOLED = 2 * WIDTH + 2
_MARKS = 4  # non-zero entries of an index vector


def index_vectors(seed: int = 5) -> np.ndarray:
    """The fixed sparse random vector of each slot."""
    rng = np.random.default_rng(seed)
    out = np.zeros((SLOTS, WIDTH), np.float32)
    place = rng.permuted(np.tile(np.arange(WIDTH), (SLOTS, 1)), axis=1)[:, :_MARKS]
    np.put_along_axis(out, place, rng.choice([-1.0, 1.0], place.shape).astype(np.float32), axis=1)
    return out


def pieces(column: pa.Array) -> Iterator[Words]:
    """Runs of letters, of digits and of other signs, with their case."""
    return words(column, PIECES, lower=False)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors (slot, width) from the neighbours of every word of `docs` (text).

    A word's vector is the sum of the index vectors of all words that stand
    next to it, over the whole corpus.
    """
    index = index_vectors()

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total = total.reshape(SLOTS, WIDTH)
        for found in pieces(batch.column(0)):
            slot = (found.hash & np.uint64(SLOTS - 1)).astype(np.int64)
            same = found.row[1:] == found.row[:-1]
            near = np.zeros((len(slot), WIDTH), np.float32)
            own = index[slot]
            near[1:] += own[:-1] * same[:, None]
            near[:-1] += own[1:] * same[:, None]
            order = np.argsort(slot, kind="stable")
            begin = np.flatnonzero(np.diff(slot[order], prepend=-1))
            if len(begin):
                total[slot[order][begin]] += np.add.reduceat(near[order], begin, axis=0)

    total = corpus_sum(docs.select(F.col("text").cast("string")), count, SLOTS * WIDTH, "float64").reshape(SLOTS, WIDTH)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per whole text; zeros for a text without words.

    Mean word vector, mean of its squares, log variance, and mean similarity
    of neighbouring words, which tells repetition.
    """
    out = np.zeros((len(column), POOLED), np.float32)
    for found in pieces(column):
        count = found.counts()
        begin = (np.cumsum(count) - count)[count > 0]
        if len(begin):
            own = vectors[(found.hash & np.uint64(SLOTS - 1)).astype(np.int64)]
            at = found.first_row + np.flatnonzero(count)
            out[at, :WIDTH] = np.add.reduceat(own, begin, axis=0) / count[count > 0][:, None]
            out[at, WIDTH:-2] = np.add.reduceat(own * own, begin, axis=0) / count[count > 0][:, None]
            out[at, -1] = np.log(np.maximum((out[at, WIDTH:-2] - out[at, :WIDTH] ** 2).sum(1), 1e-3))
            alike = np.zeros(len(own), np.float32)
            alike[1:] = np.einsum("ij,ij->i", own[1:], own[:-1]) * (found.row[1:] == found.row[:-1])
            out[at, -2] = np.add.reduceat(alike, begin) / count[count > 0]
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling, two layers and the temperature of the probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.centre) / self.spread @ self.hidden + self.hidden_bias) @ self.out + self.out_bias[0]

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each whole text is good."""
        return 1 / (1 + np.exp(-np.clip(self.logits(pool(column, self.vectors)) / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, pooled: np.ndarray, good: np.ndarray, units: int = 16, steps: int = 1500, seed: int = 7) -> QualityModel:
    """Train on four fifths of the pooled texts; the temperature minimises the loss on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(good))
    learn, check = order[len(order) // 5 :], order[: len(order) // 5]
    centre = pooled.mean(0) if len(good) else np.zeros(POOLED)
    spread = pooled.std(0) + 1e-4 if len(good) else np.ones(POOLED)
    model = QualityModel(vectors, centre, spread, rng.normal(0, 0.1, (POOLED, units)), np.zeros(units), np.zeros(units), np.zeros(1))
    weights = [model.hidden, model.hidden_bias, model.out, model.out_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x, y = (pooled[learn] - centre) / spread, good[learn]
    for i in range(1, steps + 1 if len(learn) else 1):
        pick = rng.integers(0, len(learn), 256)
        inner = np.tanh(x[pick] @ model.hidden + model.hidden_bias)
        error = (1 / (1 + np.exp(-np.clip(inner @ model.out + model.out_bias[0], -30, 30))) - y[pick]) / len(pick)
        back = error[:, None] * model.out * (1 - inner**2)
        grads = [x[pick].T @ back + 1e-4 * model.hidden, back.sum(0), inner.T @ error + 1e-4 * model.out, error.sum(keepdims=True)]
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (1 - i / (steps + 1)) * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-8)
    if len(check):
        logits, sign = model.logits(pooled[check]), 2 * good[check] - 1
        choices = np.geomspace(0.5, 8, 60)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in choices])])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> QualityModel:
    """Word vectors from all of `docs` (doc_id, text), the network from about `per_label` texts of each label.

    `labels` has doc_id and quality, 0 or 1.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = labelled_sample(docs, labels, "quality", per_label).select("doc_id", "text", "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch.column(1), shared.value)
            values = pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), POOLED).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), values], names=["doc_id", "quality", "pooled"])

    found = sample.mapInArrow(read, "doc_id bigint, quality int, pooled array<float>").toArrow().sort_by("doc_id")
    pooled = found.column("pooled").combine_chunks().flatten().to_numpy().reshape(-1, POOLED) if len(found) else np.zeros((0, POOLED))
    return fit(vectors, pooled, found.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of `docs` plus score, the probability that the whole `text` is good.

    A null or blank text gets the score of a text without words. An existing
    column called score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(place)))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(read, with_fields(docs, "score double"))
