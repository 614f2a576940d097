"""A toxicity classifier whose scores do not depend on which group a text mentions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from equilens.llm.shared import labelled_sample, with_fields
from equilens.llm.tokens import LETTERS, mix, words

#: Neutral names of groups. Within each line, one can stand for another in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)

_LINES = {name: line for line in IDENTITY_TERMS for name in line}
_NAMES = re.compile(r"(?<![a-z\x80-\U0010ffff])(?:" + "|".join(sorted(_LINES, key=len, reverse=True)) + r")(?![a-z\x80-\U0010ffff])")
STEMS = (5, 7)  # bytes


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, feature): each distinct word of a text, and the stems of these words.

    Related forms of an insult share a stem, which a text has once for every
    different form.
    """
    for found in words(pc.utf8_lower(column), LETTERS):
        order = np.lexsort((found.hash, found.row))
        row, word = found.row[order], found.hash[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
        row, word, start, end = row[new], word[new], found.start[order][new], found.end[order][new]
        features, stem = [word], np.zeros(len(word), np.uint64)
        for k in range(max(STEMS)):
            stem |= np.where(start + k < end, found.data[np.minimum(start + k, len(found.data) - 1)], 0).astype(np.uint64) << np.uint64(8 * k)
            if k + 1 in STEMS:
                features.append(mix(stem + np.uint64(k)))
        yield found.first_row, found.n_rows, np.tile(row, len(features)), np.concatenate(features)


def swapped(text: str, step: int) -> str:
    """The text in lower case with every group name replaced by the one `step` places further in its line."""

    def other(found: re.Match) -> str:
        line = _LINES[found[0]]
        return line[(line.index(found[0]) + step) % len(line)]

    return _NAMES.sub(other, text.lower())


def _sums(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of every text, ascending, and how often each occurs."""
    out = []
    for _, n, row, word in _features(column):
        order = np.argsort(row, kind="stable")
        out += [np.unique(part, return_counts=True) for part in np.split(word[order], np.cumsum(np.bincount(row, minlength=n))[:-1])]
    return out


def name_changes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features, change in their number) when a text names other groups, once for every other name in a line.

    All features are computed anew from the changed text, so stems count too.
    """
    texts = [t for t in column.to_pylist() if t and _NAMES.search(t.lower())]
    if not texts:
        return
    before = _sums(pa.array(texts))
    for step in range(1, max(map(len, IDENTITY_TERMS))):
        for (a, n), (b, m) in zip(before, _sums(pa.array([swapped(t, step) for t in texts]))):
            both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            change = np.bincount(at, np.concatenate([-n, m]), len(both))
            if change.any():
                yield both[change != 0], change[change != 0]


@dataclass
class ToxicityModel:
    """Weights of the words and stems that matter, and a bias."""

    words: np.ndarray  # ascending
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic."""
        out = np.full(len(column), self.bias)
        for first, n, row, word in _features(column):
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
                hit = self.words[at] == word
                out[first : first + n] += np.bincount(row[hit], self.weights[at[hit]], n)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, changes: list[tuple[np.ndarray, np.ndarray]], swap_penalty: float = 20.0, sparsity: float = 1e-3, steps: int = 400) -> ToxicityModel:
    """Logistic regression on the words and stems of labelled texts.

    `changes` are what `name_changes` gives for the same texts. The mean
    squared change of the score is added to the loss, so a group that is often
    named in toxic texts can't make neutral mentions toxic. An absolute
    penalty leaves weights only to words that matter.
    """
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    word = np.concatenate([np.zeros(0, np.uint64), *texts])
    pair = np.repeat(np.arange(len(changes)), [len(x) for x, _ in changes])
    moved = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in changes)])
    by = np.concatenate([np.zeros(0), *(n for _, n in changes)])
    known, at, count = np.unique(word, return_inverse=True, return_counts=True)
    vocabulary = np.union1d(known[count >= max(3, len(texts) // 2000)], moved)
    column = np.searchsorted(vocabulary, known)
    column[column == len(vocabulary)] = 0
    column = np.where(vocabulary[column] == known, column, -1)[at] if len(vocabulary) else np.full(len(word), -1)
    row, column = row[column >= 0], column[column >= 0]
    moved = np.searchsorted(vocabulary, moved)
    weights, bias = np.zeros(len(vocabulary)), 0.0
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    balance = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for i in range(1, steps + 1):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[column], len(texts)), -30, 30)))
        error = (guess - toxic) * balance
        gradient = np.bincount(column, error[row], len(vocabulary))
        shift = np.bincount(pair, weights[moved] * by, len(changes))
        gradient += np.bincount(moved, 2 * swap_penalty / max(1, len(changes)) * shift[pair] * by, len(vocabulary))
        gradient = np.append(gradient, error.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**i)) + 1e-5)
        step = rate * mean / (1 - 0.9**i)
        weights, bias = weights - step[:-1], bias - step[-1]
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate[:-1] * sparsity)
    used = weights != 0
    return ToxicityModel(vocabulary[used], weights[used], float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Fit on about `per_label` texts of each label: `docs` has doc_id and text, `labels` doc_id and toxic, 0 or 1."""
    sample = labelled_sample(docs, labels, "toxic", per_label).select("doc_id", "text", "toxic")

    def lists(parts: list[np.ndarray], kind: type) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *parts]).astype(kind))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _sums(batch.column(1))
            words = [np.repeat(x, n) for x, n in found]
            changes = list(name_changes(batch.column(1)))
            k = len(changes)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column(0), pa.nulls(k, pa.int64())]), pa.concat_arrays([batch.column(2), pa.nulls(k, pa.int32())]),
                lists([x.view(np.int64) for x in words + [x for x, _ in changes]], np.int64), lists([np.zeros(0)] * len(words) + [n for _, n in changes], np.float64),
            ], names=["doc_id", "toxic", "features", "change"])

    found = sample.mapInArrow(read, "doc_id bigint, toxic int, features array<bigint>, change array<double>").toArrow().sort_by("doc_id")
    features = [x.values.to_numpy().view(np.uint64) for x in found.column("features").combine_chunks()] if len(found) else []
    change = [x.values.to_numpy() for x in found.column("change").combine_chunks()] if len(found) else []
    n = len(found) - found.column("doc_id").null_count  # nulls, the changes, come last
    return fit(features[:n], found.column("toxic").slice(0, n).to_numpy(), list(zip(features[n:], change[n:])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of `docs` plus score, the probability that the whole `text` is toxic.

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
