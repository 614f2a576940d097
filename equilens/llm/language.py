"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import balanced_sample, with_fields
from equilens.llm.tokens import byte_slices

WINDOW = 128  # bytes that the network reads in one go, in both directions
UNKNOWN = "und"


@dataclass
class Direction:
    """One gated recurrent layer; columns are update gate, reset gate and candidate."""

    byte: np.ndarray  # (256, 3h): what each byte adds
    state: np.ndarray  # (h, 3h)
    out: np.ndarray  # (h, languages)

    @classmethod
    def start(cls, rng: np.random.Generator, h: int, languages: int) -> Direction:
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(draw(256, 3 * h) * 8, draw(h, 3 * h), draw(h, languages))

    def run(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, windows, h) over byte rows (time, windows); `keep` gets what learning needs."""
        h = len(self.state)
        now = np.zeros((text.shape[1], h), np.float32)
        states = np.empty((*text.shape, h), np.float32)
        for t in range(len(text)):
            own, past = self.byte[text[t]], now @ self.state
            gates = own[:, : 2 * h] + past[:, : 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:, :h], gates[:, h:]
            candidate = np.tanh(own[:, 2 * h :] + r * past[:, 2 * h :])
            if keep is not None:
                keep.append((now, z, r, candidate, past[:, 2 * h :]))
            now = candidate + z * (now - candidate)
            states[t] = now
        return states

    def learn(self, text: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of `byte` and `state`, by backpropagation through time."""
        h = len(self.state)
        d_now, d_state = np.zeros_like(kept[0][0]), np.zeros_like(self.state)
        d_own = np.empty((*text.shape, 3 * h), np.float32)
        for t in range(len(text) - 1, -1, -1):
            before, z, r, candidate, past = kept[t]
            d_now = d_now + d_states[t]
            d_candidate = d_now * (1 - z) * (1 - candidate**2)
            d_z = d_now * (before - candidate) * z * (1 - z)
            d_r = d_candidate * past * r * (1 - r)
            d_own[t] = np.concatenate([d_z, d_r, d_candidate], 1)
            d_past = np.concatenate([d_z, d_r, d_candidate * r], 1)
            d_state += before.T @ d_past
            d_now = d_now * z + d_past @ self.state.T
        d_byte = np.zeros_like(self.byte)
        np.add.at(d_byte, text.ravel(), d_own.reshape(-1, 3 * h))
        return d_byte, d_state


@dataclass
class LanguageModel:
    """A forward and a backward layer with a language distribution at every byte."""

    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def label(self, text: np.ndarray) -> np.ndarray:
        """Language probabilities (time, windows, languages) of every position."""
        score = self.forward.run(text) @ self.forward.out
        score += (self.backward.run(text[::-1]) @ self.backward.out)[::-1]
        score += self.bias
        np.exp(score - score.max(2, keepdims=True), out=score)
        score /= score.sum(2, keepdims=True)
        return score

    def pooled(self, column: pa.Array) -> np.ndarray:
        """Mean probabilities over all the bytes of each text (rows, languages)."""
        total = np.zeros((len(column), len(self.languages)))
        for first, data, at in byte_slices(column, 1 << 18):
            size = np.diff(at)
            n = -(-size // WINDOW)
            row = np.repeat(np.arange(len(n)), n)
            begin = at[:-1][row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
            length = np.minimum(WINDOW, at[1:][row] - begin)
            data = np.append(data, np.full(WINDOW, 32, np.uint8))
            for k in range(0, len(row), 2048):
                b, w = begin[k : k + 2048], length[k : k + 2048]
                step = np.arange(w.max())[:, None]
                inside = step < w
                score = self.label(np.where(inside, data[b + step], 32))
                score *= inside[:, :, None]
                np.add.at(total, first + row[k : k + 2048], score.sum(0))
            total[first : first + len(n)] /= np.maximum(size, 1)[:, None]
        return total


def fit(texts: list[str], langs: list[str], units: int = 8, passes: int = 500, width: int = 64, seed: int = 1) -> LanguageModel:
    """Train on labelled texts; every update reads one window of `width` bytes of each of 256 texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(langs))
    raw = [np.frombuffer(x.encode() or b" ", np.uint8) for x in texts]
    wanted = np.searchsorted(names, langs)
    model = LanguageModel(names, Direction.start(rng, units, len(names)), Direction.start(rng, units, len(names)), np.zeros(len(names), np.float32))
    weights = [model.forward.byte, model.forward.state, model.forward.out, model.backward.byte, model.backward.state, model.backward.out, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_label = [np.flatnonzero(wanted == k) for k in range(len(names))]
    for i in range(1, passes + 1):
        pick = np.concatenate([rng.choice(x, -(-256 // len(names))) for x in by_label])
        text, inside = np.full((width, len(pick)), 32, np.uint8), np.zeros((width, len(pick), 1), np.float32)
        for j, k in enumerate(pick):
            at = rng.integers(0, max(1, len(raw[k]) - width + 1))
            part = raw[k][at : at + width]
            text[: len(part), j], inside[: len(part), j] = part, 1
        ahead, back = [], []
        f, b = model.forward.run(text, ahead), model.backward.run(text[::-1], back)
        score = f @ model.forward.out + (b @ model.backward.out)[::-1] + model.bias
        error = np.exp(score - score.max(2, keepdims=True))
        error /= error.sum(2, keepdims=True)
        error[:, np.arange(len(pick)), wanted[pick]] -= 1
        error *= inside / inside.sum()
        turned = error[::-1]
        grads = [*model.forward.learn(text, ahead, error @ model.forward.out.T), np.einsum("tnh,tnl->hl", f, error),
                 *model.backward.learn(text[::-1], back, turned @ model.backward.out.T), np.einsum("tnh,tnl->hl", b, turned), error.sum((0, 1))]
        rate = 0.02 * (1 - i / (passes + 1))
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Fit on about `per_language` documents of each non-null lang of `labelled` (doc_id, text, lang).

    A passage of 400 characters from a place set by a hash of doc_id stands
    for each of them. None if there is no labelled text.
    """
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - 400))
    sample = balanced_sample(rows, "lang", per_language).select("doc_id", F.substring("text", start.cast("int"), F.lit(400)).alias("text"), "lang")
    found = sorted(map(tuple, sample.collect()), key=lambda r: (r[0] is None, r))
    return fit([r[1] for r in found], [r[2] for r in found]) if found else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The columns of `docs`, with text read from `text`, plus lang_pred and score.

    lang_pred is the language with the highest probability pooled over every
    byte of the whole text, score that probability. It is `und` with score 0
    for a null text, a text without any letter, or without a model. Columns
    that are already called lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 2000):
                batch = whole.slice(k, 2000)
                texts = batch.column(place)
                letters = np.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()], bool)
                if shared.value is None:
                    names, score = pa.array([UNKNOWN] * len(batch)), np.zeros(len(batch))
                else:
                    pooled = shared.value.pooled(texts)
                    best = pooled.argmax(1)
                    names = pa.array(np.where(letters, np.array(shared.value.languages, object)[best], UNKNOWN), pa.string())
                    score = np.where(letters, np.clip(pooled[np.arange(len(best)), best], 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(read, with_fields(docs, "lang_pred string, score double"))
