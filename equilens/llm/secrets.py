"""Passwords, tokens and keys in texts: fixed rules, and a character network for what the rules miss."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import balanced_sample, with_fields

#: Rules in the order in which they are listed; the second group, if any, is the secret itself.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
    ("hex", re.compile(r"[0-9a-f]+"), 16),
)
KINDS = (*(kind for kind, _, _ in RULES), "model")
_HEX = re.compile(r"[0-9a-f]{16,}")  # the same matches as the hex rule, found faster
_HINT = "(?i)password|passwd|secret|token|api_?key|akia|[0-9a-f]{16}"
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")

BEFORE, LENGTH = 16, 64  # characters read before a part of a candidate, and in all
STEP, LEAST = 24, 12  # characters from one part to the next, and in the last one


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match that is long enough; a match that is too short uses up its text."""
    out = []
    for kind, rule, least in RULES:
        for found in (_HEX if kind == "hex" else rule).finditer(text):
            start, end = found.span()
            if len(found[2] if rule.groups else found[0]) >= least:
                out.append((kind, start, end))
    return out


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of every run of 12 or more key characters with a letter among them."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """(start, end) of overlapping parts that cover a whole candidate; one of up to 35 characters is one part."""
    return [(k, min(end, k + LENGTH - BEFORE - 1)) for k in range(start, max(start + 1, end - LEAST + 1), STEP)]


def view(text: str, start: int, end: int) -> str:
    """What the network sees of a part: text before it, a mark, and the part with what follows."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + "\0" + text[start : start + LENGTH - BEFORE - 1].ljust(LENGTH - BEFORE - 1)


def _codes(views: list[str]) -> np.ndarray:
    """Character codes (views, LENGTH); all that is not ASCII is one code."""
    return np.minimum(np.frombuffer("".join(views).encode("utf-32-le"), np.uint32).reshape(-1, LENGTH), 127).astype(np.int64)


@dataclass
class SecretModel:
    """One convolution over characters, the largest response per filter, and one output."""

    filters: np.ndarray  # (width, 128, filters)
    bias: np.ndarray
    out: np.ndarray  # (filters + 1)
    temperature: float = 1.0
    threshold: float = 1.0

    def _respond(self, codes: np.ndarray) -> np.ndarray:
        n = LENGTH - len(self.filters) + 1
        return sum(table[codes[:, k : k + n]] for k, table in enumerate(self.filters)) + self.bias

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.maximum(self._respond(codes).max(1), 0) @ self.out[:-1] + self.out[-1]

    def score(self, views: list[str]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        parts = [self.logits(_codes(views[k : k + 1000])) for k in range(0, len(views), 1000)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) / self.temperature, -30, 30)))


def _disguised(text: str, start: int, end: int, rng: np.random.Generator) -> str:
    """The view of a finding with another random value of the same length, as other issuers write them."""
    signs = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "abcdefghijklmnopqrstuvwxyz234567")[rng.integers(5)]
    value = "".join(signs[k] for k in rng.integers(0, len(signs), end - start))
    return view(text[:start] + value + text[end:], start, end)


def _address(words: list[str], rng: np.random.Generator) -> str:
    """Eight beginnings of ordinary words, joined as in a path or a long name."""
    picked = rng.integers(0, len(words), 8), rng.integers(3, 11, 8)
    return "/_-"[rng.integers(3)].join(words[k][:n] for k, n in zip(*picked))


def fit(findings: list[tuple[str, int, int, int]], recall: float = 0.95, filters: int = 40, width: int = 5, steps: int = 1500, seed: int = 13) -> SecretModel | None:
    """Train on labelled findings (text, start, end, 1 for a secret or 0).

    True findings are also shown with values in other alphabets, and after
    ordinary text or at the end of a path, so that the value itself must tell;
    ordinary words are also shown in capitals and as parts of paths. A fifth is held
    out: it sets the temperature of the probabilities, and the threshold:
    halfway between its likeliest ordinary word and the score that a share
    of `recall` of its secrets reaches, never above the latter. None unless both labels occur five times or more.
    """
    rng = np.random.default_rng(seed)
    views, labels = [], []
    ordinary = [text[start:end] for text, start, end, label in findings if not label]
    for text, start, end, label in findings:
        shown = [view(text, start, end)]
        if label:
            before = [text[end:], *([_address(ordinary, rng) + "/"] if ordinary else [])]
            shown += [_disguised(text, start, end, rng), *(x[-BEFORE:].rjust(BEFORE) + _disguised(text, start, end, rng)[BEFORE:] for x in before)]
        else:
            path = _address(ordinary, rng) + text[end:]
            shown += [view(text.upper(), start, end) if len(text.upper()) == len(text) else shown[0], view(path, int(rng.integers(0, 30)), len(path))]
        views += shown
        labels += [label] * len(shown)
    target = np.array(labels, float)
    if min((target == 1).sum(), (target == 0).sum()) < 5:
        return None
    order = rng.permutation(len(target))
    codes, target = _codes(views)[order], target[order]
    held = len(target) // 5
    model = SecretModel(rng.normal(0, 0.1, (width, 128, filters)), np.zeros(filters), rng.normal(0, 0.1, filters + 1))
    weights = [model.filters, model.bias, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    groups = [held + np.flatnonzero(target[held:] == y) for y in (0, 1)]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(g, 64) for g in groups if len(g)])
        x, sums = codes[pick], model._respond(codes[pick])
        at = sums.argmax(1)
        top = np.maximum(np.take_along_axis(sums, at[:, None], 1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(top @ model.out[:-1] + model.out[-1], -30, 30))) - target[pick]) / len(pick)
        back = error[:, None] * model.out[:-1] * (top > 0)
        grads = [np.zeros_like(model.filters), back.sum(0), np.append(top.T @ error, error.sum())]
        for k in range(width):
            np.add.at(grads[0][k], (np.take_along_axis(x, at + k, 1), np.arange(filters)), back)
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    logits, y = model.logits(codes[:held]), target[:held]
    if held:
        choices = np.geomspace(0.5, 20, 80)  # held-out parts that are told apart without error would ask for certainty
        model.temperature = float(choices[np.argmin([np.logaddexp(0, -(2 * y - 1) * logits / t).mean() for t in choices])])
    found = np.sort(logits[y == 1])
    enough = found[int((1 - recall) * len(found))] if len(found) else 30.0
    other = logits[y == 0].max() if (y == 0).any() else enough
    middle = min(enough, (enough + other) / 2) / model.temperature
    model.threshold = float(1 / (1 + np.exp(-np.clip(middle, -30, 30))))
    return model


def _texts(column: pa.Array) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
    """(row, text, rule spans) of every text; the rules only run where one of their signs occurs."""
    hint = pc.fill_null(pc.match_substring_regex(column, _HINT), False).to_pylist()
    for i, text in enumerate(column):
        text = text.as_py() or ""
        yield i, text, rule_spans(text) if hint[i] else []


def label_findings(docs: DataFrame) -> DataFrame:
    """(doc_id, text, start, end, label) for each part of a candidate in `docs`: 1 if a rule finds it, else 0.

    `text` is the 100 characters or so around the part. Parts that hold only
    the edge of a finding are left out. Most candidates are long ordinary
    words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text, covered in _texts(batch.column(1)):
                for start, end in itertools.chain.from_iterable(parts(*span) for span in candidates(text)):
                    low = max(0, start - BEFORE)
                    shared = max((min(end, b) - max(start, a) for _, a, b in covered), default=0)
                    if shared <= 0 or shared >= LEAST // 2:
                        rows.append((batch.column(0)[i].as_py(), text[low : end + LENGTH], start - low, end - low, int(shared > 0)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))], names=["doc_id", "text", "start", "end", "label"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(read, "doc_id bigint, text string, start int, end int, label int")


def train_secret_model(findings: DataFrame, per_label: int = 12_000) -> SecretModel | None:
    """Fit on about `per_label` rows of each label of `findings` (doc_id, text, start, end, label)."""
    rows = balanced_sample(findings, "label", per_label).collect()
    return fit([(r.text, r.start, r.end, r.label) for r in sorted(rows, key=lambda r: (r.doc_id is None, tuple(r)))])


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """The columns of `docs`, plus secrets: array of (kind, start, end, score) found in the whole `text`.

    Spans count characters, the end is exclusive. All matches of the rules
    are kept with score 1. Candidates that touch none of them are added with
    kind `model` if the network's score reaches its threshold; the score is
    the highest of any part, so a key is found wherever a long path or
    address holds it. The array is
    in order of start, then kind as listed; it is empty for a null text. An
    existing column called secrets is replaced.
    """
    docs = docs.drop("secrets")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 1000):
                yield scan(whole.slice(k, 1000))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans: list[list[tuple]] = [[] for _ in range(len(batch))]
        views, owners = [], []
        for i, text, base in _texts(batch.column(place)):
            spans[i] = [(*span, 1.0) for span in base]
            for start, end in candidates(text) if shared.value else ():
                if not any(a < end and start < b for _, a, b in base):
                    for part in parts(start, end):
                        views.append(view(text, *part))
                        owners.append((i, start, end))
        if views:
            best: dict[tuple[int, int, int], float] = {}
            for owner, score in zip(owners, shared.value.score(views).tolist()):
                best[owner] = max(score, best.get(owner, 0.0))
            for (i, start, end), score in best.items():
                if score >= shared.value.threshold:
                    spans[i].append(("model", start, end, score))
        out = [[dict(zip(("kind", "start", "end", "score"), x)) for x in sorted(own, key=lambda x: (x[1], KINDS.index(x[0])))] for own in spans]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind_type)], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(read, with_fields(docs, "secrets array<struct<kind: string, start: int, end: int, score: double>>"))
