"""Benchmark items inside documents, found by latent semantic retrieval and verified word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import corpus_sum
from equilens.llm.tokens import ALPHANUMERIC, Words, mix
from equilens.llm.tokens import words as byte_words

PASSAGE = 32  # words; two neighbouring passages are compared with an item at a time
RANK = 64
COSINE = 0.3
SURE, PARAPHRASE = 0.8, 0.65  # shares of an item's words found in order
ANSWER_WORDS = 4
BITS = 1024  # of the map of a text's words
_LAYERS = 64


def words(column: pa.Array) -> Iterator[Words]:
    """Runs of letters and digits of each text, in lower case."""
    return byte_words(pc.utf8_lower(column), ALPHANUMERIC)


@dataclass
class Items:
    """A block of benchmark items and the terms that occur in them."""

    ids: list[int]
    texts: list[np.ndarray]  # word hashes of each item
    answers: list[np.ndarray]

    def __post_init__(self):
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.texts]))
        self.slots = np.zeros(1 << 16, bool)
        self.slots[self.terms & np.uint64(0xFFFF)] = True

    def hits(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `found` that hold a term, and the number of that term."""
        at = np.flatnonzero(self.slots[found & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(self.terms, found[at]), len(self.terms) - 1)
        right = self.terms[term] == found[at]
        return at[right], term[right]


def passages(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage of every word, and row and first word of every passage."""
    count = found.counts()
    first = np.cumsum(count) - count
    inside = np.arange(len(found.row)) - first[found.row]
    number = np.cumsum(inside % PASSAGE == 0) - 1
    start = np.flatnonzero(inside % PASSAGE == 0)
    return number, found.row[start], start


def _sums(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of `rows` per value of the ascending `group`, 0 to n - 1.

    The k-th rows of all groups that have one are added at once, up to
    _LAYERS; what larger groups have beyond that is summed group by group.
    """
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    if not len(group):
        return out
    begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(begin, len(group)))
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    total = np.zeros((len(begin), rows.shape[1]), rows.dtype)
    for k in range(min(_LAYERS, int(size[0]))):
        live = int(np.searchsorted(-size, -k))
        total[:live] += rows[begin[:live] + k]
    for i in range(int(np.searchsorted(-size, -_LAYERS))):
        total[i] += rows[begin[i] + _LAYERS : begin[i] + size[i]].sum(0)
    out[group[begin]] = total
    return out


def _gram(passage: np.ndarray, term: np.ndarray, n: int, weight: np.ndarray, test: np.ndarray, total: np.ndarray) -> None:
    """Add A'(A test) to `total` for the n unit-length TF-IDF passages A."""
    length = np.sqrt(np.bincount(passage, weight[term] ** 2, n))[:, None]
    scale = (1 / np.maximum(length, 1e-9)).astype(np.float32)
    heavy = weight[:, None].astype(np.float32)
    seen = _sums(passage, (heavy * test)[term], n) * scale**2
    order = np.argsort(term, kind="stable")
    total += _sums(term[order], seen[passage[order]], len(weight)) * heavy


def latent_space(docs: DataFrame, items: Items, rank: int = RANK, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Term vectors of a randomised SVD over every passage of `docs` (text), with the terms' weights folded in.

    Two distributed passes: passage frequencies, then the product of the
    TF-IDF Gram matrix with a random test matrix, from which the leading
    singular vectors follow. Its size is terms x rank, whatever the corpus.
    The items count as much as all passages, so that their terms are
    represented even if the corpus hardly uses them.
    """
    size = len(items.terms)

    def frequency(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for found in words(batch.column(0)):
            number, row, _ = passages(found)
            at, term = items.hits(found.hash)
            total[:size] += np.bincount(np.unique(number[at] * size + term) % size, minlength=size)
            total[size] += len(row)

    counts = corpus_sum(docs, frequency, size + 1, "float64")
    n = max(counts[size], 1.0)
    weight = np.log1p(n / np.maximum(counts[:size], 1))  # never 0: an item may itself be in many passages
    rank = min(rank, size)
    test = np.random.default_rng(seed).normal(size=(size, rank)).astype(np.float32)

    def sketch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for found in words(batch.column(0)):
            number, row, _ = passages(found)
            at, term = items.hits(found.hash)
            _gram(number[at], term, len(row), weight, test, total.reshape(size, rank))

    seen = corpus_sum(docs, sketch, size * rank, "float64").reshape(size, rank)
    own = np.zeros((size, rank))
    item = np.repeat(np.arange(len(items.texts)), [len(x) for x in items.texts])
    _gram(item, np.searchsorted(items.terms, np.concatenate(items.texts)), len(items.texts), weight, test, own)
    seen = seen / max(np.linalg.norm(seen), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    core = test.T.astype(np.float64) @ seen
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-7
    basis, _, _ = np.linalg.svd(seen @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (weight[:, None] * basis).astype(np.float32), weight


def in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _word_bits(group: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """One bit map per group, with a bit for each of its words; words may share one."""
    out = np.zeros((n, BITS // 64), np.uint64)
    bit = mix(word) % np.uint64(BITS)
    np.bitwise_or.at(out.reshape(-1), group * (BITS // 64) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out


def _spread(bits: np.ndarray, row: np.ndarray, reach: int) -> np.ndarray:
    """Bit maps of all passages that `around` takes, for every passage."""
    out = bits.copy()
    for k in range(1, min(reach + 2, len(row))):
        same = (row[k:] == row[:-k])[:, None]
        out[:-k] |= np.where(same, bits[k:], 0)
        if k <= reach:
            out[k:] |= np.where(same, bits[:-k], 0)
    return out


@dataclass
class WordFilter:
    """Tells which pairs of a passage and an item can share enough words, by bit maps alone."""

    bits: np.ndarray  # one map per item
    least: np.ndarray  # bits that an item shares with any text that has enough of its words
    reach: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> WordFilter:
        size = np.array([len(x) for x in texts])
        bits = _word_bits(np.repeat(np.arange(len(texts)), size), np.concatenate(texts), len(texts))
        return cls(bits, np.ceil(PARAPHRASE * size - 1e-9) - size + np.bitwise_count(bits).sum(1), 1 + size // PASSAGE)

    def pairs(self, cosine: np.ndarray, first: int, spread: dict[int, np.ndarray]) -> np.ndarray:
        """(passage, item) of the pairs above the cosine limit that can share enough words.

        `cosine` has the passages from `first` on; `spread` has their words by reach.
        """
        passage, item = np.nonzero(cosine >= COSINE)
        keep = np.zeros(len(item), bool)
        for reach, near in spread.items():
            at = np.flatnonzero(self.reach[item] == reach)
            for k in range(0, len(at), 1 << 16):
                part = at[k : k + (1 << 16)]
                shared = np.bitwise_count(near[first + passage[part]] & self.bits[item[part]]).sum(1, dtype=np.int64)
                keep[part] = shared >= self.least[item[part]]
        return np.column_stack([first + passage[keep], item[keep]])


def _read_items(benchmark: DataFrame) -> Items:
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = sorted(tuple(r) for r in benchmark.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")), F.coalesce(answer, F.lit(""))).collect())
    hashes = []
    for column in (1, 2):
        own = [np.zeros(0, np.uint64)] * len(rows)
        for found in words(pa.array([r[column] for r in rows], pa.string())):
            for i, part in enumerate(np.split(found.hash, np.cumsum(found.counts())[:-1])):
                own[found.first_row + i] = part
        hashes.append(own)
    kept = [i for i, text in enumerate(hashes[0]) if len(text)]
    return Items([rows[i][0] for i in kept], [hashes[0][i] for i in kept], [hashes[1][i] if len(hashes[1][i]) else hashes[0][i][-ANSWER_WORDS:] for i in kept])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, block: int = 20_000) -> DataFrame:
    """(doc_id, item_id, overlap, cosine, has_answer, first_word) for every item found in a document.

    Every pair of neighbouring 32-word passages of every whole text is
    compared with all items by cosine in the latent space. Around each
    candidate, the share of the item's words that occur there in the same
    order is measured. From 0.8 on the item is found; from 0.65 on it counts
    as a paraphrase if its answer occurs there too. The answer is the
    benchmark's `answer` column, or else the item's closing words. One row
    per document row and item, the best match; null or blank texts and items
    match nothing. Items are taken in blocks of `block` item ids, so the
    part that is sent to the executors has a fixed size.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    benchmark = benchmark.withColumn("block", F.floor(F.col("item_id") / block))
    out = None
    for (number,) in sorted(tuple(r) for r in benchmark.where("item_id is not null").select("block").distinct().collect()):
        items = _read_items(benchmark.where(F.col("block") == number).drop("block"))
        if items.ids:
            found = _search(docs, items)
            out = found if out is None else out.unionByName(found)
    return _search(docs.limit(0), Items([], [], [])) if out is None else out


def around(row: np.ndarray, passage: int, reach: int) -> tuple[int, int]:
    """First and last passage of the same row within `reach` of a passage and its neighbour."""
    low, high = passage, min(passage + 1, len(row) - 1)
    high -= row[high] != row[passage]
    while low > 0 and passage - low < reach and row[low - 1] == row[passage]:
        low -= 1
    while high + 1 < len(row) and high - passage <= reach and row[high + 1] == row[passage]:
        high += 1
    return low, int(high)


def _search(docs: DataFrame, items: Items) -> DataFrame:
    fields = "doc_id bigint, item_id bigint, overlap double, cosine double, has_answer boolean, first_word bigint"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], fields)
    vectors, weight = latent_space(docs.select("text"), items)
    aims = np.stack([vectors[np.searchsorted(items.terms, x)].sum(0) for x in items.texts])
    aims /= np.maximum(np.linalg.norm(aims, axis=1, keepdims=True), 1e-9)
    shared = docs.sparkSession.sparkContext.broadcast((items, vectors, weight > 0, aims.T.copy()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, heavy, aims = shared.value
        sieve = WordFilter.of(items.texts)
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            for found in words(batch.column(1)):
                number, row, start = passages(found)
                if not len(row):
                    continue
                at, term = items.hits(found.hash)
                at, term = at[heavy[term]], term[heavy[term]]
                place = _sums(number[at], vectors[term], len(row) + 1)
                joined = place[:-1] + place[1:] * np.append(row[1:] == row[:-1], False)[:, None]
                joined /= np.maximum(np.linalg.norm(joined, axis=1, keepdims=True), 1e-9)
                end = np.append(start, len(found.hash))
                bits = _word_bits(number[at], items.terms[term], len(row))
                spread = {r: _spread(bits, row, r) for r in np.unique(sieve.reach).tolist()}
                for k in range(0, len(row), 4096):
                    cosine = joined[k : k + 4096] @ aims
                    for p, j in sieve.pairs(cosine, k, spread).tolist():
                        item = items.texts[j]
                        low, high = around(row, p, 1 + len(item) // PASSAGE)
                        region = found.hash[start[low] : end[high + 1]]
                        share = in_order(item, region) / len(item)
                        key = (found.first_row + int(row[p]), j)
                        if share >= PARAPHRASE and (key not in best or share > best[key][0]):
                            answer = bool(np.isin(items.answers[j], region).all())
                            if share >= SURE or answer:
                                best[key] = (share, float(cosine[p - k, j]), answer, int(start[low] - start[np.searchsorted(row, row[p])]))
            ids = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
            columns = list(zip(*best.values())) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([items.ids[j] for _, j in best], pa.int64()), *(pa.array(x, t) for x, t in zip(columns, (pa.float64(), pa.float64(), pa.bool_(), pa.int64())))],
                names=["doc_id", "item_id", "overlap", "cosine", "has_answer", "first_word"])

    return docs.mapInArrow(read, fields)
