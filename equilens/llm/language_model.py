"""A Katz backoff language model counted over a corpus and applied to every token of it.

Words are predicted from the word before. Up to half a million frequent words
are classes of their own. All others, seen or not, are dealt over as many shared
classes by their hash, so every word has statistics of its pairs, and tasks
hold what they need of the contexts, whatever the vocabulary:

    P(w | h) = P(class of w | class of h) * P(w | class of w)

The first factor backs off from pairs to single classes, with Good-Turing
discounts and weights that make every distribution sum to one. The second is
the word's share of its class, by its own count. An unseen word is one of as
many equally likely unseen words as there are shared classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import KeyedTable, corpus_sum
from equilens.llm.tokens import Words, mix, words

BITS = 20  # of a class
CLASSES, SHARED = 1 << BITS, 1 << BITS - 1  # classes from SHARED on are shared by rare words
EDGE = 0  # class of the end of a text, which is also the context of its first word
WORD = np.uint64(1 << 62)  # marks the keys of words among those of pairs; on its own it is the end
_LOW = np.uint64((1 << 62) - 1)
DISCOUNTED = 5  # counts above this are taken as they are
HELD_PAIRS = 3 << 20  # most frequent pairs that each task holds
GAIN_BITS, GAIN_UNIT = 22, 1 << 16  # of a log10 difference between -32 and 32, sent along with a pair in one number
SUMMED = 1 << 23  # n-grams that a task adds up by class, so that its sums are small beside them


def word_keys(word: np.ndarray) -> np.ndarray:
    """Keys of words, from their hashes."""
    return word & _LOW | WORD


@dataclass
class Discounts:
    """Good-Turing discounted counts, and the count mass left for what was not seen."""

    ratio: list[float]  # of counts 1 to DISCOUNTED

    @classmethod
    def fit(cls, times: dict[int, int]) -> Discounts:
        """`times[c]` is how many n-grams occur c times. Half a count is taken off where the estimate is not defined."""
        n = [times.get(c, 0) for c in range(DISCOUNTED + 2)]
        ratio = []
        tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
        for c in range(1, DISCOUNTED + 1):
            value = ((c + 1) * n[c + 1] / (c * n[c]) - tail) / (1 - tail) if n[c] and tail < 1 else 0
            ratio.append(value if 0 < value < 1 else 1 - 0.5 / c)
        return cls(ratio)

    def of(self, count: np.ndarray) -> np.ndarray:
        """The discounted counts."""
        table = np.array([1.0, *self.ratio, 1.0])
        return count * table[np.minimum(count, DISCOUNTED + 1).astype(np.int64)]

    def column(self, count: Column) -> Column:
        """The discounted counts of a column."""
        out = count.cast("double")
        for c, ratio in enumerate(self.ratio, 1):
            out = F.when(count == c, F.lit(c * ratio)).otherwise(out)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the ascending keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def pairs(found: Words, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, context << BITS | class) of every word and end, given the class of each word."""
    count = found.counts()
    end = np.cumsum(count) + np.arange(found.n_rows)  # where the end tokens go
    tokens, row = np.full(len(kind) + found.n_rows, EDGE, np.int64), np.repeat(np.arange(found.n_rows), count + 1)
    inside = np.ones(len(tokens), bool)
    inside[end] = False
    tokens[inside] = kind
    before = np.concatenate([[EDGE], tokens[:-1]])
    return row, before << BITS | tokens


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def _count(docs: DataFrame, read) -> DataFrame:
    """(gram, n) summed over `read(column)`, which yields arrays of keys; tasks add up before Spark does."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for part in read(batch.column(0)):
                key, n = np.unique(part, return_counts=True)
                keys.append(key), counts.append(n)
                held += len(key)
                if held > 4_000_000:
                    key, n = _totals(keys, counts)
                    keys, counts, held = [key], [n], len(key)
                    if held > 2_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["gram", "n"])
                        keys, counts, held = [], [], 0
        if keys:
            key, n = _totals(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["gram", "n"])

    total = docs.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return total.sortWithinPartitions("gram")  # neighbours share most of their bytes, which then compress


def _most_frequent(table: DataFrame, times: dict[int, int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most `most` n-grams, all those from some count on, as ascending keys and counts."""
    least, total = 1, 0
    for n in sorted(times, reverse=True):
        total += times[n]
        if total > most:
            least = n + 1
            break
    found = table.where(F.col("n") >= least).toArrow()
    key, n = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(key)
    return key[order], n[order].astype(np.int32) if len(n) and n.max() < 1 << 31 else n[order]


def _histogram(table: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in table.groupBy("n").count().collect()}


@dataclass
class Katz:
    """The model: count tables in shared storage, and arrays of a fixed largest size."""

    table: DataFrame  # (gram, n) of all words and pairs
    tokens: int
    distinct: int
    ends: int  # number of texts
    word_discounts: Discounts
    pair_discounts: Discounts
    words: tuple[np.ndarray, np.ndarray]  # frequent words and their counts
    pairs: tuple[np.ndarray, np.ndarray]  # frequent pairs and their counts
    classes: np.ndarray  # ascending words that are a class of their own; the first is class 1
    class_share: np.ndarray  # P(class)
    unseen: float  # P(an unseen word)
    scale: float  # what the discounted count of a word is multiplied with for P(word)
    seen_log: np.ndarray  # per context: log10 of what a discounted pair count is multiplied with
    backoff_log: np.ndarray  # per context: log10 of the backoff weight


def _classes(classes: np.ndarray, word: np.ndarray) -> np.ndarray:
    at, known = _find(classes, word)
    other = SHARED + (word >> np.uint64(30) & np.uint64(SHARED - 1)).astype(np.int64)
    return np.where(known, at + 1, np.where(word == WORD, EDGE, other))


def _class_sums(table: DataFrame, distinct: int, read) -> np.ndarray:
    """Two sums per class, shape (2, CLASSES), over `read(gram, n)`, which yields a class and two values per n-gram."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        at, *values = read(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        for i, value in enumerate(values):
            np.add.at(total, i * CLASSES + at, value.astype(np.float64))

    return corpus_sum(table.coalesce(-(-max(distinct, 1) // SUMMED)), add, 2 * CLASSES, "float64").reshape(2, CLASSES)


def train(docs: DataFrame) -> Katz:
    """Count the words and pairs of every text of `docs` (text); null is an empty text."""
    docs = docs.select(F.col("text").cast("string"))

    def read_words(column: pa.Array) -> Iterator[np.ndarray]:
        for found in words(column):
            yield np.concatenate([word_keys(found.hash), np.full(found.n_rows, WORD)])

    with KeyedTable(docs.sparkSession, "counts", "gram bigint, n bigint", "gram") as counts:
        counts.add(_count(docs, read_words))
        single = counts.read().where(F.col("gram") >= int(WORD))
        times = _histogram(single)
        tokens, distinct = sum(c * n for c, n in times.items()), sum(times.values())
        held = _most_frequent(single, times, SHARED - 1)
        classes = held[0][held[0] != WORD]
        discounts = Discounts.fit(times)
        kept = sum(n * float(discounts.of(np.array([c]))[0]) for c, n in times.items())
        left = max(tokens - kept, 0.5)
        unseen, scale = left / (left + kept) / SHARED, 1 / (left + kept)
        shared = docs.sparkSession.sparkContext.broadcast(classes)

        def read_pairs(column: pa.Array) -> Iterator[np.ndarray]:
            for found in words(column):
                yield pairs(found, _classes(shared.value, word_keys(found.hash)))[1].astype(np.uint64)

        counts.add(_count(docs, read_pairs))
        table = counts.read()
        double = table.where(F.col("gram") < int(WORD))
        pair_times = _histogram(double)
        pair_discounts = Discounts.fit(pair_times)

    count, share = _class_sums(single, distinct, lambda gram, n: (_classes(shared.value, gram.view(np.uint64)), n, discounts.of(n) * scale))
    share[SHARED:] += unseen
    shares = docs.sparkSession.sparkContext.broadcast(share)
    seen, covered = _class_sums(double, sum(pair_times.values()), lambda gram, n: (gram >> BITS, pair_discounts.of(n), shares.value[gram & CLASSES - 1]))
    seen_log, backoff_log = context_weights(count, seen, covered)
    return Katz(table, tokens, distinct, int(count[EDGE]), discounts, pair_discounts, held, _most_frequent(double, pair_times, HELD_PAIRS), classes, share, unseen, scale, seen_log, backoff_log)


def context_weights(count: np.ndarray, seen: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 factors for seen and unseen successors of each context, so that all together sum to one.

    `count` is the context's count, `seen` the discounted counts of its pairs,
    `covered` the class probability of its successors. At least one count in
    count + 1 is left for unseen successors, and nothing if there are none.
    """
    known = count > 0
    left = np.where(known, np.maximum(1 - seen / np.maximum(count, 1), 1 / (count + 1)), 1.0)
    rest = 1 - covered
    left = np.where(rest > 1e-9, left, 0)
    with np.errstate(divide="ignore"):
        return np.log10((1 - left) / np.maximum(seen, 1e-300)), np.where(left > 0, np.log10(np.maximum(left, 1e-300) / np.maximum(rest, 1e-9)), -300.0)


def score(docs: DataFrame, model: Katz) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of `docs` (doc_id, text).

    Tokens are the words of the whole text, with A-Z in lower case, and one
    end; a null or blank text has just the end. n_known counts the tokens
    seen in training. score is the model's log10 probability of the text,
    base_score that of single tokens with 0.1 added to every count. Rows that
    repeat a doc_id are scored one by one.

    Tasks hold the frequent n-grams. What a text has of others becomes rows
    that Spark joins with the count tables, so the tables can outgrow any
    executor, and no key of that join is frequent.
    """
    arrays = (model.words, model.pairs, model.classes, model.class_share, model.seen_log, model.backoff_log)
    shared = docs.sparkSession.sparkContext.broadcast(arrays)
    tokens, distinct, end_count, unseen, scale = model.tokens, model.distinct, model.ends, model.unseen, model.scale
    word_discounts, pair_discounts = model.word_discounts, model.pair_discounts
    size = tokens + 0.1 * (distinct + 1)
    fields = "row bigint, ask bigint, n int, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known_words, word_counts), (pair_keys, pair_counts), classes, share, seen_log, backoff_log = shared.value
        share_log = np.log10(np.maximum(share, 1e-300))
        for batch in batches:
            for found in words(batch.column(1)):
                n = found.n_rows
                key = word_keys(found.hash)
                kind = _classes(classes, key)
                at, held = _find(known_words, key)
                count = np.where(held, word_counts[at] if len(known_words) else 0, 0)
                base = np.bincount(found.row, np.log10((count + 0.1) / size), n) + np.log10((end_count + 0.1) / size)
                rare = kind >= SHARED  # taken as unseen until their counts are joined
                total = np.zeros(n) + np.bincount(found.row[rare], np.log10(unseen) - share_log[kind[rare]], n)
                known = np.bincount(found.row[held], minlength=n) + (end_count > 0)
                row, pair = pairs(found, kind)
                at, there = _find(pair_keys, pair.astype(np.uint64))
                context = pair >> BITS
                absent = backoff_log[context] + share_log[pair & CLASSES - 1]
                if len(pair_keys):
                    value = np.where(there, seen_log[context] + np.log10(pair_discounts.of(pair_counts[at])), absent)
                else:
                    value = absent
                total += np.bincount(row, value, n)

                ids = batch.column(0).slice(found.first_row, n)
                text = np.concatenate([[np.uint64(0)], np.cumsum(found.hash * (mix(np.arange(len(found.hash), dtype=np.uint64) - (np.cumsum(found.counts()) - found.counts()).astype(np.uint64)[found.row]) | np.uint64(1)))])
                end = np.cumsum(found.counts())
                mark = mix(text[end] - text[end - found.counts()] + mix(ids.fill_null(-1).to_numpy().view(np.uint64))).view(np.int64)
                asked = np.concatenate([found.row[~held], row[~there]])
                gain = np.clip(np.rint(((seen_log[context] - absent)[~there] + 32) * GAIN_UNIT), 0, (1 << GAIN_BITS) - 1).astype(np.int64)
                grams = np.concatenate([key[~held].view(np.int64), pair[~there] << GAIN_BITS | gain])
                order = np.lexsort((grams, asked))
                asked, grams = asked[order], grams[order]
                first = np.flatnonzero(np.concatenate([[True], (asked[1:] != asked[:-1]) | (grams[1:] != grams[:-1])])) if len(asked) else np.zeros(0, np.int64)
                times = np.diff(np.append(first, len(asked)))
                k = len(first)
                later = lambda values, kind: pa.concat_arrays([pa.nulls(k, kind), pa.array(values, kind)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([mark[asked[first]], mark])), pa.array(np.concatenate([grams[first], -1 - (mark & 0xFFFFFFFF)])),
                    pa.array(np.concatenate([times, np.zeros(n)]).astype(np.int32)),
                    pa.concat_arrays([pa.nulls(k, pa.int64()), ids.cast(pa.int64())]), later(found.counts() + 1, pa.int64()), later(known, pa.int64()), later(base, pa.float64()), later(total, pa.float64()),
                ], names=["row", "ask", "n", "doc_id", "n_tokens", "n_known", "base", "score"])

    asked = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(read, fields)
    ask, word = F.col("ask"), F.col("ask") >= int(WORD)
    gram = F.when(word | (ask < 0), ask).otherwise(F.shiftright(ask, GAIN_BITS))
    table = model.table.select("gram", F.col("n").alias("c")).hint("merge")
    found = asked.join(table, gram == table["gram"], "left")
    base = F.log10((F.col("c") + 0.1) / 0.1)
    own = F.log10(word_discounts.column(F.col("c")) * scale) - float(np.log10(unseen))
    pair = ask.bitwiseAND((1 << GAIN_BITS) - 1) / GAIN_UNIT - 32 + F.log10(pair_discounts.column(F.col("c")))
    add = lambda mine, extra: F.sum(F.coalesce(F.col(mine), F.lit(0.0)) + F.coalesce(F.col("n") * extra, F.lit(0.0)))
    total = found.groupBy("row").agg(
        F.count("n_tokens").alias("copies"), F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(word & F.col("c").isNotNull(), F.col("n")), F.lit(0))).alias("n_known"),
        add("base", F.when(word, base)).alias("base_score"), add("score", F.when(word, own).otherwise(pair)).alias("score"))
    total = total.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return total.select("doc_id", "n_tokens", (F.col("n_known") / F.col("copies")).cast("bigint").alias("n_known"), *((F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")))
