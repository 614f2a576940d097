"""Rare words that are one letter away from a much more frequent word.

Every word is marked at its end and rotated so that each of its letters comes
last once. In the sorted rotations, words that differ in one letter share all
but the last letter, and a word with one letter less is exactly what they
share. So each group of the sorted list holds the neighbours by one edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import written

WORD = re.compile("[a-zÀ-ÿ]+")  # after A-Z became lower case
END = "$"
LEAST_LENGTH, LEAST_COUNT, TIMES = 7, 2, 10
_HELD = 200_000  # words that a task counts before it hands them on


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of all whole texts of `docs` (text) that are long and frequent enough.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF. Only
    A-Z become lower case. A null text has no words.
    """

    def rows(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], names=["word", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                count.update(w for w in WORD.findall((text.as_py() or "").encode().lower().decode()) if len(w) >= least_length)
                if len(count) >= _HELD:
                    yield rows(count)
                    count.clear()
        yield rows(count)

    found = docs.select(F.col("text").cast("string")).mapInArrow(read, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """(shared, letter, n): what a rotation of a word shares with its neighbours, and its last letter.

    Each of the word's rotations also stands for itself, without a letter, so
    that it meets words with one letter more.
    """
    i, length = F.col("i"), F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("i"))
    ahead = F.substring("word", F.lit(1), i)
    whole = F.struct(F.concat(F.substring("word", i + 1, length), F.lit(END), ahead).alias("shared"), F.lit("").alias("letter"))
    cut = F.struct(F.concat(F.substring("word", i + 2, length), F.lit(END), ahead).alias("shared"), F.substring("word", i + 1, F.lit(1)).alias("letter"))
    both = turned.select("n", F.explode(F.when(i < length, F.array(whole, cut)).otherwise(F.array(whole))).alias("r"))
    return both.select("r.shared", "r.letter", "n")


def _word(shared: str, letter: str) -> str:
    after, before = shared.split(END)
    return before + letter + after


def _first_two(group: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each group of an ascending array, and places of its first and second member, or -1."""
    size = np.bincount(group, minlength=n_groups)
    first = np.cumsum(size) - size
    return size, np.where(size > 0, first, -1), np.where(size > 1, first + 1, -1)


def _neighbours(table: pa.Table, start: np.ndarray) -> pa.RecordBatch:
    """(word, near, form, form_n) from whole groups that begin at `start`, most frequent words first.

    A row says how many near words its group adds to a word, and which is the
    most frequent of them. Every edit counts once: of a run of equal letters,
    only the first is taken as the one that a shorter word lacks.
    """
    size = np.diff(np.append(start, len(table)))
    group = np.repeat(np.arange(len(start)), size)
    kept = np.flatnonzero((size > 1)[group])
    table, group = table.take(pa.array(kept)), group[kept]
    shared, letter, n = table.column(0).to_pylist(), table.column(1).to_pylist(), table.column(2).to_numpy()
    has = np.array([x != "" for x in letter], bool)
    new = np.array([x != "" and not s.endswith(x) for s, x in zip(shared, letter)], bool)
    cut, longer, short = np.flatnonzero(has), np.flatnonzero(new), np.flatnonzero(~has)
    me, other, near = [], [], []
    count, first, second = _first_two(group[cut], len(start))  # words of one length
    best = np.where(first[group[cut]] == np.arange(len(cut)), second[group[cut]], first[group[cut]])
    more = count[group[cut]] > 1
    me.append(cut[more]), other.append(cut[best[more]]), near.append(count[group[cut]][more] - 1)
    count, first, _ = _first_two(group[longer], len(start))  # the shorter word, and those with one letter more
    some = count[group[short]] > 0
    me.append(short[some]), other.append(longer[first[group[short]][some]]), near.append(count[group[short]][some])
    exists, place, _ = _first_two(group[short], len(start))
    some = exists[group[longer]] > 0
    me.append(longer[some]), other.append(short[place[group[longer]][some]]), near.append(np.ones(some.sum(), np.int64))
    me, other = np.concatenate(me), np.concatenate(other)
    text = lambda rows: pa.array([_word(shared[i], letter[i]) for i in rows.tolist()], pa.string())
    return pa.RecordBatch.from_arrays([text(me), pa.array(np.concatenate(near)), text(other), pa.array(n[other])], names=["word", "near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of `words` (word, n) with a neighbour by one edit.

    n_near counts the neighbours, and form is the most frequent of them, the
    first in code-point order among equals. Rotations are sorted over the
    cluster; a group has one row per letter of the alphabet at most, so no
    frequent word or letter makes a large one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            key = table.column(0).combine_chunks()
            change = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1
            start = np.concatenate([[0], change])
            held = table.slice(int(start[-1]))  # the last group may go on in the next batch
            if len(start) > 1:
                yield _neighbours(table.slice(0, int(start[-1])), start[:-1])
        if held is not None:
            yield _neighbours(held, np.array([0]))

    turned = rotations(words).repartition("shared").sortWithinPartitions("shared", F.desc("n"), "letter")
    found = turned.mapInArrow(scan, "word string, near bigint, form string, form_n bigint")
    best = F.min(F.struct(-F.col("form_n"), F.col("form").alias("form"), F.col("form_n").alias("form_n")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select("word", "n_near", "b.form", "b.form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for `forms` (word, form): the last word that forms lead to.

    A form is several times as frequent as its word, so chains are short, and
    each pass doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of `words` (word, n).

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. The form of a word is its most frequent near word, if that
    is at least `times` as frequent, else null; `times` is above 1. root
    follows forms to the last word, and is the word itself without one. Words
    are distinct and without `$`; an empty table gives an empty result.
    """
    words = written(words.select("word", F.col("n").cast("bigint")), "words")
    found = words.join(near_words(words), "word", "left")
    enough = F.col("form_n") >= times * F.col("n")
    found = written(found.select("word", F.when(enough, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(enough, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
