"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from equilens.llm.spelling_variants import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(count, times=10):
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if count[v] >= times * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count[form[w]] if w in form else None) for w, n in count.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(6)
    count = {"".join(rng.choices("aabéÉ", k=rng.randint(3, 6))): rng.choice([2, 3, 20, 30, 300, 5000]) for _ in range(500)}
    words = spark.createDataFrame([(w, n, 1) for w, n in count.items()], "word string, n bigint, root int")
    assert {tuple(r) for r in group_variants(words).collect()} == grouped(count)
    assert group_variants(words.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Strasse STRASSE strasse2strasse ÉCOLE école", "straße straße", "×÷×÷×÷× ×÷×÷×÷×", "shortly " * 4000, "shortly·shortly"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string").repartition(3)
    want = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)))
    assert {r.word: r.n for r in count_words(docs).collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert count_words(docs.limit(0)).count() == 0
