"""Infilling texts against plain slicing, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.llm.fill_in_middle import RankIndex, fill_in_middle, restored

rng = random.Random(5)
TEXTS = [None, "", "x", "é", "<P> stands here", "a <M>", "<S", ">" * 9, "😀é中a" * 2000, "a" * 40_000 + "中" * 40_000, "word " * 9000]
TEXTS += ["".join(rng.choices("ab é中😀<>PSM", k=rng.randint(1, 60))) for _ in range(300)]


def expected(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_text_is_cut_as_by_slicing_and_restored(spark):
    rows = [(i, t, "old", i) for i, t in enumerate(TEXTS)] + [(None, "no id at all", "old", 1), (3, "again", "old", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, other int")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("steps", [[], [1] * 50_000, [1] * 20_000 + [3] * 20_000 + [4, 1] * 9000, [1, 1000] * 300 + [1] * 40_000])
def test_index_gives_every_offset(steps):
    offsets = np.concatenate([[0], np.cumsum(steps)]).astype(np.int64)
    index = RankIndex.fit(offsets)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(index.first) < 2 + len(offsets) / 100 or 1000 in steps
