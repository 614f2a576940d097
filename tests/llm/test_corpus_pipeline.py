"""The corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from tests.llm.test_operators import prose


def test_each_stage_drops_only_its_own_rows(spark, tmp_path):
    rng = random.Random(31)
    text = lambda lang: prose(rng, lang, 90)
    item = " ".join(f"{w}9" for w in text("xx").split()[:30])
    base = [text(rng.choice(["xx", "yy"])) for _ in range(60)]
    near = " ".join([*base[3].split()[:-1], "edited"])
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100, base[0]), (101, near), (102, f"{text('xx')} {item} {text('xx')}"), (103, "12 34"), (104, None)]
    rows += [(None, f"{text('yy')} {item}"), (None, text("yy")), (5, " ".join([*base[4].split()[:-1], "other"]))]  # no id, and a repeated one
    lang = lambda t: None if not t else "yy" if "sch" in t or "ung" in t else "xx"
    docs = [(i, t, lang(t), "s", 0.0, 1) for i, t in rows]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, score double, number int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(k)))
        after = spark.read.parquet(str(tmp_path / str(k)))
        assert after.columns == docs.columns
        docs, kept[name] = after, sorted((r.doc_id for r in after.collect()), key=str)
    ids = sorted([*range(60), 100, 101, 102, None, None, 5], key=str)
    less = lambda *gone: ids.remove(gone[0]) or ids
    assert kept["language"] == ids
    assert kept["exact duplicates"] == less(100)
    less(101)
    assert kept["near duplicates"] == less(5)
    less(102)
    assert kept["decontamination"] == less(None)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((r.doc_id for r in tokens.collect()), key=str) == ids and tokens.where("n_tokens != size(ids)").isEmpty()
