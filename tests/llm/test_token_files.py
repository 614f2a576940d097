"""Token files against the tokenizers library, and their compressed sequences against plain arrays."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from equilens.llm import token_files
from equilens.llm.token_files import AscendingIntegers, PieceEncoder, TokenFile

ODD = [None, "", " ", "  two  spaces ", "it's é à là <|endoftext|> end", "中文 字　x   y", "a" * 5000, "word " * 3000, "tab\t \n x", "don't 's 12 a1 !! ?", "É é"]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 1 << 62], list(range(1000)), sorted(random.Random(1).choices(range(10**9), k=3000)), [0] * 700 + [10**12] * 700])
def test_ascending_integers_come_back(values):
    packed = AscendingIntegers(np.frombuffer(AscendingIntegers.pack(np.array(values, np.uint64)), np.uint8))
    assert packed.all().tolist() == values
    assert [packed[i] for i in range(0, len(values), 37)] == values[::37]


def test_boundaries_take_little_more_than_their_spread_needs():
    ends = np.cumsum(np.random.default_rng(3).integers(1, 1000, 20_000)).astype(np.uint64)
    assert 8 * len(AscendingIntegers.pack(ends)) < len(ends) * (np.log2(500) + 3)


@pytest.fixture(scope="module")
def tokenizer():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_files_hold_the_library_ids_in_document_order(spark, tmp_path, tokenizer):
    rng = random.Random(2)
    texts = ODD + [" ".join("".join(rng.choices("abcdeé,.'1 ", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    rows = [(rng.randint(-9, 9) * 10**15 + i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (None, None, 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    token_files.write_token_files(docs, str(tmp_path / "ids"), file_ids=2000)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = sorted(token_files.document_index(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    ids = {}
    for doc_id, text, _ in rows:
        ids.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    place = 0
    for r in got:
        sums = {(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in ids[r.doc_id]}
        assert r.start == place and (r.n_tokens, r.ids_crc32) in sums
        place += r.n_tokens

    files = [np.memmap(p, np.uint8, "r") for p in sorted((tmp_path / "ids").glob("part-*")) if p.stat().st_size > 64]
    assert len(files) > 1
    for file in map(TokenFile, files):
        for i, doc_id in enumerate(file.doc_ids().to_pylist()):
            assert file.document(i).tolist() in ids[doc_id]


def test_repeated_ids_follow_one_another_and_no_rows_give_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b"), (1, "b"), (1, "a"), (0, "c")], "doc_id bigint, text string")
    token_files.write_token_files(docs, str(tmp_path / "some"))
    assert sorted(tuple(r)[:3] for r in token_files.document_index(spark, str(tmp_path / "some")).collect()) == [(0, 0, 2), (1, 2, 2), (1, 4, 2), (1, 6, 2)]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.document_index(spark, str(tmp_path / "none")).count() == 0


def test_pieces_joined_are_the_ids_of_the_text(tokenizer):
    pick = random.Random(5)
    texts = ["".join(pick.choices([" ", "\n", ".", ",", "'s", "an", "B", "7", "é", "(", " the", ", ", ".\n", ". "], k=40)) for _ in range(3000)]
    found = [ids[a:b].tolist() for _, ids, ends in PieceEncoder(tokenizer.to_str()).encode(pa.array(texts)) for a, b in zip([0, *ends], ends)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED", 20)
    encoder, learnt = PieceEncoder(tokenizer.to_str()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learnt.extend(pieces), learn(pieces)))
    for k in range(40):
        list(encoder.encode(pa.array([f"So the river, a river. The river x{k} y{k} ran.\nRiver, river and end"])))
    assert learnt.count(" river") == 1 and not {" river,", " river."} & set(learnt)
