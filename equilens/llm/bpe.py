"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary."""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.lexicon import Lexicon, compile_lexicon
from equilens.llm.shared import with_fields, written
from equilens.sources.storage import storage_root

LEXICON_WORDS = 100_000
_NEVER = 1 << 60
_REMEMBERED = 200_000  # words whose ids a task holds on to
_SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters and numbers among the first 256 characters, whose texts a plain pattern splits faster.
_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"


@lru_cache(1)
def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def _unassigned_letters() -> str:
    """Letters and numbers that are newer than Python's Unicode tables."""
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return "".join(regex.findall(r"[\p{L}\p{N}]", unassigned))


class WordPairEncoder:
    """A vocabulary with ranked merges that end each word with a suffix."""

    def __init__(self, settings: str):
        """`settings` is the text of a tokenizer file whose model is BPE with a word-end suffix."""
        read = json.loads(settings)
        model = read["model"]
        self.special = {x["content"]: x["id"] for x in read["added_tokens"]}
        self.ids = model["vocab"]
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.suffix = model["end_of_word_suffix"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): rank << 20 | self.ids[a + b] for rank, (a, b) in enumerate(merges)}  # ordered by rank
        split = next(x for x in read["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", _SPACES))
        self.western = re.compile(pattern.replace(r"\s", _SPACES).replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS))
        self.settings, self.library = settings, None
        self.newer = regex.compile(f"[{_unassigned_letters()}]")
        self.specials = regex.compile("|".join(map(regex.escape, self.special)))
        self.letters = [(self.ids.get(c), self.ids.get(c + self.suffix)) for _, c in sorted(_byte_letters().items())]

    def split(self, text: str) -> list[str]:
        """Words of a text in lower case; special tokens in it stay whole."""
        if "<|" not in text:
            return self._split(text)
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [*self._split(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self._split(text[at:])

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._split_newer(text) if self.newer.search(text) else self.pieces.findall(text)
        return self.western.findall(text)

    def _split_newer(self, text: str) -> list[str]:
        """Words of a text with letters so new that libraries differ on them; the tokenizers library has the say."""
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.settings)
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, word: str) -> list[int]:
        """Ids of one word by merging its bytes in the order of the ranks."""
        if word in self.special:
            return [self.special[word]]
        raw, merges = word.encode(), self.merges
        ids = [self.letters[b][0] for b in raw[:-1]] + [self.letters[raw[-1]][1]]
        ids = [i for i in ids if i is not None]
        found = [merges.get(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != _NEVER:
            k = found.index(best)
            ids[k : k + 2] = [best & 0xFFFFF]
            del found[k]
            if k:
                found[k - 1] = merges.get((ids[k - 1], ids[k]), _NEVER)
            if k < len(found):
                found[k] = merges.get((ids[k], ids[k + 1]), _NEVER)
        return ids


def read_encoder(path: str | None = None) -> WordPairEncoder:
    """The encoder of a tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordPairEncoder(file.read())


class _WordIds(dict):
    """Packed ids of words: remembered, else from the lexicon, else merged."""

    def __init__(self, encoder: WordPairEncoder, lexicon: Lexicon):
        super().__init__()
        self.encoder, self.lexicon = encoder, lexicon

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self.lexicon.get(word.encode())
        found = self[word] = np.array(self.encoder.merge(word) if ids is None else ids, np.int32).tobytes()
        return found


def frequent_words(docs: DataFrame, encoder: WordPairEncoder, most: int = LEXICON_WORDS) -> list[str]:
    """At most `most` words, all that occur from some number of times on in all texts.

    Counts are put in classes, each up to 5 % wider than the one before, and
    whole classes are taken. So only chosen words reach the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def rows(count: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], names=["word", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                count.update(shared.value.split(text.as_py() or ""))
                if len(count) >= _REMEMBERED:
                    yield rows(count)
                    count.clear()
        yield rows(count)

    total = docs.select(F.col("text").cast("string")).mapInArrow(read, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = written(total.select("word", F.floor(F.log("n") / math.log(1.05)).alias("class")), "word-counts")
    sizes = dict(map(tuple, total.groupBy("class").count().collect()))
    least, chosen = 1 << 30, 0
    for size in sorted(sizes, reverse=True):
        chosen += sizes[size]
        if chosen > most:
            break
        least = size
    return [r.word for r in total.where(F.col("class") >= least).select("word").toLocalIterator()]


def share_lexicon(docs: DataFrame, encoder: WordPairEncoder, most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of `docs`; the file goes to every executor under the returned name."""
    spark = docs.sparkSession
    entries = sorted((w.encode(), encoder.merge(w)) for w in frequent_words(docs, encoder, most))
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{storage_root(spark)}/llm/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(compile_lexicon(entries)))
    out.close()
    spark.sparkContext.addFile(str(files.makeQualified(path).toString()))
    return name


def encode(docs: DataFrame, encoder: WordPairEncoder, lexicon: str) -> DataFrame:
    """The columns of `docs`, plus ids (array of int) of the whole `text` and decoded, their text.

    A null text is empty and has no ids. Special tokens are added to no text,
    but one that stands in a text keeps its own id. `decoded` joins the names
    of the ids by a space, since the vocabulary has no decoder of its own.
    Existing columns called ids or decoded are replaced.
    """
    docs = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    place = docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordIds(shared.value, Lexicon(SparkFiles.get(lexicon)))
        names = pa.array(shared.value.names)
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                packed = [b"".join([known[w] for w in known.encoder.split(t.as_py() or "")]) for t in batch.column(place)]
                ids = np.frombuffer(b"".join(packed), np.int32)
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
                text = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(ids))), " ")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, ids), text], names=[*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(read, with_fields(docs, "ids array<int>, decoded string"))
