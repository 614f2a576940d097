"""Token files: the ids of all texts in document order, with compressed document boundaries.

A corpus is a folder of files. Each holds the ids of consecutive documents as
one array of 16-bit or 32-bit integers, and two ascending sequences in
Elias-Fano form: where each document ends, and the ids of the documents. Both
take about two bits more per document than the spread of the values needs,
and give any element without decoding the others, so a file can be mapped
into memory and read document by document.

A file, in little-endian order: eight 64-bit integers (mark, part, ids before
the file in its part, documents without an id, documents, ids, bytes per id,
smallest document id), the ends, the document ids, the array, and a line feed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.shared import written
from equilens.llm.tokens import byte_slices
from equilens.operators.codebooks import literal_table

END_ID = 2
FILE_IDS = 1 << 22
_MARK = int.from_bytes(b"idarray1", "little")
_HEAD = 8
_STEP = 256  # every so many set bits have a stored place
_SLICE = 1 << 22  # bytes of text that are encoded at a time
_REMEMBERED, _SHORT = 200_000, 64  # pieces after which those not met again are forgotten, and their most characters
_RUN = 2000  # pieces
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
_GRAPHIC = np.zeros(256, bool)
_GRAPHIC[33:127] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_WORD, _LINE = " a", ".\n"  # what may stand before a piece that does not start with a space


class AscendingIntegers:
    """An ascending sequence of unsigned integers in Elias-Fano form, read in place.

    The low bits of every value are stored as they are. The high bits are
    unary: the i-th set bit is at place (value >> low bits) + i.
    """

    def __init__(self, data: np.ndarray):
        """`data` is a uint8 array that begins with the result of `pack`."""
        self.size, self.low_bits, low, high = (int(x) for x in data[:32].view(np.int64))
        places = -(-self.size // _STEP)
        at = 32 + 8 * places
        self.places = data[32:at].view(np.int64)
        self.low, self.high = data[at : at + low], data[at + low : at + low + high]
        self.bytes = at + low + high + -(low + high) % 8

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        """The stored form of an ascending uint64 array."""
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        high = np.packbits(unary, bitorder="little")
        head = np.array([n, low_bits, len(low), len(high)], np.int64)
        return b"".join([head.tobytes(), ones[::_STEP].tobytes(), low.tobytes(), high.tobytes(), bytes(-(len(low) + len(high)) % 8)])

    def _with_low(self, high: np.ndarray, index: np.ndarray) -> np.ndarray:
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def __getitem__(self, i: int) -> int:
        """The i-th value: from the nearest stored place on, bytes are skipped by their set bits."""
        begin, left = int(self.places[i // _STEP]), i % _STEP
        first = begin >> 3
        last = (int(self.places[i // _STEP + 1]) >> 3) + 1 if i // _STEP + 1 < len(self.places) else len(self.high)
        part = self.high[first:last].copy()
        part[0] &= 0xFF << (begin & 7) & 0xFF
        total = np.cumsum(_ONES[part], dtype=np.int64)
        byte = int(np.searchsorted(total, left + 1))
        bit = np.flatnonzero(np.unpackbits(part[byte : byte + 1], bitorder="little"))[left - (int(total[byte - 1]) if byte else 0)]
        return int(self._with_low(np.array([8 * (first + byte) + bit - i]), np.array([i]))[0])

    def all(self) -> np.ndarray:
        """Every value, as uint64."""
        index = np.arange(self.size)
        return self._with_low(np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size] - index, index)


class TokenFile:
    """One file of a corpus, read in place; `data` may be a memory map."""

    def __init__(self, data: np.ndarray):
        mark, self.part, self.start, self.unnamed, _, n, width, self.first = (int(x) for x in data[: 8 * _HEAD].view(np.int64))
        if mark != _MARK:
            raise ValueError("not a token file")
        self.ends = AscendingIntegers(data[8 * _HEAD :])
        at = 8 * _HEAD + self.ends.bytes
        self.names = AscendingIntegers(data[at:])
        at += self.names.bytes
        self.ids = data[at : at + n * width].view(f"<u{width}")

    def __len__(self) -> int:
        return self.ends.size

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> pa.Array:
        """The doc_id of every document; those without one come first."""
        known = self.names.all().view(np.int64) + self.first
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(known, pa.int64())])


def pack_file(part: int, start: int, doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """The content of a token file, without its final line feed."""
    known = doc_ids.drop_null().to_numpy()
    first = int(known[0]) if len(known) else 0
    head = np.array([_MARK, part, start, doc_ids.null_count, len(doc_ids), len(ids), width, first], np.int64)
    names = (known - first).view(np.uint64)
    return b"".join([head.tobytes(), AscendingIntegers.pack(ends.astype(np.uint64)), AscendingIntegers.pack(names), ids.astype(f"<u{width}").tobytes()])


class PieceEncoder:
    """Encodes columns of text with a byte-level tokenizer, each distinct piece once.

    Byte-level vocabularies never merge across a space that follows one
    printed character and precedes another, so texts are cut there. Nor do they
    merge a word with a comma or full stop that white space follows, or a full
    stop and line feed with the next word. Pieces repeat a lot, and their ids
    joined are exactly the ids of the whole text.
    """

    def __init__(self, settings: str):
        """`settings` is the text of a tokenizer file."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_str(settings), {}, {}
        self.tokenizer.no_truncation(), self.tokenizer.no_padding()
        names = self.tokenizer.get_vocab()  # has one character per byte
        self.bytes = np.zeros(max(names.values()) + 1, np.int64)
        self.bytes[list(names.values())] = [len(name) for name in names]

    def _learn(self, pieces: list[str]) -> None:
        """Add ids of pieces to `known`. They may follow one another, or a word, in a text, so long runs are encoded at once."""
        pieces = [x for p in pieces for x in ((p,) if p[0] == " " else (_WORD, p) if p[0] in ",." else (_WORD, _LINE, p))]
        runs = ["".join(pieces[k : k + _RUN]) for k in range(0, len(pieces), _RUN)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
        ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update((p, raw[a:b]) for p, a, b in zip(pieces, [0, *ends], ends))

    def _ids(self, pieces: list[str], inner: np.ndarray) -> list[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known, self.older = {}, self.known
        found, new = list(map(self.known.get, pieces)), []
        for i in [i for i, x in enumerate(found) if x is None]:
            found[i] = self.older.get(pieces[i])
            if found[i] is None:
                new.append(i)
            else:
                self.known[pieces[i]] = found[i]
        joined = [pieces[i] for i in new if inner[i]]
        alone = [pieces[i] for i in new if not inner[i]]
        if joined:
            self._learn(joined)
        for p, x in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[p] = np.array(x.ids, np.uint32).tobytes()
        for i in new:
            p = pieces[i]
            found[i] = self.known[p] if len(p) <= _SHORT else self.known.pop(p)
        return found

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, end of each row among them) for runs of whole rows."""
        for first, data, at in byte_slices(column, _SLICE):
            space = np.flatnonzero(data[2:-1] == 32) + 2
            western = (data[space - 2] == 0xC3) & (data[space - 1] >= 0x80)  # the letters from U+00C0 on
            after = data[space + 1]
            cuts = space[(_GRAPHIC[data[space - 1]] | western) & (_GRAPHIC[after] | (after == 0xC3))]
            stop = np.flatnonzero((data[1:-1] == 44) | (data[1:-1] == 46)) + 1
            stop = stop[_LETTER[data[stop - 1]] & ((data[stop + 1] == 32) | (data[stop + 1] == 10))]
            line = stop[(data[stop] == 46) & (data[stop + 1] == 10)] + 2
            line = line[line < len(data)]
            edge = np.zeros(len(data) + 1, np.uint8)
            edge[cuts] = edge[stop] = edge[line[_LETTER[data[line]]]] = 1
            edge[at] = 2
            edges = np.flatnonzero(edge)
            texts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            coded = texts.dictionary_encode()
            place = coded.indices.to_numpy()
            inner = np.zeros(len(coded.dictionary), bool)
            inner[place[(edge[edges[:-1]] == 1) & (edge[edges[1:]] == 1)]] = True
            ids = self._ids(coded.dictionary.to_pylist(), inner)
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            distinct = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]), np.frombuffer(b"".join(ids), np.uint32))
            total = np.concatenate([[0], np.cumsum(size[place])])
            yield first, distinct.take(coded.indices).flatten().to_numpy(), total[np.searchsorted(edges, at[1:])]


@lru_cache(1)
def _encoder(settings: str) -> PieceEncoder:
    """The encoder of a worker process, which later tasks find with the pieces that it knows."""
    return PieceEncoder(settings)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Write the ids of every whole text of `docs` (doc_id, text) to the new folder `path`.

    `vocabulary` is a byte-level tokenizer file, by default byte_bpe_50k.json
    in the folder named by TOKENIZER_DIR. Every text is followed by `end_id`;
    a null text is empty. Documents are in ascending order of doc_id over all
    files in the order of their names. A null doc_id comes first, and rows
    that repeat a doc_id follow one another. Other columns are ignored; an
    empty table gives no documents.

    Texts are sorted over the cluster by ranges of doc_id. A file is closed
    once it has `file_ids` ids, and tasks hold one file at a time.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    width = 2 if max(len(_encoder(settings).bytes), end_id + 1) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        before, held, doc_ids, ends, ids = 0, 0, [], [], []

        def close() -> pa.RecordBatch:
            content = pack_file(part, before, pa.concat_arrays(doc_ids), np.concatenate(ends), np.concatenate(ids), width)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for first, flat, end in encoder.encode(batch.column(1)):
                n = len(end)
                last = end + np.arange(n)  # where the end ids go
                whole = np.full(len(flat) + n, end_id, np.uint32)
                inside = np.ones(len(whole), bool)
                inside[last] = False
                whole[inside] = flat
                doc_ids.append(batch.column(0).slice(first, n))
                ends.append(held + last + 1)
                ids.append(whole.astype(f"<u{width}"))
                held += len(whole)
                if held >= file_ids:
                    yield close()
                    before, held, doc_ids, ends, ids = before + held, 0, [], [], []
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    files = rows.mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(part, doc_id, start, n_tokens, ids_crc32) for every document in the token files of `path`.

    `start` counts the ids before the document in its part, a run of
    consecutive files. The checksum is over the ids as 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                if len(data) <= 8 * _HEAD:
                    continue
                file = TokenFile(data)
                ends = file.ends.all().astype(np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                raw = memoryview(file.ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(file), file.part)), file.doc_ids(), pa.array(file.start + begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document; `start` counts the ids of all documents before it.

    Files are read once. The ids of each part, one number per task of the
    write, are added up on the driver.
    """
    found = written(read_documents(spark, path), "token-index")
    sizes = dict(map(tuple, found.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens"))).collect()))
    parts, before = [], 0
    for part in sorted(sizes):
        parts.append((part, before))
        before += sizes[part]
    begins = literal_table(spark, parts, "part bigint, before bigint")
    return found.join(F.broadcast(begins), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
