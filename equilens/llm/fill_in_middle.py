"""Fill-in-the-middle training texts: a text is cut in three, and the middle moves to the end.

Cuts are counted in characters but made in UTF-8 bytes. A piecewise linear
index over the byte offsets of all character boundaries predicts each cut, and
the stored residual corrects it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import with_fields
from equilens.llm.tokens import byte_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEGMENT = 1 << 14  # ranks of a segment before it is split
_ERROR = 127  # largest residual; it fits one byte
_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


def _lines(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residuals of the ranks first..last-1 of each segment from the line through its ends, and its largest."""
    size = last - first
    begin = np.cumsum(size) - size
    inside = np.arange(size.sum()) - np.repeat(begin, size)
    rise = offsets[last] - offsets[first]
    rest = offsets[np.repeat(first, size) + inside] - np.repeat(offsets[first], size) - inside * np.repeat(rise, size) // np.repeat(size, size)
    return rest, np.maximum.reduceat(np.abs(rest), begin)


@dataclass
class RankIndex:
    """Ascending offsets as error-bounded line segments and one byte of residual per rank."""

    first: np.ndarray  # first rank of each segment, and the last rank of all
    offset: np.ndarray  # offsets at these ranks
    residual: np.ndarray  # int8 per rank

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Start with long segments and halve those whose residuals are too large."""
        top = len(offsets) - 1
        residual = np.zeros(len(offsets), np.int8)
        first = np.arange(0, top, SEGMENT)
        last, done = np.minimum(first + SEGMENT, top), [np.array([top])]
        while len(first):
            rest, most = _lines(offsets, first, last)
            good = most <= _ERROR
            size = last - first
            fits = np.repeat(good, size)
            rank = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(len(rest))
            residual[rank[fits]] = rest[fits]
            done.append(first[good])
            a, b = first[~good], last[~good]
            middle = (a + b) // 2
            first, last = np.concatenate([a, middle]), np.concatenate([middle, b])
        first = np.sort(np.concatenate(done))
        return cls(first, offsets[first], residual)

    def offsets(self, rank: np.ndarray) -> np.ndarray:
        """The exact offset of each rank."""
        if len(self.first) < 2:
            return np.full(len(rank), self.offset[0])
        at = np.minimum(np.searchsorted(self.first, rank, "right"), len(self.first) - 1) - 1
        size, rise = self.first[at + 1] - self.first[at], self.offset[at + 1] - self.offset[at]
        return self.offset[at] + (rank - self.first[at]) * rise // size + self.residual[rank]


def _draws(seed: int, doc_ids: pa.Array) -> np.ndarray:
    """Four unsigned 32-bit numbers per document, from a digest of the seed and doc_id."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids.to_pylist())
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The columns of `docs` (doc_id, text), plus the whole text in a form for infilling.

    n is the number of characters, form one of plain, psm and spm, and output
    the text in that form:

        plain  the text as it is
        psm    <P> prefix <S> suffix <M> middle
        spm    <S> suffix <P> prefix <M> middle

    prefix_chars and middle_chars are null for plain texts. Both cuts and the
    form depend on `seed` and doc_id alone, so a rerun gives the same result.
    `plain_percent` of all texts stay plain, and so do empty and null ones and
    those that contain one of the marks. `suffix_first_percent` of the rest are
    spm. A null doc_id is drawn for as one document; rows that repeat a doc_id
    have the same draws. Existing columns of the new names are replaced.
    """
    docs = docs.drop(*_COLUMNS)
    text_at, id_at = docs.columns.index("text"), docs.columns.index("doc_id")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in byte_slices(batch.column(text_at)):
                part = batch.slice(first, len(at) - 1)
                starts = np.flatnonzero((data & 0xC0) != 0x80)
                base = np.searchsorted(starts, at)  # rank of each text's first boundary
                index = RankIndex.fit(np.append(starts, len(data)))
                n = np.diff(base)
                h = _draws(seed, part.column(id_at))
                one, two = h[:, 0] % (n + 1), h[:, 1] % (n + 1)
                low, high = np.minimum(one, two), np.maximum(one, two)
                a, b = index.offsets(base[:-1] + low), index.offsets(base[:-1] + high)
                raw, forms, out = data.tobytes(), [], []
                for i, (begin, x, y, end) in enumerate(zip(at[:-1].tolist(), a.tolist(), b.tolist(), at[1:].tolist())):
                    text = raw[begin:end]
                    if not text or h[i, 2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                        forms.append("plain")
                        out.append(text)
                        continue
                    prefix, suffix = marks[0] + raw[begin:x], marks[1] + raw[y:end]
                    spm = h[i, 3] % 100 < suffix_first_percent
                    forms.append("spm" if spm else "psm")
                    out.append(b"".join((suffix, prefix) if spm else (prefix, suffix)) + marks[2] + raw[x:y])
                plain = np.array([f == "plain" for f in forms], bool)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(n), pa.array(forms, pa.string()), pa.array(low, mask=plain), pa.array(high - low, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                    names=[*part.schema.names, *_COLUMNS])

    return docs.mapInArrow(read, with_fields(docs, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"))


def restored(form: Column, output: Column) -> Column:
    """The text that `fill_in_middle` made `output` of."""
    part = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
