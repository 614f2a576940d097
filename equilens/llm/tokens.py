"""Words, shingles and their 64-bit hashes for whole columns of text, as numpy arrays.

The functions read the UTF-8 buffer of an Arrow column in slices of a few
megabytes, so their memory does not depend on the batch or on the longest
text, apart from a single text that is longer than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Kinds of bytes. White space is space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0
#: ASCII letters and the bytes of all other characters.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1
ALPHANUMERIC = LETTERS.copy()
ALPHANUMERIC[48:58] = 1
#: Letters, digits and other signs as words of their own.
PIECES = NOT_SPACE * 3
PIECES[48:58] = 2
PIECES[LETTERS > 0] = 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            cls.up = np.full(size, _BASE, np.uint64)
            cls.down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            cls.up[0] = cls.down[0] = 1
            cls.up, cls.down = np.cumprod(cls.up), np.cumprod(cls.down)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive rows of a column, in reading order."""

    first_row: int  # of the slice, in the column
    n_rows: int
    row: np.ndarray  # per word: row within the slice
    hash: np.ndarray  # per word: uint64
    start: np.ndarray  # per word: first byte within `data`
    end: np.ndarray  # per word: one past its last byte
    data: np.ndarray  # bytes of the slice
    row_start: np.ndarray  # n_rows + 1 byte positions within `data`

    def counts(self) -> np.ndarray:
        """Words per row of the slice."""
        return np.bincount(self.row, minlength=self.n_rows)


def byte_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte position of each row and the end) for runs of whole rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def words(column: pa.Array, kinds: np.ndarray = NOT_SPACE, lower: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Maximal runs of bytes of one kind, row by row; kind 0 stands between words, and `lower` folds A-Z."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    for first, data, at in byte_slices(column, slice_bytes):
        n = len(data)
        around = np.zeros(n + 2, np.uint8)
        around[1:-1] = kind = kinds[data]
        begins = (kind > 0) & (kind != around[:-2])
        ends = (kind > 0) & (kind != around[2:])
        edge = at[(at > 0) & (at < n)]  # a word never crosses from one row into the next
        begins[edge] = kind[edge] > 0
        ends[edge - 1] = kind[edge - 1] > 0
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _Powers.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * up[:n], out=total[1:])
        row = np.searchsorted(at, start, "right") - 1 if len(at) > 2 else np.zeros(len(start), np.int64)
        yield Words(first, len(at) - 1, row, mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)), start, end, data, at)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `size` words as (row, hash), ordered by row and hash.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    count = found.counts()
    first = np.concatenate([[0], np.cumsum(count)])
    n = len(found.hash)
    value = np.zeros(max(0, n - size + 1), np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size if n >= size else 0):
        value += found.hash[k : n - size + 1 + k] * weights[k]
    whole = found.row[: len(value)] == found.row[size - 1 : n] if n >= size else np.zeros(0, bool)
    row, value = found.row[: len(value)][whole], mix(value[whole])
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, r in enumerate(short):
            h = int(count[r])
            for x in found.hash[first[r] : first[r + 1]].tolist():
                h = (h * _BASE + x + 1) & _MASK
            extra[i] = h
        row, value = np.concatenate([row, short]), np.concatenate([value, mix(extra)])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[keep], value[keep]
