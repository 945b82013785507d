"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts arrive in Arrow batches. Word boundaries and hashes are computed over the raw UTF-8 bytes
of a slice of about two megabytes, so a task needs memory for one slice (or for its longest
text) whatever the size of the table.

All hashes are Rabin-Karp hashes: a running sum of values times rising powers of an odd number,
modulo 2^64. The hash of any stretch is the difference of two running sums, shifted back by the
inverse power, and is then scrambled so that all bits are usable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Bytes that are not white space (space and the control characters tab to carriage return).
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Bytes of letters a-z and A-Z, digits and every character beyond ASCII.
WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Byte values with A-Z folded to a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def _running(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


@dataclass
class Words:
    """The words of a slice of texts: for each word its text, byte range and hash."""

    data: np.ndarray  # bytes of all texts of the slice
    offsets: np.ndarray  # where each text begins in data, and the end of the last
    first: np.ndarray  # index of the first word of each text, and the number of words
    text: np.ndarray  # index of the text that holds each word
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first word and hash of every run of ``size`` words of one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        sums = _running(self.hash)
        return at, scramble((sums[at + size] - sums[at]) * _power(_INVERSE, n)[at] + np.uint64(size))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold_case: bool) -> Words:
    """Split texts, given as bytes and offsets, into maximal runs of ``word_bytes``."""
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    starts[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = _running((_BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES)[data])
    hashes = scramble((sums[end] - sums[start]) * _power(_INVERSE, max(1, len(data)))[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, first, text, start, end, hashes)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, end row, bytes, offsets). Null counts as ''."""
    column = column.fill_null("").cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words_of(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The words of a string column, slice by slice: (first row, end row, words)."""
    for row, end, data, offsets in text_slices(column):
        yield row, end, find_words(data, offsets, word_bytes, fold_case)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
