"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases at places that depend only on the characters close by. Each phrase gets a name, the
names are cut into longer phrases the same way, and so on until one name is left. A passage therefore gives
the same names inside any text that holds it, whatever stands before it, and an edit changes only the names of
phrases around it.

The cuts come from deterministic coin tossing. A symbol's label is the lowest bit in which it differs from the
symbol before it, with the value of that bit. Neighbours keep different labels, and after a few rounds only the
labels 0 to 5 are left. A phrase begins at each label larger than both neighbours, so phrases have 2 to about 10
symbols. Runs of one symbol are first named as a whole.

The fingerprint keeps a fixed number of names: the smallest in each of 64 ranges. The share of ranges in which two
fingerprints agree estimates the share of phrases that their texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from catalink.llm.words import scramble, text_slices

BINS = 64
#: Phrases of the first level are two or three characters long and occur in every text.
FIRST_LEVEL = 2
#: Text is parsed in slices that fit a processor's cache.
PARSED_BYTES = 256 << 10
_HEX = np.array([f"{k:04x}".encode() for k in range(1 << 16)])
_NONE = "0000"
_FACTORS = scramble(np.arange(1, 1 << 10, dtype=np.uint64)) | np.uint64(1)
_BYTE_NAMES = scramble(np.arange(1000, 1256, dtype=np.uint64))


def _before(values: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value before each place; at the start of a text the value that ``first`` gives."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[starts] = first
    return before


def toss_coins(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels 0 to 5 for names that differ from the name before them, so that labels do too."""
    labels = names
    for _ in range(4):  # 64 bits leave 128 labels, then 14, 8 and 6
        differs = labels ^ _before(labels, starts, labels[starts] ^ labels.dtype.type(1))
        bit = np.bitwise_count((differs & (~differs + labels.dtype.type(1))) - labels.dtype.type(1))
        labels = (2 * bit + ((labels >> bit.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return labels


def _name(names: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One name for each stretch of names that starts at ``begin``."""
    place = np.arange(len(names)) - np.repeat(begin, np.diff(begin, append=len(names)))
    return scramble(np.add.reduceat(names * _FACTORS[place], begin))


def _collapse_runs(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one name become a single name that depends on their length."""
    new = np.empty(len(names), bool)
    new[0], new[1:] = True, names[1:] != names[:-1]
    new[starts] = True
    begin = np.flatnonzero(new)
    if len(begin) == len(names):
        return names, starts
    length = np.diff(begin, append=len(names)).astype(np.uint64)
    kept = names[begin]
    return np.where(length > 1, scramble(kept + length * _FACTORS[1]), kept), np.searchsorted(begin, starts)


def phrase_names(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Level by level, the text index and the name of every phrase: (level, texts, names).

    ``data`` holds the bytes of all texts, ``offsets`` where each begins and the end of the last. A text takes
    part until one name stands for all of it.
    """
    texts = np.flatnonzero(np.diff(offsets))
    names, starts, level = _BYTE_NAMES[data], offsets[texts], 0
    while len(texts):
        names, starts = _collapse_runs(names, starts)
        labels = toss_coins(names, starts)
        top = np.empty(len(labels), bool)
        top[1:] = labels[1:] > labels[:-1]
        top[:-1] &= labels[:-1] > labels[1:]
        top[starts[1:] - 1] = False  # the last symbol of a text joins the phrase before it
        top[-1] = False
        top[starts] = True
        begin = np.flatnonzero(top)
        names, starts, level = _name(names, begin), np.searchsorted(begin, starts), level + 1
        sizes = np.diff(starts, append=len(names))
        yield level, np.repeat(texts, sizes), names
        longer = sizes > 1
        names, texts, sizes = names[np.repeat(longer, sizes)], texts[longer], sizes[longer]
        starts = np.cumsum(sizes) - sizes


def sketch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """16 bits of the smallest phrase name in each range, per text; 0 where a range has none.

    Texts of a single first-level phrase are sketched by that phrase.
    """
    none = np.uint64(1) << np.uint64(58)
    smallest = np.full((len(offsets) - 1, BINS), none)
    for level, texts, names in phrase_names(data, offsets):
        if level < FIRST_LEVEL:
            alone = np.bincount(texts, minlength=len(smallest))[texts] == 1
            texts, names = texts[alone], names[alone]
        names = scramble(names + np.uint64(level))
        np.minimum.at(smallest, (texts, (names >> np.uint64(58)).astype(np.int64)), names & (none - np.uint64(1)))
    return np.where(smallest < none, scramble(smallest) % np.uint64(0xFFFF) + np.uint64(1), 0).astype(np.uint16)


def _fingerprint(batches):
    for batch in batches:
        for start, end, data, offsets in text_slices(batch["text"], PARSED_BYTES):
            digits = pa.py_buffer(_HEX[sketch(data, offsets)].tobytes())
            bounds = pa.py_buffer(np.arange(0, 4 * BINS * (end - start) + 1, 4 * BINS, dtype=np.int32))
            printed = pa.Array.from_buffers(pa.string(), end - start, [None, bounds, digits])
            yield pa.RecordBatch.from_pydict({"row": batch["row"].slice(start, end - start), "fingerprint": printed})


def fingerprint_texts(docs: DataFrame, text: Column) -> DataFrame:
    """(row, fingerprint): each row of ``docs`` as a struct and the fingerprint of its whole text.

    Equal texts have equal fingerprints, of 256 hexadecimal digits. A null text counts as an empty one, whose
    digits are all 0. The struct keeps all columns, so their names cannot clash.
    """
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    return rows.mapInArrow(_fingerprint, StructType([rows.schema["row"]]).add("fingerprint", StringType()))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of phrases that two texts have in common, from their fingerprints: 0 to 1.

    1 for equal texts, two empty ones included; null if either fingerprint is null.
    """
    ranges = lambda fingerprint: F.regexp_extract_all(fingerprint, F.lit("(....)"), F.lit(1))
    pairs = F.zip_with(ranges(left), ranges(right), lambda a, b: F.when((a != _NONE) | (b != _NONE), (a == b).cast("int")))
    used = F.filter(pairs, lambda same: same.isNotNull())
    return F.when(F.size(used) == 0, 1.0).otherwise(F.size(F.filter(used, lambda same: same == 1)) / F.size(used))
