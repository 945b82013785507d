"""Count the tokens of each field or section of a document, encoding the document only once.

A tokenizer sees the whole text, as a model would. The byte range of every token is then joined with
the ranges of the sections, which follow each other in the text. A token that crosses a boundary belongs
to the section in which it begins, so sections always add up to the document.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from catalink.sources.tables import read_table

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The encoder cannot split a run of about a million white-space characters, so longer ones are cut at these places.
_LONG_SPACE = re.compile(r"\s{100000}(?=\s)")
_encoders: dict[int, tuple] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int], key: int):
    """The encoder of a vocabulary and the byte length of each of its tokens, built once per process."""
    if key not in _encoders:
        import tiktoken

        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[key]


def encode(encoder, text: str) -> list[int]:
    """The tokens of a text of any length and content."""
    cuts = [0, *(m.end() for m in _LONG_SPACE.finditer(text)), len(text)] if len(text) > 100_000 else [0, len(text)]
    return [token for start, end in zip(cuts, cuts[1:]) for token in encoder.encode_ordinary(text[start:end])]


def tokens_by_section(encoder, lengths: np.ndarray, text: str, sections: np.ndarray) -> np.ndarray:
    """Tokens that begin in each of the consecutive sections, given by their lengths in characters."""
    ends = np.cumsum(sections)
    if not text.isascii():
        data = np.frombuffer(text.encode(), np.uint8)
        bytes_before = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = bytes_before[np.minimum(ends, len(text))]
    tokens = np.asarray(encode(encoder, text), np.int64)
    begins = np.cumsum(lengths[tokens]) - lengths[tokens]
    return np.diff(np.searchsorted(begins, ends), prepend=0)


def _count(ranks, key: int):
    def count(batches):
        encoder, lengths = _encoder(ranks.value, key)
        for batch in batches:
            counts = [
                tokens_by_section(encoder, lengths, text or "", np.array(sections or [], np.int64))
                for text, sections in zip(batch["text"].to_pylist(), batch["sections"].to_pylist())
            ]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "tokens": pa.array(counts, pa.list_(pa.int64()))})

    return count


def count_section_tokens(docs: DataFrame, text, sections, vocabulary: str) -> DataFrame:
    """(row, tokens): every row of ``docs`` as a struct and the tokens of each of its sections.

    ``text`` is the column of the whole text, ``sections`` a column with the lengths in characters of the
    sections that follow each other in it. Text behind the last section is not counted; null and empty
    texts have 0 tokens in every section, and null sections give an empty list. ``vocabulary`` is the
    path of a rank file that the driver can read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))  # one vocabulary, about 1 MB
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), sections.alias("sections"))
    schema = StructType([rows.schema["row"]]).add("tokens", ArrayType(LongType()))
    return rows.mapInArrow(_count(ranks, id(ranks)), schema)


def count_field_tokens(docs: DataFrame, fields: list[str], vocabulary: str, separator: str = "\n") -> DataFrame:
    """(row, tokens): tokens of each string column in ``fields`` when they are encoded as one text.

    The fields are joined with ``separator``, which counts with the field before it. Null counts as ''.
    """
    values = [F.concat(F.coalesce(F.col(f), F.lit("")), F.lit("" if f == fields[-1] else separator)) for f in fields]
    return count_section_tokens(docs, F.concat(*values), F.array(*[F.length(v) for v in values]), vocabulary)


def line_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document, a line break counting with the line it ends.

    The vocabulary is a rank file; by default a byte-level BPE of 50,000 tokens from the folder in
    the environment variable TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lengths = F.transform(F.split("text", "\n", -1), lambda line: F.length(line) + 1)
    counted = count_section_tokens(docs, F.col("text"), lengths, vocabulary)
    total = F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("row.doc_id", total.alias("n_tokens"), F.col("tokens").alias("line_tokens"))
