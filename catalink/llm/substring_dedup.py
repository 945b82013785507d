"""Remove passages that an earlier document already holds.

Every run of ``window`` consecutive words is hashed (Rabin-Karp). Spark groups the hashes, finds
for each the smallest document id that holds it, and sends the repeats back to the later
documents, where overlapping windows merge into maximal intervals of words to remove.

Within a slice of the corpus a repeated window is settled on the spot and sent on once, with its
smallest document. A passage that a third of all documents share therefore reaches its bucket
once per slice, not once per document. Two different windows are taken for equal only if their
64-bit hashes collide.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.packed import bucket_count, bucket_of, groups, pack, unpack
from catalink.llm.words import scramble, words_of
from catalink.sources.tables import read_table

_PACKED = "bucket int, docs array<long>, hashes array<long>, settled boolean"
_SPANS = "array<struct<start:long,end:long>>"


def _later_holders(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which (document, hash) pairs have the same hash in a smaller document."""
    later = np.zeros(len(docs), bool)
    if len(docs):
        order, begin, run = groups(hashes)
        later[order] = docs[order] > np.minimum.reduceat(docs[order], begin)[run]
    return later


def _by_document(docs: np.ndarray, hashes: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Pairs to remove, packed by the bucket of their document."""
    return pack(bucket_of(scramble(docs.view(np.uint64)), buckets), buckets, docs=docs, hashes=hashes)


def _send_windows(window: int, buckets: int):
    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for row, _, words in words_of(batch["text"]):
                at, hashes = words.windows(window)
                docs, hashes = ids[row + words.text[at]], hashes.view(np.int64)
                later = _later_holders(docs, hashes)
                # One pair is enough for the smallest document of each hash.
                first = np.flatnonzero(~later)
                first = np.sort(first[np.unique(hashes[first], return_index=True)[1]])
                open_ = pack(bucket_of(hashes[first].view(np.uint64), buckets), buckets, docs=docs[first], hashes=hashes[first])
                for part, settled in ((open_, False), (_by_document(docs[later], hashes[later], buckets), True)):
                    yield pa.RecordBatch.from_pydict(part | {"settled": pa.array(np.full(len(part["bucket"]), settled))})

    return send


def _find_repeats(buckets: int):
    def find(table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        open_ = table.filter(pa.array(~settled))
        docs, hashes = unpack(open_["docs"]), unpack(open_["hashes"])
        later = _later_holders(docs, hashes)
        found = pa.table(_by_document(docs[later], hashes[later], buckets))
        return pa.concat_tables([found, table.filter(pa.array(settled)).select(found.column_names)])

    return find


def _cut(window: int):
    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        keys = np.sort(scramble(unpack(repeats["docs"]).view(np.uint64)) ^ unpack(repeats["hashes"]).view(np.uint64))
        ids = texts["id"].to_numpy()
        column = texts["text"].combine_chunks()
        n_words, kept, starts, ends, counts = [], [], [], [], []
        for row, end, words in words_of(column):
            at, hashes = words.windows(window)
            own = scramble(ids[row + words.text[at]].view(np.uint64)) ^ hashes
            if len(keys):
                at = at[keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own]
            else:
                at = at[:0]
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            removed = np.cumsum(change[:-1]) > 0
            for k in range(end - row):
                a, b = words.first[k], words.first[k + 1]
                gone = removed[a:b]
                pieces = words.data[words.offsets[k] : words.offsets[k + 1]].tobytes().split()
                kept.append(b" ".join(compress(pieces, ~gone) if gone.any() else pieces))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                n_words.append(b - a)
                starts.append(edges[::2])
                ends.append(edges[1::2])
                counts.append(len(edges) // 2)
        bounds = pa.array(np.cumsum([0, *counts]).astype(np.int32))
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (starts, ends)], ["start", "end"])
        return pa.table({"id": texts["id"], "n_words": pa.array(n_words, pa.int64()), "removed": pa.ListArray.from_arrays(bounds, spans), "kept_text": pa.array(kept, pa.string())})

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """One row per document: (id, n_words, removed, kept_text).

    A word goes if a run of ``window`` words around it also starts in a document with a smaller
    id; repeats inside one document stay. removed lists the word intervals [start, end) that went,
    kept_text holds the other words joined by one space. Words are runs of anything but ASCII white
    space; null text has none and gives ''. Rows that share an id count as one document and each
    get their row; rows with a null id are kept whole and remove nothing. Other columns are
    ignored. Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named, buckets = rows.where("id is not null"), bucket_count(rows)
    sent = named.mapInArrow(_send_windows(window, buckets), _PACKED)
    repeats = sent.groupBy("bucket").applyInArrow(_find_repeats(buckets), "bucket int, docs array<long>, hashes array<long>")
    placed = named.mapInArrow(_place(buckets), "bucket int, id long, text string")
    out = f"id long, n_words long, removed {_SPANS}, kept_text string"
    cut = placed.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(_cut(window), out)
    words = F.regexp_extract_all("text", F.lit("([^\\x20\\x09-\\x0D]+)"), F.lit(1))
    words = F.coalesce(words, F.array().cast("array<string>"))
    unnamed = rows.where("id is null").select(
        "id", F.size(words).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("removed"), F.array_join(words, " ").alias("kept_text")
    )
    return cut.union(unnamed).withColumnRenamed("id", id_col)


def _place(buckets: int):
    def place(batches):
        for batch in batches:
            bucket = bucket_of(scramble(batch["id"].to_numpy().view(np.uint64)), buckets).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket), "id": batch["id"], "text": batch["text"]})

    return place


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
