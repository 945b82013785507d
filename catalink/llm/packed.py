"""Moving billions of (key, value) pairs between tasks as a few large rows.

A row holds all pairs that one slice of the corpus sends to one bucket, as parallel arrays. A pair
then costs little more than its eight-byte hash in a shuffle, and Spark groups the rows by bucket
with ``groupBy("bucket").applyInArrow``. The number of buckets follows the amount of text, so a
bucket stays small enough for one task; keys are spread over buckets by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.words import list_array

BUCKET_BYTES = 16 << 20


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """Buckets of about 16 MB of text each, and at least two for every shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, -(-size // BUCKET_BYTES))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Arrow columns with one row per bucket that occurs, its values as lists in their given order."""
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    bucket = bucket[order]
    begin = np.flatnonzero(np.diff(bucket, prepend=-1))
    bounds = np.append(begin, len(bucket))
    lists = {name: list_array(values[order], bounds) for name, values in columns.items()}
    return {"bucket": pa.array(bucket[begin].astype(np.int32))} | lists


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a list column, one after the other."""
    return np.concatenate([np.zeros(0, np.int64), *(chunk.flatten().to_numpy() for chunk in column.chunks)]).astype(np.int64)


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``values``, where each run of equal values begins in it, and the run of each place."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1
