"""Exact cosine links between embeddings of one label, as a metric range join.

On unit vectors a cosine of at least c is a distance of at most r = sqrt(2 - 2c). A few pivots
divide the vectors into cells, each vector living with its nearest pivot. A vector is copied into
another cell only if it may have a neighbour there: by the triangle inequality, and more sharply by
its distance to the plane between the two pivots, which a neighbour beyond it cannot be closer
than. Every vector then finds all its neighbours inside its home cell, and cells are joined
independently. Large cells are cut into blocks of vectors that meet block by block, so a task
never holds more than two blocks; links are counted there and leave only as a spanning forest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.operators.graph import linked_components
from catalink.sources.tables import read_table

_SEEN = "id long, links long, other long"


def _units(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int, apart: float) -> np.ndarray:
    """Vectors of the sample that lie far from each other, picked greedily."""
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < count and nearest.max() > apart:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _assign(pivots: np.ndarray, radius: float):
    between = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    np.fill_diagonal(between, 1)

    def assign(batches):
        for batch in batches:
            units = _units(batch["vector"], pivots.shape[1])
            squares = np.maximum(0, 2 - 2 * units @ pivots.T)
            home = squares.argmin(axis=1)
            beyond = (squares - squares[np.arange(len(home)), home][:, None]) / (2 * between[home])
            row, cell = np.nonzero(beyond <= radius + 1e-9)
            part = batch.take(pa.array(row))
            yield pa.RecordBatch.from_pydict(
                {name: part[name] for name in ("label", "id", "copies", "vector")}
                | {"cell": pa.array(cell.astype(np.int32)), "home": pa.array(home[row] == cell)}
            )

    return assign


def _compare(width: int, cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        home = table["home_side"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        units = _units(table["vector"], width)
        own, other = np.flatnonzero(home), np.flatnonzero(~home)
        linked = (units[own] @ units[other].T >= cosine) & (ids[own][:, None] != ids[other][None])
        links = linked @ copies[other]
        own, linked, links = own[linked.any(axis=1)], linked[linked.any(axis=1)], links[linked.any(axis=1)]
        other, linked = other[linked.any(axis=0)], linked[:, linked.any(axis=0)]
        left, right, none = ids[own], ids[other], np.iinfo(np.int64).max
        while len(left):  # smallest id reachable within the block
            new_right = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
            new_left = np.minimum(left, np.where(linked, new_right[None], none).min(axis=1))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        return pa.table(
            {
                "id": np.concatenate([ids[own], ids[other]]),
                "links": np.concatenate([links, np.zeros(len(other), np.int64)]).astype(np.int64),
                "other": np.concatenate([left, right]),
            }
        )

    return compare


def vector_links(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    pivots: int = 64,
    block_vectors: int = 2048,
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Vectors of equal, non-null label are linked if their cosine, in double precision, is at least
    ``cosine``. n_links counts the other vectors linked directly, component_id is the smallest id
    that links reach, kept is true for that vector. Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing; shorter vectors count as padded with zeros. Rows
    with a null id link with nothing and are kept; a repeated row counts as one more vector. Ids are
    integers. Other columns are ignored. ``pivots`` and ``block_vectors`` shape the work, not the result.
    """
    workspace.checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable_rows = rows.where(usable)
    distinct = usable_rows.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    everything = rows.select("id")
    if distinct.isEmpty():
        return everything.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    radius = math.sqrt(2 - 2 * cosine)
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(16 * pivots).select("vector").toArrow()
    centres = choose_pivots(_units(sample["vector"], width), pivots, 2 * radius)
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = f"label {kinds['label']}, id long, copies long, vector {kinds['vector']}, cell int, home boolean"
    placed = distinct.withColumnRenamed("first", "id").mapInArrow(_assign(centres, radius), schema).checkpoint()

    blocks = lambda n: F.ceil(n / block_vectors).cast("int")
    cells = placed.groupBy("label", "cell").agg(blocks(F.count_if("home")).alias("home_blocks"), blocks(F.count(F.lit(1))).alias("blocks"))
    placed = placed.join(cells.where("home_blocks > 0"), ["label", "cell"])

    def side(frame: DataFrame, is_home: bool) -> DataFrame:
        own, other = ("home_blocks", "blocks") if is_home else ("blocks", "home_blocks")
        mine, each = F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return frame.select("label", "cell", "id", "copies", "vector", F.lit(is_home).alias("home_side"), mine.alias("mine"), each.alias("each")).select(
            "label", "cell", "id", "copies", "vector", "home_side", *([F.col("mine").alias("a"), F.col("each").alias("b")] if is_home else [F.col("each").alias("a"), F.col("mine").alias("b")])
        )

    met = side(placed.where("home"), True).union(side(placed, False)).groupBy("label", "cell", "a", "b").applyInArrow(_compare(width, cosine), _SEEN).checkpoint()
    groups = linked_components(met.select("id", "other"))
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        distinct.join(counts, distinct["first"] == counts["id"], "left")
        .drop("id")
        .join(groups, F.col("first") == groups["node"], "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = usable_rows.join(found, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly parallel."""
    return vector_links(read_table(spark, tables_dir, "embeddings"))
