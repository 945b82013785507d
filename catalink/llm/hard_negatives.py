"""Mine hard negatives for contrastive training with Fagin's threshold algorithm.

For an anchor, its positives are the most similar other rows of its label. A hard negative is a row of another
label that is almost as similar as a positive, but not so similar that its label is in doubt: its score lies in
a window below the positive's.

Rows are dealt into blocks, and every block of anchors meets every block of rows in a task of its own. There, each
dimension has a list of the rows sorted by component. An anchor reads all lists at once, from the end that its
own component's sign favours, and scores each row it comes across. The best score that a row not yet met could
have is the anchor's product with the components reached; once that bound falls strictly below the last
score an anchor needs, it stops. A few anchors read together, so that one matrix product scores the rows that any
of them comes across. Positives are looked for in lists of the anchor's label only. Spark merges the few best rows
of each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink import workspace

LARGEST_BLOCK = 1 << 16
SMALLEST_BLOCK = 1 << 12
_FIRST_DEPTH = 16
#: Anchors that read the lists together.
_TOGETHER = 16


def _points(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down, as doubles; shorter vectors are padded with zeros."""
    column = column.combine_chunks()
    points = np.zeros((len(column), width))
    points[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    points *= scale
    return np.floor(points, out=points)


def threshold_search(points: np.ndarray, order: np.ndarray, anchors: np.ndarray, finished: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Rows met and their scores, by sorted access to all dimensions until ``finished(bound, rows, scores)``.

    ``anchors`` is one vector, or has one in each row; these read the lists together, and ``bound`` and ``scores``
    then have a row for each. ``order`` sorts each column of ``points``. ``bound`` is the highest score that a row
    not met could have.
    """
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    up, down = (np.flatnonzero(np.atleast_2d(side).any(axis=0)) for side in (above, below))
    n, begin, depth = len(points), 0, _FIRST_DEPTH
    met, rows, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros((*anchors.shape[:-1], 0))
    while True:
        end = min(n, depth)
        seen = met.copy()
        seen[order[n - end : n - begin][:, up]] = True
        seen[order[begin:end][:, down]] = True
        if end == n or n - np.count_nonzero(seen) <= end * (len(up) + len(down)):
            seen[:] = True  # the next places in the lists are more than the rows left
        new = np.flatnonzero(seen & ~met)
        rows, scores, met = np.append(rows, new), np.concatenate([scores, anchors @ points[new].T], axis=-1), seen
        if len(rows) == n:
            return rows, scores
        bound = above[..., up] @ points[order[n - end, up], up] + below[..., down] @ points[order[end - 1, down], down]
        if finished(bound, rows, scores):
            return rows, scores
        begin, depth = end, 2 * depth


def _search(points: np.ndarray, order: np.ndarray, anchors: np.ndarray, barred: Callable, count: int, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows met, their scores, and the lowest score that each anchor needs.

    That is the last of its ``count`` best scores up to ``most``, or ``least`` if that is higher. Rows that are
    ``barred(rows)`` for an anchor have the score -inf.
    """
    def needed(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        if len(rows) < count:
            return least
        fitting = np.where(barred(rows) | (scores > most[:, None]), -np.inf, scores)
        return np.maximum(least, np.partition(fitting, -count)[:, -count])

    rows, scores = threshold_search(points, order, anchors, lambda bound, *met: np.all(bound < needed(*met)))
    last = needed(rows, scores)
    scores[barred(rows)] = -np.inf
    return rows, scores, last


def _best_first(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Places where ``fits`` holds, from the highest score down, ties by smaller id."""
    places = np.flatnonzero(fits)
    return places[np.lexsort((ids[places], -scores[places]))]


def _label_numbers(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The labels of both tables as numbers; NaN equals no other label."""
    labels = [table["label"].to_numpy(zero_copy_only=False) for table in (rows, anchors)]
    numbers = np.unique(np.concatenate(labels), return_inverse=True, equal_nan=False)[1]
    return numbers[: len(rows)], numbers[len(rows) :]


def _positives(width: int, scale: float, count: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        labels, wanted = _label_numbers(rows, anchors)
        rows, labels = rows.take(np.argsort(labels)), np.sort(labels)
        points, ids = _points(rows["vector"], width, scale), rows["id"].to_numpy()
        vectors, owners = _points(anchors["vector"], width, scale), anchors["id"].to_numpy()
        found = []
        for label in np.unique(wanted):
            alike = slice(*np.searchsorted(labels, [label, label + 1]))
            order = np.argsort(points[alike], axis=0).astype(np.int32)
            members = np.flatnonzero(wanted == label)
            for group in np.split(members, range(_TOGETHER, len(members), _TOGETHER)):
                itself = lambda met: ids[alike][met] == owners[group, None]
                highest = np.full(len(group), np.finfo(float).max)
                met, scores, needed = _search(points[alike], order, vectors[group], itself, count, -highest, highest)
                near = ids[alike][met]
                for own, score, last in zip(owners[group], scores, needed):
                    found += [(own, near[k], score[k]) for k in _best_first(score, near, score >= last)[:count]]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return search


def _negatives(width: int, scale: float, count: int, band: tuple[int, int]):
    low, high = band

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        labels, wanted = _label_numbers(rows, anchors)
        points, ids = _points(rows["vector"], width, scale), rows["id"].to_numpy()
        order = np.argsort(points, axis=0).astype(np.int32)
        vectors, owners, positives = _points(anchors["vector"], width, scale), anchors["id"].to_numpy(), anchors["positives"]
        found = []
        for begin in range(0, len(anchors), _TOGETHER):
            group = slice(begin, begin + _TOGETHER)
            # Scores are whole numbers, and so are the lowest and highest that fit a positive.
            windows = [[(p["positive_id"], top := p["positive_score"], -(-low * top // 100), high * top // 100) for p in near] for near in positives[group].to_pylist()]
            least, most = (np.array([min(w[k] for w in near) for near in windows], float) for k in (2, 3))
            same_label = lambda met: labels[met] == wanted[group, None]
            met, scores, needed = _search(points, order, vectors[group], same_label, count, least, most)
            near = ids[met]
            for own, score, last, about in zip(owners[group], scores, needed, windows):
                best = _best_first(score, near, (score >= last) & (score <= max(w[3] for w in about)))
                for positive, top, lowest, highest in about:
                    fits = best[(score[best] >= lowest) & (score[best] <= highest)][:count]
                    found += [(own, positive, top, near[k], score[k]) for k in fits]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return search


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(np.array(values, np.int64)) for name, values in zip(names, columns)})


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search, schema: str) -> DataFrame:
    """Apply ``search`` to every block of anchors with every block of rows; ``sizes`` counts both blocks."""
    def dealt(df: DataFrame, own: str, other: str, count: int, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own)
        columns = [F.col(c).alias(c) for c in df.columns]  # both sides come from one table; new columns tell them apart
        return df.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(anchors, "a", "b", *sizes).groupBy("a", "b")
    return left.cogroup(dealt(rows, "b", "a", *reversed(sizes)).groupBy("a", "b")).applyInArrow(search, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors. Scores are inner products of the components times ``scale``,
    rounded down, and exact up to 2^53. An anchor's positives are its ``positives`` best other rows of the same
    label. For each, the ``negatives`` best rows of other labels follow whose score is between ``band``
    percent of the positive's, both ends included; rank counts from 1. Ties go to the smaller id. A positive
    without such rows gives no row.

    Ids are integers, labels numbers or strings. Rows with a null id, label or vector, or with a null or
    non-finite component take no part. Shorter vectors count as padded with zeros. Of rows with equal ids only
    the smallest by label and vector counts. Other columns are ignored, so their names cannot clash.
    """
    spark = vectors.sparkSession
    workspace.checkpoint_root(spark)
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.label", "row.vector", "row.anchor")
    rows = rows.checkpoint()

    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = -(-n_anchors // LARGEST_BLOCK) or 1, max(-(-n // LARGEST_BLOCK), min(-(-n // SMALLEST_BLOCK), tasks)) or 1
    rows, chosen = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    near = _meet(chosen, rows, sizes, _positives(width or 0, scale, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _meet(chosen.join(lists, "id"), rows, sizes, _negatives(width or 0, scale, negatives, band), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
