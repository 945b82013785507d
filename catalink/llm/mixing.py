"""Mix sources to target amounts of words by entropy balancing.

Every document gets a rate, the expected number of copies in the mix. Among all rates that give
each source its target, entropy balancing takes those closest (in relative entropy, weighted by
words) to the prior rates. They are the priors tilted exponentially, rate = min(cap, prior *
exp(tilt)), with one tilt per source: the maximum of a convex dual, found by Newton steps whose
sums Spark computes over the whole corpus. As words carry the weight, long and short documents of
a source are treated alike.

Rates become whole copies block by block. A block holds a few hundred documents of one source,
longest first; what rounding gives a document too much or too little is carried on to the next,
so a block misses its share by less than its shortest documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalink import workspace
from catalink.llm.words import scramble
from catalink.sources.tables import read_table


def word_count(text_col: str = "text"):
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """(source, source_size, target): share the words of all sources out by weight.

    ``sizes`` has (source, source_size) with one row per source. Sources take the weights in turn, by
    code point with null last. No target exceeds ``cap`` times its source's size; the excess is shared
    out again among the others by weight until none is above.
    """
    workspace.checkpoint_root(sizes.sparkSession)
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    shares = sizes.select("source", "source_size", (F.lit(cap) * F.col("source_size")).alias("most"), table[F.pmod(order, F.lit(len(weights)))].alias("weight"))
    shares = shares.checkpoint()
    level, full = 0.0, F.lit(False)
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    while True:
        at_most, weight, n_full = shares.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if not weight:
            break
        level = (total - at_most) / weight
        full = full | (F.col("weight") * level > F.col("most"))
        if shares.agg(F.count_if(full)).first()[0] == n_full:
            break
    return shares.select("source", "source_size", F.when(full, F.col("most")).otherwise(F.col("weight") * level).alias("target"))


def _by_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source; null is a source like any other."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def source_tilts(cells: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-9) -> DataFrame:
    """(source, tilt) such that the capped, tilted rates give every source its target.

    ``cells`` has (source, prior, size), the words of each source at each prior rate. The expected
    words are concave in exp(tilt), so Newton steps from below never overshoot and end when the set
    of capped documents no longer changes. Targets out of reach end with every rate at the cap.
    """
    state = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("prior")).alias("base"))
    state = _by_source(state, targets.select("source", "target"))
    state = state.select("source", "target", F.log(F.col("target") / F.col("base")).alias("tilt")).checkpoint()
    while True:
        rate = F.col("prior") * F.exp("tilt")
        step = _by_source(cells, state).groupBy("source", "target", "tilt").agg(
            F.sum(F.col("size") * F.least(rate, F.lit(cap))).alias("reached"),
            F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)).alias("slope"),
        )
        missing = F.col("target") - F.col("reached")
        open_ = (missing > tolerance * F.col("target")) & (F.col("slope") > 0)
        moved = step.select("source", "target", F.when(open_, F.col("tilt") + F.log1p(missing / F.col("slope"))).otherwise(F.col("tilt")).alias("tilt"), open_.alias("open"))
        moved = moved.checkpoint()
        state = moved.drop("open")
        if moved.where("open").isEmpty():
            return state.select("source", "tilt")


def _round(cap: float):
    def to_copies(table: pa.Table) -> pa.Table:
        size, rate = table["size"].to_numpy(), table["rate"].to_numpy()
        key = scramble(table["key"].to_numpy().view(np.uint64))
        copies, carry = np.zeros(len(size), np.int64), 0.0
        for k in np.lexsort((key, -size)):
            dither = float(key[k] >> np.uint64(11)) / (1 << 53)
            wanted = rate[k] + (carry / size[k] if size[k] else 0.0)
            copies[k] = min(int(cap), max(0, int(np.floor(wanted + dither))))
            carry += (rate[k] - copies[k]) * size[k]
        return table.select(["row", "size", "rate"]).append_column("copies", pa.array(copies))

    return to_copies


def mix_sources(docs: DataFrame, targets: DataFrame, size, source_col: str = "source", prior=None, cap: int = 3, block_documents: int = 500) -> DataFrame:
    """(row, size, rate, copies): every document as a struct and how often the mix takes it.

    ``targets`` has (source, target), one row per source, in the unit of the column ``size``. ``prior`` is
    a column of positive prior rates (1 by default), for example from a quality score. A document is
    taken ``cap`` times at most. Null is a source like any other; documents of a source without target
    are not taken. Documents of size 0 do not count and follow their rate. Repeated rows are taken
    independently of each other; the same rows always give the same mix.
    """
    workspace.checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        size.cast("double").alias("size"),
        (F.lit(1.0) if prior is None else prior.cast("double")).alias("prior"),
        F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")]).alias("key"),
    )
    cells = rows.groupBy("source", "prior").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")).checkpoint()
    tilts = source_tilts(cells.where("size > 0"), targets.where("target > 0"), float(cap))
    blocks = cells.groupBy("source").agg(F.ceil(F.sum("documents") / block_documents).alias("blocks"))
    rated = _by_source(rows, _by_source(blocks, tilts, "left")).select(
        "row", "source", "size", "key",
        F.coalesce(F.least(F.col("prior") * F.exp("tilt"), F.lit(float(cap))), F.lit(0.0)).alias("rate"),
        F.pmod(F.hash("key"), F.col("blocks")).alias("block"),
    )
    schema = StructType([rows.schema["row"]]).add("size", "double").add("rate", "double").add("copies", "long")
    return rated.groupBy("source", "block").applyInArrow(_round(float(cap)), schema)


def source_sizes(docs: DataFrame, size, source_col: str = "source") -> DataFrame:
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered in ``copy``.

    Sources are weighted 1, 2, 3 in turn and no document is taken more than three times. All columns stay; if
    one is named ``copy``, the number goes to ``copy_``, and so on.
    """
    size = word_count()
    mixed = mix_sources(docs, weighted_targets(source_sizes(docs, size)), size)
    number = "copy"
    while number in docs.columns:
        number += "_"
    taken = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("number"))
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns), F.col("number").alias(number))


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    docs = docs.checkpoint() if workspace.checkpoint_root(spark) else docs
    targets = weighted_targets(source_sizes(docs, F.col("size")))
    mixed = mix_sources(docs, targets, F.col("size")).select("row.*", "copies")
    return _by_source(mixed, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
