"""File sinks. All writes run on executors; write errors raise.

``write_snapshot`` and ``write_jsonl`` are the sinks for large results. ``write_json_array``
produces exactly one file, so its last stage is a single task by nature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink import workspace

# Keep microseconds and the UTC offset, so timestamps read back as the same instants.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace whatever is stored at ``path`` with ``df`` as Parquet.

    With ``partition_by``, only the partitions present in ``df`` are replaced (dynamic
    partition overwrite), so writing one entity keeps the snapshots of the others.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write JSON Lines, one object per row with null fields omitted; fail if ``path`` exists."""
    df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(cols)


def write_csv(
    df: DataFrame,
    path: str,
    quote_all: bool = True,
    trim: bool = True,
    input_escaped: bool = False,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write headerless CSV: quotes inside values are doubled, nested columns become JSON text.

    ``trim`` removes leading and trailing white space from every value. ``input_escaped``
    says the values already hold doubled quotes, which are undone before writing.
    ``single_file`` writes one file (one task); otherwise every task writes its own file.
    """
    out = _flatten_for_csv(df)
    if input_escaped:
        out = out.select([F.regexp_replace(c, '""', '"').alias(c) for c in out.columns])
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode(mode)
        .option("header", False)
        .option("quoteAll", quote_all)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headerless CSV written by ``write_csv``: every column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def write_json_array(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """Write ``df`` to the new folder ``path`` as one file holding a JSON array: '[' first, one
    object per line separated by commas, ']' last. Null fields are omitted; empty lists stay
    []. Zero rows give '[]'.

    One file means one writing task, so everything else happens before it, in parallel: rows
    are serialised and sorted by ``order_by`` across the cluster and checkpointed; the sorted
    partitions are numbered and every line but the first gets a leading comma; then the
    opening bracket, the lines and the closing bracket go to the single task, which puts them in
    the order of their numbers and writes the file. Rows that tie in ``order_by`` keep an
    arbitrary order among themselves.
    """
    spark = df.sparkSession
    workspace.checkpoint_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    js = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    sorted_lines = df.select(js.alias("js"), *order).orderBy(*order).select("js").checkpoint(eager=True)
    numbered = sorted_lines.withColumn("n", F.monotonically_increasing_id())
    first = numbered.select("n").first()
    if first is None:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("errorifexists").text(path)
        return
    body = numbered.select(
        F.when(F.col("n") == first["n"], F.col("js")).otherwise(F.concat(F.lit(","), F.col("js"))).alias("value"), "n"
    )
    brackets = spark.createDataFrame([("[", -1), ("]", 2**63 - 1)], "value string, n long")
    json_array_lines(body.union(brackets)).write.mode("errorifexists").text(path)


def json_array_lines(numbered: DataFrame) -> DataFrame:
    """The lines of (value, n) in one partition, in the order of n wherever their parts are stored."""
    return numbered.repartition(1).sortWithinPartitions("n").select("value")


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse a file written by ``write_json_array`` into rows with their 0-based ``position``.

    The file is one JSON document, so it is read as one partition and row ids follow the array.
    """
    rows = spark.read.schema(schema).option("multiLine", True).json(path)
    if rows.rdd.getNumPartitions() > 1:
        raise ValueError(f"{path} is not a single JSON array file")
    return rows.select(F.monotonically_increasing_id().alias("position"), *schema.fieldNames())
