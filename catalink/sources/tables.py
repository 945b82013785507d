"""Typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.time import instant_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def reviews_as_snapshot(reviews: DataFrame) -> DataFrame:
    """Typed reviews in the review-snapshot shape (asin, reviewerID, reviewTime, reviewText).

    reviewTime is the instant ``unixReviewTime`` seconds after the epoch, independent of the
    session time zone, or null where it has no calendar date. Nothing is filtered.
    """
    return reviews.select(
        "asin",
        "reviewerID",
        instant_of("unixReviewTime").alias("reviewTime"),
        "reviewText",
    )
