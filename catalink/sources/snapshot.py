"""Snapshots: already filtered review and product tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.schemas import PRODUCT_SNAPSHOT, REVIEW_SNAPSHOT, bind


def read_review_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a review snapshot bound by column name to (asin, reviewerID, reviewTime, reviewText)."""
    return bind(spark.read.parquet(path), REVIEW_SNAPSHOT)


def read_product_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a product snapshot bound by column name to (asin, title)."""
    return bind(spark.read.parquet(path), PRODUCT_SNAPSHOT)
