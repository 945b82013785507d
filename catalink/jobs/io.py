"""Jobs that write tables with each sink and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.jobs._sql import enriched_ctes
from catalink.jobs.pipeline import enriched_rows
from catalink.schemas import ENRICHED, RAW_POSTS, SEARCH_CACHE
from catalink.sinks import files
from catalink.sources.cache_store import SearchCacheStore, read_search_cache as read_cache_at
from catalink.sources.tables import read_table, table_path


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a Parquet snapshot with the reviews table and read it back."""
    path = f"{workspace.new_run_dir(spark, 'write_snapshot')}/reviews"
    reviews = read_table(spark, tables_dir, "reviews")
    files.write_snapshot(reviews, path)
    return spark.read.parquet(path)


def write_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the posts as JSON Lines (refusing an existing target) and read them back."""
    path = f"{workspace.new_run_dir(spark, 'write_jsonl')}/posts"
    files.write_jsonl(read_table(spark, tables_dir, "posts"), path)
    return files.read_jsonl(spark, path, RAW_POSTS)


PRODUCT_CSV_COLUMNS = ("asin", "title", "brand", "main_cat", "category", "price", "also_buy", "description")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the products as headerless, fully quoted CSV and read the files back; a null and
    an empty string read back alike, so both are returned as ''."""
    path = f"{workspace.new_run_dir(spark, 'write_csv')}/products"
    files.write_csv(read_table(spark, tables_dir, "products").select(*PRODUCT_CSV_COLUMNS), path)
    back = files.read_csv_back(spark, path, PRODUCT_CSV_COLUMNS)
    return back.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in PRODUCT_CSV_COLUMNS])


def write_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the search cache, ordered by query, as one JSON array file and parse it back."""
    path = f"{workspace.new_run_dir(spark, 'write_json_array')}/search_cache.json"
    cache = read_cache_at(spark, table_path(tables_dir, "search_cache"))
    files.write_json_array(cache, path, ["query"])
    return files.read_json_array(spark, path, SEARCH_CACHE)


def read_search_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search cache."""
    return read_cache_at(spark, table_path(tables_dir, "search_cache"))


def write_search_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the given cache as a new version and read the store back."""
    store = SearchCacheStore(spark, f"{workspace.new_run_dir(spark, 'write_search_cache')}/search_cache")
    store.commit(read_cache_at(spark, table_path(tables_dir, "search_cache")))
    return store.read()


def export_enriched_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the enriched products as headerless, quoted CSV, post lists as JSON text."""
    path = f"{workspace.new_run_dir(spark, 'export_enriched_csv')}/enriched"
    files.write_csv(enriched_rows(spark, tables_dir), path)
    back = files.read_csv_back(spark, path, ("asin", "title", "tweets"))
    return back.select(
        F.coalesce("asin", F.lit("")).alias("asin"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.col("tweets").alias("tweets_json"),
    )


def export_enriched_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the enriched products as JSON Lines and read them back."""
    path = f"{workspace.new_run_dir(spark, 'export_enriched_jsonl')}/enriched"
    files.write_jsonl(enriched_rows(spark, tables_dir), path)
    return files.read_jsonl(spark, path, ENRICHED)


# Independent DuckDB SQL stating what each written table reads back as.

REVIEWS_TABLE_SQL = "SELECT * FROM reviews"
POSTS_TABLE_SQL = "SELECT * FROM posts"
SEARCH_CACHE_TABLE_SQL = "SELECT query, results FROM search_cache"
CACHE_ARRAY_SQL = "SELECT CAST(row_number() OVER (ORDER BY query) - 1 AS BIGINT) AS position, query, results FROM search_cache"

_TRIM = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"


def _csv_value(e: str) -> str:
    return f"coalesce(regexp_replace({e}, {_TRIM}, '', 'g'), '')"


PRODUCTS_CSV_SQL = "SELECT " + ", ".join(
    f"{_csv_value(f'to_json({c})' if c in ('category', 'also_buy') else c)} AS {c}" for c in PRODUCT_CSV_COLUMNS
) + " FROM products"

ENRICHED_CSV_SQL = f"""{enriched_ctes()}
SELECT {_csv_value('asin')} AS asin, {_csv_value('title')} AS title, {_csv_value('to_json(tweets)')} AS tweets_json
FROM enriched"""
