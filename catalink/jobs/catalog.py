"""Jobs over the product catalogue and reviews: filters, cleaning and reviewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.jobs._sql import HI, LO, clean, surviving, u16len
from catalink.operators import catalog, filters, reports
from catalink.settings import Settings
from catalink.sources.snapshot import read_product_snapshot
from catalink.sources.tables import read_table, reviews_as_snapshot, table_path

REVIEW_COLUMNS = ("asin", "reviewerID", "unixReviewTime", "reviewText")


def filter_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with text (null and '' dropped, white space kept)."""
    reviews = read_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS)
    return filters.filter_review_text(reviews)


def filter_review_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written in the UTC years 2011 to 2013."""
    reviews = read_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS)
    return filters.filter_review_years(reviews, 2011, 2013)


def filter_title_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose raw title has at least 100 UTF-16 code units."""
    products = read_table(spark, tables_dir, "products").select("asin", "title")
    return filters.filter_title_length(products, 100, "long")


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every products row with its title cleaned by the default patterns."""
    products = read_table(spark, tables_dir, "products").select("asin", "title")
    return filters.clean_titles(products)


def derive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every products row with its search key."""
    return filters.derive_query(read_table(spark, tables_dir, "products"))


def filter_query_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose search key is shorter than 500 UTF-16 code units."""
    return filters.filter_query_length(filters.derive_query(read_table(spark, tables_dir, "products")), 500)


def reviewed_asins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product keys among surviving reviews."""
    return catalog.reviewed_asins(read_table(spark, tables_dir, "reviews"))


def reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw products rows that have a surviving review."""
    products = read_table(spark, tables_dir, "products").select("asin", "title")
    return catalog.reviewed_products(products, catalog.reviewed_asins(read_table(spark, tables_dir, "reviews")))


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (asin, cleaned title) of the whole catalogue."""
    products = filters.clean_titles(read_table(spark, tables_dir, "products").select("asin", "title"))
    return catalog.distinct_products(products)


def select_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products had a written review in 2011 to 2013, and what are their cleaned titles?"""
    return catalog.select_reviewed_products(
        read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"), Settings()
    )


def title_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per exact raw title length, ascending."""
    return reports.title_length_histogram(read_table(spark, tables_dir, "products"))


def approx_title_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw title length."""
    return reports.approx_title_length_quantiles(read_table(spark, tables_dir, "products"))


def conflicting_product_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys listed with two or more different raw titles."""
    return reports.conflicting_product_titles(read_table(spark, tables_dir, "products"))


def query_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keys shared by several products."""
    return reports.query_sharing(read_table(spark, tables_dir, "products"))


def empty_query_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose cleaned title has no searchable token."""
    return reports.empty_query_products(read_table(spark, tables_dir, "products"))


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table read as a product snapshot (asin, title)."""
    return read_product_snapshot(spark, table_path(tables_dir, "products"))


def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews table read as an already filtered review snapshot, not filtered again."""
    reviews = read_table(spark, tables_dir, "reviews")
    return reviews_as_snapshot(reviews)


def reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: surviving reviews, distinct reviewers, first and last review."""
    return reports.reviews_per_product(read_table(spark, tables_dir, "reviews"))


def reviews_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC year, and how many have text."""
    return reports.reviews_by_year(read_table(spark, tables_dir, "reviews"))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: surviving reviews, distinct products and mean rating."""
    return reports.reviewer_activity(read_table(spark, tables_dir, "reviews"))


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows present more than once."""
    return reports.duplicate_reviews(read_table(spark, tables_dir, "reviews"))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of product keys missing from the catalogue."""
    return reports.orphan_reviews(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"))


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product among surviving reviews."""
    return reports.approx_distinct_reviewers(read_table(spark, tables_dir, "reviews"))


# Independent DuckDB SQL stating the results of the jobs above, over the tables as views by name.

SELECT_REVIEWED_PRODUCTS_SQL = f"""WITH survivors AS (SELECT DISTINCT asin FROM ({surviving()})),
gated AS (SELECT asin, title FROM products WHERE {u16len("coalesce(title, '')")} >= 100)
SELECT DISTINCT asin, {clean('title')} AS title FROM gated WHERE asin IN (SELECT asin FROM survivors)"""

REVIEWS_WITH_TEXT_SQL = (
    "SELECT asin, reviewerID, unixReviewTime, reviewText FROM reviews "
    "WHERE reviewText IS NOT NULL AND reviewText <> ''"
)

REVIEWS_IN_YEARS_SQL = (
    f"SELECT asin, reviewerID, unixReviewTime, reviewText FROM reviews WHERE unixReviewTime >= {LO} AND unixReviewTime < {HI}"
)

LONG_TITLES_SQL = f"""SELECT asin, title FROM products WHERE {u16len("coalesce(title, '')")} >= 100"""

CLEANED_TITLES_SQL = f"SELECT asin, {clean('title')} AS title FROM products"

PRODUCT_QUERIES_SQL = "SELECT asin, coalesce(title, '') AS title, lower(coalesce(title, '')) AS query FROM products"

SHORT_QUERIES_SQL = f"""SELECT asin, coalesce(title, '') AS title, lower(coalesce(title, '')) AS query FROM products
WHERE {u16len("lower(coalesce(title, ''))")} < 500"""

REVIEWED_ASINS_SQL = f"SELECT DISTINCT asin FROM ({surviving()})"

REVIEWED_PRODUCTS_SQL = f"SELECT asin, title FROM products WHERE asin IN (SELECT asin FROM ({surviving()}))"

DISTINCT_CLEANED_PRODUCTS_SQL = f"SELECT DISTINCT asin, {clean('title')} AS title FROM products"

TITLE_LENGTH_HISTOGRAM_SQL = f"""SELECT CAST({u16len("coalesce(title, '')")} AS INTEGER) AS title_length, count(*) AS n
FROM products GROUP BY 1 ORDER BY 1"""

CONFLICTING_TITLES_SQL = """SELECT asin, count(*) AS n_titles, list(title ORDER BY title) AS titles
FROM (SELECT DISTINCT asin, title FROM products WHERE title IS NOT NULL) GROUP BY asin HAVING count(*) >= 2"""

SHARED_QUERIES_SQL = f"""SELECT query, count(*) AS n_asins, list(asin ORDER BY asin) AS asins
FROM (SELECT DISTINCT lower({clean('title')}) AS query, asin FROM products WHERE title IS NOT NULL)
GROUP BY query HAVING count(*) >= 2"""

TOKENLESS_PRODUCTS_SQL = f"""SELECT DISTINCT asin, title FROM products
WHERE title IS NOT NULL AND NOT regexp_matches(lower({clean('title')}), '[a-z0-9]')"""

PRODUCT_SNAPSHOT_SQL = "SELECT asin, title FROM products"

REVIEW_SNAPSHOT_SQL = "SELECT asin, reviewerID, to_timestamp(unixReviewTime) AS reviewTime, reviewText FROM reviews"

REVIEWS_PER_PRODUCT_SQL = f"""SELECT asin, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
  to_timestamp(min(unixReviewTime)) AS first_review, to_timestamp(max(unixReviewTime)) AS last_review
FROM ({surviving()}) GROUP BY asin"""

REVIEWS_BY_YEAR_SQL = """SELECT CAST(year(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS year, count(*) AS n_reviews,
  count(*) FILTER (WHERE reviewText IS NOT NULL AND reviewText <> '') AS n_with_text
FROM reviews GROUP BY 1"""

REVIEWER_ACTIVITY_SQL = f"""SELECT reviewerID, count(*) AS n_reviews, count(DISTINCT asin) AS n_products, avg(overall) AS mean_rating
FROM (SELECT DISTINCT * FROM ({surviving()})) GROUP BY reviewerID"""

DUPLICATE_REVIEWS_SQL = """SELECT asin, reviewerID, unixReviewTime, reviewText, count(*) AS copies FROM reviews
GROUP BY asin, reviewerID, unixReviewTime, reviewTime, overall, verified, reviewerName, summary, reviewText, vote, style
HAVING count(*) >= 2"""

ORPHAN_REVIEWS_SQL = """SELECT asin, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers FROM reviews
WHERE asin NOT IN (SELECT asin FROM products) GROUP BY asin"""
