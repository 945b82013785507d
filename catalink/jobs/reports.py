"""Reports over the enriched products of the whole job (computed as a lazy plan, no writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.jobs._sql import enriched_ctes
from catalink.operators import graph, reports
from catalink.operators.cache import lookup_search_cache
from catalink.plans import enrichment as plans
from catalink.jobs.pipeline import enriched_rows
from catalink.sources.cache_store import SearchCacheStore
from catalink.sources.tables import read_table, table_path


def product_post_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per enriched product and attached post, with its list position."""
    return reports.product_post_pairs(enriched_rows(spark, tables_dir))


def posts_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached posts and newest post id per enriched product."""
    return reports.posts_per_product(enriched_rows(spark, tables_dir))


def top_products_by_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 enriched products with the most attached posts."""
    return reports.top_products_by_posts(enriched_rows(spark, tables_dir), 20)


def author_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post author: attached posts and products reached."""
    return reports.author_mentions(enriched_rows(spark, tables_dir))


def ambiguous_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts attached to two or more products."""
    return reports.ambiguous_posts(enriched_rows(spark, tables_dir))


def product_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products sharing attached posts."""
    return reports.product_co_mentions(enriched_rows(spark, tables_dir))


def product_mention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of products linked by shared posts."""
    return graph.product_mention_components(enriched_rows(spark, tables_dir))


def products_without_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched products with an empty list, and whether the empty list came from the cache."""
    requests = plans.reviewed_requests(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"))
    cache = SearchCacheStore(spark, table_path(tables_dir, "search_cache")).read()
    e = plans.plan_enrichment(requests, read_table(spark, tables_dir, "posts"), cache)
    flagged = lookup_search_cache(e.searchable, cache)
    answers = e.answers().where(F.size("results") == 0).select("query")
    return flagged.join(answers, "query", "left_semi").select(
        "asin", "title", "query", F.col("cache_hit").alias("from_cache")
    )


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue category: enriched products, those with posts, and distinct posts."""
    return reports.enrichment_coverage(enriched_rows(spark, tables_dir), read_table(spark, tables_dir, "products"))


def attached_post_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post language: attached posts and products reached."""
    return reports.attached_post_languages(enriched_rows(spark, tables_dir), read_table(spark, tables_dir, "posts"))


# Independent DuckDB SQL stating the results of the jobs above, over the tables as views by name.

_E = enriched_ctes()

PRODUCT_POST_PAIRS_SQL = f"""{_E}
SELECT asin, title, CAST(i AS INTEGER) AS position, tweets[i + 1].id AS post_id, tweets[i + 1].author_id AS author_id
FROM enriched, unnest(range(len(tweets))) AS u(i)"""

POSTS_PER_PRODUCT_SQL = f"""{_E}
SELECT asin, title, CAST(len(tweets) AS INTEGER) AS n_posts, list_max(list_transform(tweets, lambda x: x.id)) AS newest_id
FROM enriched"""

TOP_PRODUCTS_SQL = f"""{_E}
SELECT CAST(row_number() OVER (ORDER BY len(tweets) DESC, asin, title) AS INTEGER) AS rank, asin, title,
  CAST(len(tweets) AS INTEGER) AS n_posts
FROM enriched ORDER BY rank LIMIT 20"""

_ELEMENTS = "elements AS (SELECT asin, e.id AS id, e.author_id AS author_id FROM (SELECT asin, unnest(tweets) AS e FROM enriched))"

AUTHOR_MENTIONS_SQL = f"""{_E},
{_ELEMENTS}
SELECT author_id, count(DISTINCT id) AS n_posts, count(DISTINCT asin) AS n_products FROM elements GROUP BY author_id"""

AMBIGUOUS_POSTS_SQL = f"""{_E},
{_ELEMENTS}
SELECT id AS post_id, count(DISTINCT asin) AS n_asins FROM elements GROUP BY id HAVING count(DISTINCT asin) >= 2"""

CO_MENTIONS_SQL = f"""{_E},
{_ELEMENTS},
pp AS (SELECT DISTINCT asin, id FROM elements)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_shared
FROM pp a JOIN pp b ON a.id = b.id AND a.asin < b.asin GROUP BY a.asin, b.asin"""

EMPTY_RESULT_PRODUCTS_SQL = f"""{_E}
SELECT asin, title, query, from_cache FROM enriched WHERE len(tweets) = 0"""

ENRICHMENT_COVERAGE_SQL = f"""{_E},
cats AS (SELECT DISTINCT asin, coalesce(main_cat, '') AS main_cat FROM products),
rows AS (SELECT c.main_cat, e.tweets FROM enriched e JOIN cats c USING (asin)),
attached AS (SELECT DISTINCT main_cat, t.id AS id FROM (SELECT main_cat, unnest(tweets) AS t FROM rows))
SELECT r.main_cat, count(*) AS requests, count(*) FILTER (WHERE len(r.tweets) > 0) AS with_posts,
  coalesce((SELECT count(*) FROM attached a WHERE a.main_cat = r.main_cat), 0) AS distinct_posts
FROM rows r GROUP BY r.main_cat"""

ATTACHED_POST_LANGUAGES_SQL = f"""{_E},
{_ELEMENTS},
langs AS (SELECT DISTINCT CAST(id AS BIGINT) AS id, coalesce(lang, '') AS lang FROM posts)
SELECT l.lang, count(DISTINCT e.id) AS n_posts, count(DISTINCT e.asin) AS n_products
FROM elements e JOIN langs l USING (id) GROUP BY l.lang"""

MENTION_COMPONENTS_SQL = "WITH RECURSIVE" + _E[len("WITH"):] + f""",
{_ELEMENTS},
pp AS (SELECT DISTINCT asin, id FROM elements),
links AS (SELECT DISTINCT a.asin AS a, b.asin AS b FROM pp a JOIN pp b ON a.id = b.id),
reach(asin, other) AS (SELECT a, b FROM links UNION SELECT r.asin, l.b FROM reach r JOIN links l ON l.a = r.other),
comp AS (SELECT asin, min(other) AS component FROM reach GROUP BY asin)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
