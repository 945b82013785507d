"""Jobs over posts, the keyword search and the search cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.jobs._sql import DOCS, clean, search_ctes, surviving, tokens, u16len
from catalink.operators import cache as cache_ops
from catalink.operators import filters, search
from catalink.operators.reports import cleaned_queries
from catalink.operators.search import FREQUENT_POSTS
from catalink.plans.enrichment import plan_enrichment, requests_from_products, reviewed_requests
from catalink.settings import Settings
from catalink.sources.cache_store import SearchCacheStore, read_search_cache as read_cache_at
from catalink.sources.tables import read_table, table_path

MAX_QUERY = Settings().max_query_length
FETCH = Settings().fetch


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cache_at(spark, table_path(tables_dir, "search_cache"))


def _product_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every products row as a request (asin, title, query), queries under the length limit."""
    products = read_table(spark, tables_dir, "products")
    return filters.filter_query_length(requests_from_products(products), MAX_QUERY)


def _product_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_requests(spark, tables_dir).select("query").distinct()


def _uncached_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cache_ops.cache_misses(_product_queries(spark, tables_dir), _cache(spark, tables_dir))


def _job_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct queries of the whole job's requests under the length limit, cache ignored."""
    requests = reviewed_requests(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"))
    return filters.filter_query_length(requests, MAX_QUERY).select("query").distinct()


def normalize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts reduced to (id bigint, text, author_id with null as '')."""
    return filters.normalize_posts(_posts(spark, tables_dir))


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id."""
    return filters.dedupe_posts(_posts(spark, tables_dir))


def late_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts received more than an hour after they were written."""
    return filters.late_posts(_posts(spark, tables_dir), 3600)


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts holding each token."""
    return search.token_document_frequency(search.post_documents(_posts(spark, tables_dir)))


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token held by at least one post in a hundred: too common to drive the keyword join.

    The tokens are counted exactly, with a partial aggregate before the shuffle.
    """
    docs = search.post_documents(_posts(spark, tables_dir))
    total = docs.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return search.token_document_frequency(docs).where(F.col("n_posts") * 100 >= total)


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (uncached query, matching post id), no cap."""
    docs = search.post_documents(_posts(spark, tables_dir))
    return search.search_posts(_uncached_queries(spark, tables_dir), docs).select("query", "id")


def limit_posts_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 newest matching posts of every product query, ranked from 1."""
    docs = search.post_documents(_posts(spark, tables_dir))
    matches = search.search_posts(_product_queries(spark, tables_dir), docs)
    return search.limit_posts_per_query(matches, FETCH).select("query", "id", F.col("rank").cast("int").alias("rank"))


def collect_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result list per uncached product query, [] without match."""
    return search.search(_uncached_queries(spark, tables_dir), _posts(spark, tables_dir), FETCH)


def lookup_search_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product request flagged as cache hit or miss."""
    return cache_ops.lookup_search_cache(_product_requests(spark, tables_dir), _cache(spark, tables_dir)).select(
        "asin", "title", "query", "cache_hit"
    )


def attach_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product requests with their cached or fresh posts, products without posts dropped."""
    requests = _product_requests(spark, tables_dir)
    e = plan_enrichment(requests, _posts(spark, tables_dir), _cache(spark, tables_dir), Settings())
    return e.enriched(keep_empty=False)


def merge_search_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh results of every product query upserted into the cache, committed as a new version."""
    fresh = search.search(_product_queries(spark, tables_dir), _posts(spark, tables_dir), FETCH)
    merged = cache_ops.merge_search_cache(_cache(spark, tables_dir), fresh)
    store = SearchCacheStore(spark, f"{workspace.new_run_dir(spark, 'merge_search_cache')}/search_cache")
    store.commit(merged)
    return store.read()


def approx_posts_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts each of the job's queries matches without the 500 cap.

    Computed exactly by the same join on the rarest tokens as the search, counting instead of listing:
    the join already touches only candidate posts, so an estimate would save little.
    """
    return search.count_matches(_job_queries(spark, tables_dir), _posts(spark, tables_dir))


def search_candidate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the job's queries (cache ignored): join token, candidate posts and matches."""
    return search.candidate_load(_job_queries(spark, tables_dir), _posts(spark, tables_dir))


def cache_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the job's cached queries: cached ids, fresh ids and ids in both."""
    cache = _cache(spark, tables_dir)
    hit = cache.join(_job_queries(spark, tables_dir), "query", "left_semi")
    cached_ids = hit.select("query", F.explode("results.id").alias("id")).distinct()
    docs = search.post_documents(_posts(spark, tables_dir))
    fresh_ids = search.limit_posts_per_query(search.search_posts(hit.select("query"), docs), FETCH).select(
        "query", "id", F.lit(True).alias("fresh")
    )
    cached_ids = cached_ids.withColumn("cached", F.lit(True))
    both = cached_ids.join(fresh_ids, ["query", "id"], "full")
    counts = both.groupBy("query").agg(
        F.count_if(F.col("cached").isNotNull()).alias("n_cached"),
        F.count_if(F.col("fresh").isNotNull()).alias("n_fresh"),
        F.count_if(F.col("cached").isNotNull() & F.col("fresh").isNotNull()).alias("n_common"),
    )
    zero = F.lit(0).cast("long")
    return hit.select("query").join(counts, "query", "left").select(
        "query",
        F.coalesce("n_cached", zero).alias("n_cached"),
        F.coalesce("n_fresh", zero).alias("n_fresh"),
        F.coalesce("n_common", zero).alias("n_common"),
    )


def _current_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_queries(read_table(spark, tables_dir, "products")).select("query").distinct()


def cache_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current queries that miss the cache only because of leading or trailing spaces."""
    cache_keys = _cache(spark, tables_dir).select("query")
    missing = _current_queries(spark, tables_dir).join(cache_keys, "query", "left_anti")
    trimmed = cache_keys.groupBy(F.trim("query").alias("key")).agg(F.min("query").alias("cached_key"))
    return missing.join(trimmed, F.trim(missing["query"]) == trimmed["key"]).select("query", "cached_key")


def stale_cache_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache entries no current product would request, with their list length."""
    stale = _cache(spark, tables_dir).join(_current_queries(spark, tables_dir), "query", "left_anti")
    return stale.select("query", F.size("results").cast("int").alias("n_results"))


def cache_posts_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cache entry, how many cached posts are missing from the posts table."""
    cache = _cache(spark, tables_dir)
    present = _posts(spark, tables_dir).select(F.col("id").try_cast("long").alias("id")).distinct().withColumn("present", F.lit(True))
    elements = cache.select("query", F.explode("results.id").alias("id"))
    absent = elements.join(present, "id", "left").where(F.col("present").isNull()).groupBy("query").agg(
        F.count(F.lit(1)).cast("int").alias("n_absent")
    )
    return cache.join(absent, "query").select("query", F.size("results").cast("int").alias("n_results"), "n_absent")


# Independent DuckDB SQL stating the results of the jobs above, over the tables as views by name.

_PRODUCT_QUERIES = f"""product_queries AS (
  SELECT DISTINCT lower(coalesce(title, '')) AS query FROM products
  WHERE {u16len("lower(coalesce(title, ''))")} < 500
)"""
_UNCACHED = f"""{_PRODUCT_QUERIES},
uncached AS (SELECT query FROM product_queries WHERE query NOT IN (SELECT query FROM search_cache))"""
_JOB_QUERIES = f"""survivors AS (SELECT DISTINCT asin FROM ({surviving()})),
gated AS (SELECT asin, title FROM products WHERE {u16len("coalesce(title, '')")} >= 100),
job_queries AS (
  SELECT DISTINCT lower({clean('title')}) AS query FROM gated
  WHERE asin IN (SELECT asin FROM survivors) AND {u16len(f"lower({clean('title')})")} < 500
)"""
_CURRENT = f"current AS (SELECT DISTINCT lower({clean('title')}) AS query FROM products WHERE title IS NOT NULL)"

NORMALIZED_POSTS_SQL = "SELECT CAST(id AS BIGINT) AS id, text, coalesce(author_id, '') AS author_id FROM posts"

DEDUPED_POSTS_SQL = "SELECT DISTINCT ON (id) id, text, author_id, lang, created_at, received_at FROM posts"

LATE_POSTS_SQL = """SELECT id, created_at, received_at,
  CAST((epoch_us(received_at) - epoch_us(created_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT ON (id) * FROM posts) WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000"""

TOKEN_FREQUENCY_SQL = f"""WITH {DOCS}
SELECT token, count(*) AS n_posts FROM (SELECT unnest(toks) AS token FROM docs) GROUP BY token"""

TOP_TOKENS_SQL = f"""SELECT token, n_posts FROM ({TOKEN_FREQUENCY_SQL})
WHERE n_posts * 100 >= (SELECT count(DISTINCT CAST(id AS BIGINT)) FROM posts)"""

UNCACHED_MATCHES_SQL = f"""WITH {_UNCACHED},
{search_ctes('uncached')}
SELECT query, id FROM matches"""

NEWEST_MATCHES_SQL = f"""WITH {_PRODUCT_QUERIES},
{search_ctes('product_queries')}
SELECT query, id, CAST(rnk AS INTEGER) AS rank FROM matches WHERE rnk <= 500"""

FRESH_RESULTS_SQL = f"""WITH {_UNCACHED},
{search_ctes('uncached')}
SELECT query, results FROM fresh"""

CACHE_LOOKUP_SQL = f"""SELECT asin, coalesce(title, '') AS title, lower(coalesce(title, '')) AS query,
  lower(coalesce(title, '')) IN (SELECT query FROM search_cache) AS cache_hit
FROM products WHERE {u16len("lower(coalesce(title, ''))")} < 500"""

ATTACHED_POSTS_SQL = f"""WITH {_UNCACHED},
{search_ctes('uncached')},
answers AS (SELECT query, results FROM search_cache UNION ALL SELECT query, results FROM fresh)
SELECT p.asin, coalesce(p.title, '') AS title, a.results AS tweets
FROM products p JOIN answers a ON a.query = lower(coalesce(p.title, ''))
WHERE {u16len("lower(coalesce(p.title, ''))")} < 500 AND len(a.results) > 0"""

MERGED_CACHE_SQL = f"""WITH {_PRODUCT_QUERIES},
{search_ctes('product_queries')}
SELECT query, results FROM search_cache WHERE query NOT IN (SELECT query FROM fresh)
UNION ALL SELECT query, results FROM fresh"""

MATCH_COUNTS_SQL = f"""WITH {_JOB_QUERIES},
{search_ctes('job_queries')}
SELECT j.query, count(m.id) AS n_matches FROM job_queries j LEFT JOIN matches m USING (query) GROUP BY j.query"""

CACHE_FRESHNESS_SQL = f"""WITH {_JOB_QUERIES},
hit AS (SELECT query, results FROM search_cache WHERE query IN (SELECT query FROM job_queries)),
hit_queries AS (SELECT query FROM hit),
{search_ctes('hit_queries')},
cached AS (SELECT DISTINCT query, r.id AS id FROM (SELECT query, unnest(results) AS r FROM hit)),
fresh_ids AS (SELECT query, id FROM matches WHERE rnk <= 500)
SELECT h.query,
  (SELECT count(*) FROM cached c WHERE c.query = h.query) AS n_cached,
  (SELECT count(*) FROM fresh_ids f WHERE f.query = h.query) AS n_fresh,
  (SELECT count(*) FROM cached c JOIN fresh_ids f USING (query, id) WHERE c.query = h.query) AS n_common
FROM hit h"""

CACHE_KEY_DRIFT_SQL = f"""WITH {_CURRENT},
missing AS (SELECT query FROM current WHERE query NOT IN (SELECT query FROM search_cache))
SELECT m.query, min(c.query) AS cached_key FROM missing m JOIN search_cache c ON trim(m.query) = trim(c.query)
GROUP BY m.query"""

STALE_CACHE_SQL = f"""WITH {_CURRENT}
SELECT query, CAST(len(results) AS INTEGER) AS n_results FROM search_cache
WHERE query NOT IN (SELECT query FROM current)"""

CACHE_POSTS_ABSENT_SQL = """WITH present AS (SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM posts WHERE TRY_CAST(id AS BIGINT) IS NOT NULL),
elements AS (SELECT query, r.id AS id FROM (SELECT query, unnest(results) AS r FROM search_cache)),
absent AS (SELECT query, count(*) AS n FROM elements WHERE id NOT IN (SELECT id FROM present) GROUP BY query)
SELECT c.query, CAST(len(c.results) AS INTEGER) AS n_results, CAST(a.n AS INTEGER) AS n_absent
FROM search_cache c JOIN absent a USING (query)"""

CANDIDATE_LOAD_SQL = f"""WITH {_JOB_QUERIES},
{DOCS},
freq AS (SELECT token, count(*) AS n FROM (SELECT unnest(toks) AS token FROM docs) GROUP BY token),
qt AS (SELECT query, unnest({tokens('query')}) AS token FROM job_queries),
scored AS (
  SELECT qt.query, list(qt.token ORDER BY coalesce(f.n, 0), qt.token) AS toks, min(coalesce(f.n, 0)) AS n
  FROM qt LEFT JOIN freq f USING (token) GROUP BY qt.query
),
chosen AS (SELECT query, CASE WHEN n > {FREQUENT_POSTS} THEN toks[1:2] ELSE toks[1:1] END AS toks FROM scored WHERE n > 0),
rare AS (
  SELECT c.query, any_value(array_to_string(c.toks, ' ')) AS token, count(*) AS n
  FROM chosen c JOIN docs d ON list_has_all(d.toks, c.toks) GROUP BY c.query
),
qtok AS (SELECT query, {tokens('query')} AS toks FROM job_queries),
matched AS (
  SELECT q.query, count(*) AS m FROM qtok q JOIN docs d ON len(q.toks) > 0 AND list_has_all(d.toks, q.toks)
  GROUP BY q.query
)
SELECT j.query, r.token, coalesce(r.n, 0) AS n_candidates, coalesce(m.m, 0) AS n_matches
FROM job_queries j LEFT JOIN rare r USING (query) LEFT JOIN matched m USING (query)"""
