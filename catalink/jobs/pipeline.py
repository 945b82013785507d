"""The whole enrichment job and its variants: from typed tables, from raw JSON Lines, per
entity, re-run against its own cache, and merged in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink import workspace
from catalink.jobs._sql import clean, enriched_ctes, search_ctes, surviving, u16len
from catalink.plans import enrichment as plans
from catalink.schemas import ENRICHED
from catalink.plans.ingest import ingest_json as ingest_json_plan
from catalink.plans.ingest import (
    ingest_with_quarantine,
    read_product_snapshots,
    read_quarantine,
    read_review_snapshots,
)
from catalink.plans.purge import purge_withdrawn_posts as purge
from catalink.sources.versioned import VersionedTable
from catalink.settings import Settings
from catalink.sources.cache_store import SearchCacheStore
from catalink.sources.jsonl import parse_products, parse_reviews, read_products_json as strict_products
from catalink.sources.jsonl import read_reviews_json as strict_reviews
from catalink.sources.tables import read_table, table_path


# The entity comes from folder names, which Spark would otherwise read as numbers where it can.
ENTITY_ENRICHED = T.StructType([*ENRICHED.fields, T.StructField("entity", T.StringType())])


def _store(spark: SparkSession, run_dir: str, tables_dir: str) -> SearchCacheStore:
    """A cache store in the run folder, seeded from the given search_cache table."""
    return SearchCacheStore(spark, f"{run_dir}/search_cache", seed=table_path(tables_dir, "search_cache"))


def run_enrichment_at(spark: SparkSession, tables_dir: str, run_dir: str, settings: Settings = Settings()) -> plans.RunResult:
    """Run the whole job over the typed tables, writing into ``run_dir``."""
    return plans.run_enrichment(
        spark,
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output",
        settings,
    )


def run_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: enriched products, JSON array, new cache version and summary; returns the
    enriched table as written."""
    result = run_enrichment_at(spark, tables_dir, workspace.new_run_dir(spark, "run_enrichment"))
    return plans.read_enriched(spark, result)


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the whole job would write, as a lazy plan without side effects."""
    requests = plans.reviewed_requests(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"))
    cache = SearchCacheStore(spark, table_path(tables_dir, "search_cache")).read()
    return plans.plan_enrichment(requests, read_table(spark, tables_dir, "posts"), cache).enriched()


def enrichment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's one-row report. Its counters depend only on the requests and the cache, so
    no search runs."""
    requests = plans.reviewed_requests(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products"))
    cache = SearchCacheStore(spark, table_path(tables_dir, "search_cache")).read()
    e = plans.plan_enrichment(requests, read_table(spark, tables_dir, "posts"), cache)
    return plans.summary_frame(spark, plans.enrichment_counts(e))


def enrich_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach posts to every products row as given, committing the grown cache."""
    run_dir = workspace.new_run_dir(spark, "enrich_products")
    result = plans.enrich_products(
        spark,
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output",
    )
    return plans.read_enriched(spark, result)


def rerun_with_warm_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job twice on one cache store; the second run must search nothing and commit
    the same entries. Returns the second run's rows."""
    run_dir = workspace.new_run_dir(spark, "rerun_with_warm_cache")
    first = run_enrichment_at(spark, tables_dir, run_dir)
    second = plans.run_enrichment(
        spark,
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output2",
    )
    if second.counts["cache_misses"] != 0:
        raise AssertionError(f"warm run still missed {second.counts['cache_misses']} queries")
    store = _store(spark, run_dir, tables_dir)
    a = store.read_version(first.cache_version)
    b = store.read_version(second.cache_version)
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise AssertionError("the warm run committed a different cache")
    return plans.read_enriched(spark, second)


def upsert_enriched(stored: DataFrame, batch: DataFrame, keys: tuple[str, ...] = ("asin", "title")) -> DataFrame:
    """Merge a batch into a stored enriched table by key: batch rows replace stored rows."""
    kept = stored.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def upsert_enriched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich 2011-2012 reviews, then merge in a 2013 batch enriched against the committed cache.
    The merged table is written as a new complete version."""
    run_dir = workspace.new_run_dir(spark, "upsert_enriched_products")
    early = run_enrichment_at(spark, tables_dir, run_dir, Settings(min_year=2011, max_year=2012))
    table = VersionedTable(spark, f"{run_dir}/enriched_versions")
    table.commit(plans.read_enriched(spark, early))
    late = plans.run_enrichment(
        spark,
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output_2013",
        Settings(min_year=2013, max_year=2013),
    )
    table.commit(upsert_enriched(table.read(), plans.read_enriched(spark, late)))
    return table.read()


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name).select("line_id", "source_file", "line")


def read_reviews_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed review lines; any bad line fails the read."""
    return strict_reviews(spark, _lines(spark, tables_dir, "review_lines"))


def read_products_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed product lines; any bad line fails the read."""
    return strict_products(spark, _lines(spark, tables_dir, "product_lines"))


def run_enrichment_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from the raw JSON Lines tables; any bad line fails it before anything is
    written."""
    reviews = strict_reviews(spark, _lines(spark, tables_dir, "review_lines"))
    products = strict_products(spark, _lines(spark, tables_dir, "product_lines"))
    run_dir = workspace.new_run_dir(spark, "run_enrichment_from_json")
    result = plans.run_enrichment(
        spark, reviews, products, read_table(spark, tables_dir, "posts"), _store(spark, run_dir, tables_dir), f"{run_dir}/output"
    )
    return plans.read_enriched(spark, result)


def ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingest to review and product snapshots; returns the product snapshot."""
    run_dir = workspace.new_run_dir(spark, "ingest_json")
    stored = ingest_json_plan(spark, _lines(spark, tables_dir, "review_lines"), _lines(spark, tables_dir, "product_lines"), f"{run_dir}/ingest")
    return read_product_snapshots(spark, stored).select("asin", "title")


def ingest_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest that sets bad lines aside; returns the quarantine as written."""
    run_dir = workspace.new_run_dir(spark, "ingest_json_quarantine")
    stored = ingest_with_quarantine(
        spark, _lines(spark, tables_dir, "review_lines"), _lines(spark, tables_dir, "product_lines"), f"{run_dir}/ingest"
    )
    return read_quarantine(spark, stored).select("source_table", "line_id", "source_file", "line", "reason")


def count_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad lines of each raw table."""
    parts = []
    for name, parse in (("review_lines", parse_reviews), ("product_lines", parse_products)):
        parsed = parse(_lines(spark, tables_dir, name))
        parts.append(
            parsed.agg(
                F.count_if(F.col("reason").isNull()).alias("good_lines"),
                F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
            ).select(F.lit(name).alias("source_table"), "good_lines", "bad_lines")
        )
    return parts[0].unionByName(parts[1])


def enrich_all_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every entity in the raw files at once: bad lines quarantined, products joined
    only to reviews of their own entity, one shared cache version, one enriched table
    partitioned by entity."""
    run_dir = workspace.new_run_dir(spark, "enrich_all_entities")
    stored = ingest_with_quarantine(
        spark,
        _lines(spark, tables_dir, "review_lines"),
        _lines(spark, tables_dir, "product_lines"),
        f"{run_dir}/ingest",
        filtered=False,
    )
    reviews = read_review_snapshots(spark, stored)
    products = read_product_snapshots(spark, stored)
    result = plans.run_enrichment(
        spark,
        reviews,
        products,
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output",
        keys=("entity", "asin"),
        partition_by=("entity",),
    )
    enriched = spark.read.schema(ENTITY_ENRICHED).parquet(result.enriched_path)
    return enriched.select("entity", "asin", "title", "tweets")


def run_enrichment_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with reviews and products taken as an earlier ingest stored them: nothing is
    filtered or cleaned again."""
    run_dir = workspace.new_run_dir(spark, "run_enrichment_from_snapshots")
    result = plans.run_enrichment_from_snapshots(
        spark,
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "posts"),
        _store(spark, run_dir, tables_dir),
        f"{run_dir}/output",
    )
    return plans.read_enriched(spark, result)


def purge_withdrawn_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the products, then remove posts that today's post table no longer holds from the cache and
    the products this stored, older versions included. Returns the given cache entries, purged."""
    run_dir = workspace.new_run_dir(spark, "purge_withdrawn_posts")
    run_enrichment_at(spark, tables_dir, run_dir)
    store = _store(spark, run_dir, tables_dir)
    purged = purge(spark, read_table(spark, tables_dir, "posts"), store, f"{run_dir}/output")
    for path in purged.superseded:  # all written by the run above
        workspace.delete_own(spark, path)
    given = read_table(spark, tables_dir, "search_cache").select("query")
    return store.read().join(given, "query", "left_semi")


# Independent DuckDB SQL stating the results of the jobs above, over the tables as views by name.

ENRICHED_PRODUCTS_SQL = f"""{enriched_ctes()}
SELECT asin, title, tweets FROM enriched"""

SNAPSHOT_ENRICHED_SQL = f"""WITH searchable AS (
  SELECT DISTINCT asin, title, lower(coalesce(title, '')) AS query FROM products
  WHERE asin IN (SELECT asin FROM reviews) AND {u16len("lower(coalesce(title, ''))")} < 500
),
wanted AS (SELECT DISTINCT query FROM searchable WHERE query NOT IN (SELECT query FROM search_cache)),
{search_ctes('wanted')},
answers AS (SELECT query, results FROM search_cache UNION ALL SELECT query, results FROM fresh)
SELECT s.asin, s.title, a.results AS tweets FROM searchable s JOIN answers a USING (query)"""

ENRICHMENT_COUNTS_SQL = f"""WITH survivors AS (SELECT DISTINCT asin FROM ({surviving()})),
gated AS (SELECT asin, title FROM products WHERE {u16len("coalesce(title, '')")} >= 100),
requests AS (SELECT DISTINCT asin, {clean('title')} AS title FROM gated WHERE asin IN (SELECT asin FROM survivors)),
flags AS (
  SELECT lower(title) AS q, {u16len('lower(title)')} >= 500 AS too_long,
         lower(title) IN (SELECT query FROM search_cache) AS hit
  FROM requests
)
SELECT count(*) AS requests,
  count(*) FILTER (WHERE too_long) AS too_long,
  count(*) FILTER (WHERE NOT too_long AND hit) AS cache_hits,
  count(*) FILTER (WHERE NOT too_long AND NOT hit) AS cache_misses,
  (SELECT count(*) FROM search_cache) AS cache_before,
  (SELECT count(*) FROM search_cache) + count(DISTINCT q) FILTER (WHERE NOT too_long AND NOT hit) AS cache_after,
  count(*) - count(*) FILTER (WHERE too_long) AS output_rows
FROM flags"""

ENRICHED_ANY_PRODUCTS_SQL = f"""WITH searchable AS (
  SELECT asin, coalesce(title, '') AS title, lower(coalesce(title, '')) AS query FROM products
  WHERE {u16len("lower(coalesce(title, ''))")} < 500
),
wanted AS (SELECT DISTINCT query FROM searchable WHERE query NOT IN (SELECT query FROM search_cache)),
{search_ctes('wanted')},
answers AS (SELECT query, results FROM search_cache UNION ALL SELECT query, results FROM fresh)
SELECT s.asin, s.title, a.results AS tweets FROM searchable s JOIN answers a USING (query)"""

PURGED_CACHE_SQL = """WITH elements AS (
  SELECT query, unnest(results) AS post, generate_subscripts(results, 1) AS place FROM search_cache
),
kept AS (
  SELECT query, list(post ORDER BY place) AS results FROM elements
  WHERE post.id IN (SELECT CAST(id AS BIGINT) FROM posts) GROUP BY query
)
SELECT c.query, coalesce(k.results, []) AS results FROM search_cache c LEFT JOIN kept k USING (query)"""
