"""Attach posts to products through the search cache, and the whole enrichment job.

The lazy plan (``plan_enrichment``) describes the result without side effects: products whose
query is cached take the stored list, every other distinct query is searched once. The job
(``run_enrichment``) then commits the cache as a new version holding the old entries and every
fresh result (empty ones included), reads that version back to attach lists to products, and
writes the enriched table, a single-file JSON array and a one-row summary. Reading back the
committed cache means the search runs once, and a restart after any failure finds either the
previous complete cache version or the new one, never a partial one.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.functions.text import utf16_length
from catalink.operators.cache import attach_posts, cache_misses, lookup_search_cache, requested_entries
from catalink.operators.catalog import distinct_products, reviewed_products, select_reviewed_products
from catalink.operators.filters import filter_query_length
from catalink.operators.search import post_documents, search
from catalink.plans.ingest import ingest_with_quarantine, read_product_snapshots, read_review_snapshots
from catalink.settings import Settings
from catalink.sinks.files import write_json_array
from catalink.sources.cache_store import SearchCacheStore, empty_cache
from catalink.sources.jsonl import lines_from_files
from catalink.sources.versioned import VersionedTable


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the duration of a job that reads it several times.

    Cached blocks lost with an executor are recomputed from the lineage, so this survives
    executor loss, unlike a local checkpoint.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


@dataclass
class Enrichment:
    """The parts of one enrichment, all lazy DataFrames."""

    requests: DataFrame  # (keys..., title, query), every request
    searchable: DataFrame  # requests whose query is short enough to search
    cache: DataFrame  # the cache as read at the start
    misses: DataFrame  # distinct searchable queries with no cache key
    fresh: DataFrame  # (query, results) for every miss, [] when nothing matched
    keys: tuple[str, ...] = field(default=("asin",))

    def answers(self) -> DataFrame:
        """One result list per searchable query: cached when hit, else fresh."""
        hits = self.cache.join(self.searchable.select("query").distinct(), "query", "left_semi")
        return hits.unionByName(self.fresh)

    def enriched(self, keep_empty: bool = True) -> DataFrame:
        out = attach_posts(self.searchable, self.answers(), keep_empty)
        return out.select(*self.keys, "title", "tweets")


def requests_from_products(products: DataFrame, keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """(keys..., title, query) for any product table: title with null as '', query lower-cased."""
    title = F.coalesce(F.col("title"), F.lit(""))
    return products.select(*keys, title.alias("title"), F.lower(title).alias("query"))


def plan_enrichment(
    requests: DataFrame,
    posts: DataFrame,
    cache: DataFrame,
    settings: Settings = Settings(),
    keys: tuple[str, ...] = ("asin",),
    docs: DataFrame | None = None,
) -> Enrichment:
    """Describe the enrichment of ``requests`` (keys..., title, query) as lazy DataFrames.

    ``docs`` may pass the tokenised posts (``post_documents``) when the caller persists them.
    """
    searchable = filter_query_length(requests, settings.max_query_length)
    misses = cache_misses(searchable, cache)
    fresh = search(misses, posts, settings.fetch, settings.token_pattern, docs)
    return Enrichment(requests, searchable, cache, misses, fresh, keys)


def reviewed_requests(
    reviews: DataFrame, products: DataFrame, settings: Settings = Settings(), keys: tuple[str, ...] = ("asin",)
) -> DataFrame:
    """Distinct reviewed (keys..., cleaned title) with their query: the job's search requests."""
    selected = select_reviewed_products(reviews, products, settings, keys)
    return selected.select(*keys, "title", F.lower("title").alias("query"))


def enrichment_counts(e: Enrichment, settings: Settings = Settings()) -> dict:
    """The job's counters: requests, too_long, cache_hits, cache_misses, cache_before,
    cache_after and output_rows (with ``keep_empty``, requests that were not too long)."""
    flags = lookup_search_cache(e.requests.select("query"), e.cache).select(
        "query", "cache_hit", (utf16_length("query") >= settings.max_query_length).alias("too_long")
    )
    miss = ~F.col("too_long") & ~F.col("cache_hit")
    row = flags.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("too_long").alias("too_long"),
        F.count_if(~F.col("too_long") & F.col("cache_hit")).alias("cache_hits"),
        F.count_if(miss).alias("cache_misses"),
        F.count_distinct(F.when(miss, F.col("query"))).alias("new_queries"),
    ).first()
    before = e.cache.count()
    return {
        "requests": row["requests"],
        "too_long": row["too_long"],
        "cache_hits": row["cache_hits"],
        "cache_misses": row["cache_misses"],
        "cache_before": before,
        "cache_after": before + row["new_queries"],
        "output_rows": row["requests"] - row["too_long"],
    }


SUMMARY_COLUMNS = ("requests", "too_long", "cache_hits", "cache_misses", "cache_before", "cache_after", "output_rows")


def summary_frame(spark: SparkSession, counts: dict) -> DataFrame:
    schema = ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS)
    return spark.createDataFrame([tuple(int(counts[c]) for c in SUMMARY_COLUMNS)], schema)


@dataclass
class RunResult:
    enriched_path: str
    json_path: str | None
    summary_path: str
    cache_version: str | None
    counts: dict


def commit_and_attach(
    spark: SparkSession,
    e: Enrichment,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
    partition_by: tuple[str, ...] = (),
    json_array: bool = True,
) -> RunResult:
    """Commit the merged cache, attach lists to requests from it and write every output.

    The enriched table is written as the next numbered version under ``out_dir/enriched``
    (its JSON array, if asked for, and summary under the same version name), so a restarted run never
    reads or deletes what a stopped one left behind.
    """
    counts = enrichment_counts(e, settings)
    # Misses have no cache key, so the fresh rows never collide with the old ones. Without
    # misses the posts are not read at all.
    fresh = e.fresh if counts["cache_misses"] > 0 else empty_cache(spark)
    version = store.commit(e.cache.unionByName(fresh), counts["cache_after"])
    answers = requested_entries(store.read_version(version), e.searchable) if version else empty_cache(spark)
    enriched = attach_posts(e.searchable, answers, settings.keep_empty).select(*e.keys, "title", "tweets")
    outputs = VersionedTable(spark, f"{out_dir}/enriched")
    enriched_path = outputs.next_path()
    writer = enriched.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(enriched_path)
    stored = spark.read.parquet(enriched_path)
    name = enriched_path.rsplit("/", 1)[1]
    json_path = f"{out_dir}/enriched_json/{name}" if json_array else None
    if json_path:
        write_json_array(stored.select(*e.keys, "title", "tweets"), json_path, [*e.keys, "title"])
    if not settings.keep_empty:
        counts["output_rows"] = stored.count()
    summary_path = f"{out_dir}/summary/{name}"
    summary_frame(spark, counts).coalesce(1).write.mode("errorifexists").json(summary_path)
    return RunResult(enriched_path, json_path, summary_path, version, counts)


def run_enrichment(
    spark: SparkSession,
    reviews: DataFrame,
    products: DataFrame,
    posts: DataFrame,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
    keys: tuple[str, ...] = ("asin",),
    partition_by: tuple[str, ...] = (),
) -> RunResult:
    """The whole job from filtered inputs to the enriched outputs and a new cache version.

    The requests are checkpointed to the shared checkpoint folder because three parts of the
    job read them (the counters, the cache lookup and the final attach). ``keys`` names the
    product key columns, for example ("entity", "asin") to run several catalogues at once
    against one shared cache, and ``partition_by`` partitions the enriched table.
    """
    requests = reviewed_requests(reviews, products, settings, keys)
    return answer_requests(spark, requests, posts, store, out_dir, settings, keys, partition_by)


def run_enrichment_from_snapshots(
    spark: SparkSession,
    reviews: DataFrame,
    products: DataFrame,
    posts: DataFrame,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
) -> RunResult:
    """The whole job from snapshots that an earlier ingest filtered and cleaned.

    Every review counts and every title stays as stored: gating or cleaning again would drop titles
    that cleaning shortened. A null title searches for nothing and stays null.
    """
    reviewed = reviewed_products(products, reviews.select("asin").distinct())
    requests = distinct_products(reviewed).withColumn("query", F.lower(F.coalesce("title", F.lit(""))))
    return answer_requests(spark, requests, posts, store, out_dir, settings)


def run_enrichment_from_files(
    spark: SparkSession,
    root: str,
    entity: str,
    posts: DataFrame,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
    review_files: str = "reviews*",
    product_files: str = "meta*",
) -> RunResult:
    """The whole job for one entity from ``root/<entity>``, a folder of raw JSON Lines files.

    Bad lines go to a quarantine; the others become the entity's snapshots under
    ``out_dir/snapshots``, from which the job goes on.
    """
    lines = [lines_from_files(spark, root, f"{entity}/{files}") for files in (review_files, product_files)]
    snapshots = ingest_with_quarantine(spark, *lines, f"{out_dir}/snapshots", settings, entities={entity})
    of_entity = F.col("entity") == entity
    reviews = read_review_snapshots(spark, snapshots).where(of_entity)
    products = read_product_snapshots(spark, snapshots).where(of_entity)
    return run_enrichment_from_snapshots(spark, reviews, products, posts, store, out_dir, settings)


def answer_requests(
    spark: SparkSession,
    requests: DataFrame,
    posts: DataFrame,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
    keys: tuple[str, ...] = ("asin",),
    partition_by: tuple[str, ...] = (),
    json_array: bool = True,
) -> RunResult:
    """Search what the cache does not hold, commit the new cache version and write the outputs."""
    workspace.checkpoint_root(spark)
    requests = requests.checkpoint(eager=True)
    with persisted(post_documents(posts, settings.token_pattern)) as docs:
        e = plan_enrichment(requests, posts, store.read(), settings, keys, docs)
        return commit_and_attach(spark, e, store, out_dir, settings, partition_by, json_array)


def enrich_products(
    spark: SparkSession,
    products: DataFrame,
    posts: DataFrame,
    store: SearchCacheStore,
    out_dir: str,
    settings: Settings = Settings(),
) -> RunResult:
    """Attach posts to any product table: no gate, cleaning or de-duplication; repeated rows stay.

    Each distinct uncached query is searched once and a new cache version holding old and fresh
    entries is committed.
    """
    return answer_requests(spark, requests_from_products(products), posts, store, out_dir, settings, json_array=False)


def read_enriched(spark: SparkSession, result: RunResult) -> DataFrame:
    """The enriched table a run wrote."""
    return spark.read.parquet(result.enriched_path)
