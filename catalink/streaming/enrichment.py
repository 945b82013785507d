"""Keep the enriched product table current while reviews, products and posts arrive.

Each ``refresh`` drains the three streams and updates the result incrementally. The set of
(query, post) matches grows from two sides: posts that arrive are matched against every query known
so far, and queries that appear for the first time are then searched against every post stored.
Together these cover every pair exactly as a full search would. A query becomes known only after its
search is written, so a refresh that stops part way is made up for by the next one; matches written
twice count once. Cached queries keep their stored lists and are never searched. After draining, the
table equals the batch job's result over the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators.cache import attach_posts, cache_misses
from catalink.operators.filters import filter_query_length
from catalink.operators.search import collect_search_results, limit_posts_per_query, post_documents, search_posts
from catalink.plans.enrichment import reviewed_requests
from catalink.settings import Settings
from catalink.sources.versioned import VersionedTable
from catalink.streaming.pipelines import ingest_review_stream, match_post_stream, newest_matches, read_matches
from catalink.streaming.sources import run_until_drained, table_stream


class ContinuousEnrichment:
    """Incrementally maintained enrichment under ``root``, against a fixed search cache."""

    def __init__(self, spark: SparkSession, root: str, cache: DataFrame, settings: Settings = Settings()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cache = cache
        self.settings = settings
        self.searched = VersionedTable(spark, f"{self.root}/searched")
        self.enriched = VersionedTable(spark, f"{self.root}/enriched")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _store(self, arriving: DataFrame, name: str) -> DataFrame:
        """Append what has arrived to the stored table ``name`` and return all of it."""
        run_until_drained(arriving.writeStream.format("parquet").option("path", self._path(name)), self._path(f"checkpoints/{name}"))
        return self.spark.read.schema(arriving.schema).parquet(self._path(name))

    def _match_new_posts(self) -> None:
        known = self.searched.read()
        if known is None:
            known = self.spark.createDataFrame([], "query string")
        arrived = table_stream(self.spark, self._path("posts"))
        match_post_stream(arrived, known, self._path("matches"), self._path("checkpoints/matches"), self.settings.token_pattern)

    def _search_new_queries(self, searchable: DataFrame, docs: DataFrame) -> DataFrame:
        """Search the queries not seen before in all posts; returns all known queries."""
        wanted, known = cache_misses(searchable, self.cache), self.searched.read()
        new = (wanted if known is None else wanted.join(known, "query", "left_anti")).checkpoint(eager=True)
        found = limit_posts_per_query(search_posts(new, docs), self.settings.fetch)
        found.select("query", "id").write.mode("append").parquet(self._path("first_matches"))
        self.searched.commit(new if known is None else known.unionByName(new))
        return self.searched.read()

    def refresh(self, reviews: DataFrame, products: DataFrame, posts: DataFrame) -> DataFrame:
        """Drain the three streams, update the matches and commit a new enriched version."""
        s = self.settings
        ingest_review_stream(reviews, self._path("reviews"), self._path("checkpoints/reviews"), s)
        catalogue = self._store(products.select("asin", "title"), "products")
        docs = post_documents(self._store(posts, "posts"), s.token_pattern)
        requests = reviewed_requests(self.spark.read.parquet(self._path("reviews")), catalogue, s)
        searchable = filter_query_length(requests, s.max_query_length).checkpoint(eager=True)

        self._match_new_posts()
        queries = self._search_new_queries(searchable, docs)
        first = self.spark.read.schema("query string, id bigint").parquet(self._path("first_matches"))
        matches = newest_matches(read_matches(self.spark, self._path("matches")).select("query", "id").union(first), s.fetch)
        fresh = collect_search_results(queries, matches.join(docs.select("id", "text", "author_id"), "id"))
        hits = self.cache.join(searchable.select("query").distinct(), "query", "left_semi")
        enriched = attach_posts(searchable, hits.unionByName(fresh), s.keep_empty).select("asin", "title", "tweets")
        self.enriched.commit(enriched)
        return self.enriched.read()
