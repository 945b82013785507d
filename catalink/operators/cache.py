"""Search-cache operations: look up requests, merge fresh results, attach results to products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_search_cache(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``cache_hit``: true when some cache key equals the request's query exactly.

    A cached empty list is a hit. Keys are compared as stored, so 'alien ' misses 'alien'.
    Cache keys are unique (every committed version keeps one row per query), so the keys join
    the requests directly.
    """
    keys = cache.select("query").withColumn("cache_hit", F.lit(True))
    return requests.join(keys, "query", "left").select(
        *requests.columns, F.coalesce(F.col("cache_hit"), F.lit(False)).alias("cache_hit")
    )


def cache_misses(queries: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct queries that have no equal cache key."""
    return queries.select("query").distinct().join(cache.select("query"), "query", "left_anti")


def merge_search_cache(cache: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` into ``cache`` by query: the fresh list wins, empty lists included, and
    entries without a fresh result stay unchanged. Merging the same fresh rows again changes
    nothing."""
    kept = cache.join(fresh.select("query"), "query", "left_anti")
    return kept.unionByName(fresh.select("query", "results"))


def requested_entries(entries: DataFrame, requests: DataFrame, slots: int = 1 << 26) -> DataFrame:
    """The rows of ``entries`` whose ``query`` is requested, and a few others.

    The hashes of all requested queries are marked in bitmaps of ``slots`` bits (8 MB) altogether, which Spark
    broadcasts whatever the number of requests. Entries without a mark drop out where they are read, so that a
    join moves hardly any list that nobody asks for: with a million requests about one in 67 others stays.
    """
    slot = F.pmod(F.xxhash64("query"), F.lit(slots))
    place = [F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at")]
    marks = F.broadcast(requests.select(*place).groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("marks")))
    octet = F.conv(F.hex(F.substring("marks", (F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = entries.select("*", *place).join(marks, "bucket").where(F.getbit(octet, F.col("at") % 8) == 1)
    return marked.select(*entries.columns)


def attach_posts(requests: DataFrame, answers: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Give each request the result list of its query as ``tweets``.

    ``answers`` holds one row per query (cached or fresh). With ``keep_empty`` off, requests
    whose list is empty are dropped.
    """
    out = requests.join(answers.select("query", F.col("results").alias("tweets")), "query")
    if not keep_empty:
        out = out.where(F.size("tweets") > 0)
    return out
