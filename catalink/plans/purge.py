"""Remove withdrawn posts from everything the enrichment job has stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catalink import workspace
from catalink.operators.withdrawn import without_withdrawn
from catalink.sinks.files import write_json_array
from catalink.sources.cache_store import SearchCacheStore
from catalink.sources.versioned import VersionedTable


@dataclass
class Purged:
    """What a purge wrote, and the older folders that still hold withdrawn posts."""

    cache_version: str | None
    enriched_path: str | None
    superseded: list[str]


def purge_withdrawn_posts(
    spark: SparkSession, posts: DataFrame, store: SearchCacheStore, out_dir: str, keys: tuple[str, ...] = ("asin",)
) -> Purged:
    """Commit the search cache and the enriched products under ``out_dir`` again, without posts that the
    complete table ``posts`` no longer holds.

    Readers find the old versions until the new ones are complete, and a purge that stopped can run again:
    purging twice changes nothing. Older versions are not deleted here but returned in ``superseded``, since
    only the caller knows who still reads them.
    """
    enriched = VersionedTable(spark, f"{out_dir}/enriched")
    superseded = store.complete_versions() + enriched.complete_versions()
    json_arrays = f"{out_dir}/enriched_json"
    superseded += [f"{json_arrays}/{name}" for name in workspace.list_dirs(spark, json_arrays)]

    cache_version = store.commit(without_withdrawn(store.read(), "results", posts, ("query",)))
    stored, enriched_path = enriched.read(), None
    if stored is not None:
        enriched_path = enriched.commit(without_withdrawn(stored, "tweets", posts, (*keys, "title")))
        name = enriched_path.rsplit("/", 1)[1]
        write_json_array(spark.read.parquet(enriched_path), f"{json_arrays}/{name}", [*keys, "title"])
    return Purged(cache_version, enriched_path, superseded)
