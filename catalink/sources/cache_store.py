"""The search cache: results of earlier searches, one row per query, kept as numbered versions.

Reading the cache lazily and overwriting the same path would delete the data Spark is about to
read, so every commit writes a new version next to the old ones (see ``VersionedTable``). A
single flat Parquet table (file or folder) is also accepted as a cache, read-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink import workspace
from catalink.schemas import SEARCH_CACHE, bind
from catalink.sources.versioned import MARKER, VersionedTable


def empty_cache(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SEARCH_CACHE)


class SearchCacheStore(VersionedTable):
    """A versioned cache folder, optionally seeded from a flat cache table.

    ``root`` holds the versions. ``seed`` is read when ``root`` has no complete version yet,
    so a run can start from a cache left elsewhere without ever writing to it.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        super().__init__(spark, root, SEARCH_CACHE)
        self.seed = seed

    def _read_flat(self, path: str) -> DataFrame:
        return bind(self.spark.read.schema(SEARCH_CACHE).parquet(path), SEARCH_CACHE)

    def read_version(self, path: str) -> DataFrame:
        return self._read_flat(path)

    def _is_flat_table(self) -> bool:
        if not workspace.exists(self.spark, self.root) or self._numbers():
            return False
        if not workspace.is_dir(self.spark, self.root):
            return True
        return any(f.endswith(".parquet") or f == MARKER for f in workspace.list_files(self.spark, self.root))

    def read(self) -> DataFrame:
        """The newest complete version; else a flat table at root; else the seed; else empty."""
        latest = self.latest()
        if latest is not None:
            return self._read_flat(latest)
        if self._is_flat_table():
            return self._read_flat(self.root)
        if self.seed is not None and workspace.exists(self.spark, self.seed):
            return self._read_flat(self.seed)
        return empty_cache(self.spark)

    def commit(self, cache: DataFrame, entries: int | None = None) -> str | None:
        """Write the whole ``cache`` (old entries plus new ones) as the next version and return
        its path; an empty cache writes nothing and returns None. ``entries`` is its size where the
        caller knows it, which saves running the plan to find out whether it is empty."""
        if entries == 0 or (entries is None and cache.isEmpty()):
            return None
        return super().commit(bind(cache, SEARCH_CACHE))


def read_search_cache(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored cache: newest complete version, a flat table, or empty when missing."""
    return SearchCacheStore(spark, path).read()
