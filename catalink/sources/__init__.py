"""Readers: typed tables, strict JSON Lines, snapshots and the versioned search cache."""

from catalink.sources.cache_store import SearchCacheStore, read_search_cache
from catalink.sources.snapshot import read_product_snapshot, read_review_snapshot
from catalink.sources.tables import read_table, reviews_as_snapshot

__all__ = [
    "SearchCacheStore",
    "read_product_snapshot",
    "read_review_snapshot",
    "read_search_cache",
    "read_table",
    "reviews_as_snapshot",
]
