"""Posts that no longer exist at their source, and lists that still hold them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.operators.filters import normalize_posts


def without_withdrawn(table: DataFrame, lists: str, posts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``table`` with its column ``lists`` of posts reduced to those whose id ``posts`` still holds.

    Everything else stays as stored, elements in their order; a list left empty stays as []. Elements that are null
    or have no id go too. ``keys`` name the columns that tell rows apart. Only ids take part in the
    comparison, and only rows with withdrawn posts meet the ids to remove.
    """
    held = table.select(*keys, F.explode(F.transform(lists, lambda post: post["id"])).alias("id")).where("id is not null")
    gone = held.select("id").distinct().join(normalize_posts(posts).select("id").distinct(), "id", "left_anti")
    names = {key: f"_key_{k}" for k, key in enumerate(keys)}
    affected = held.join(gone, "id").groupBy(*keys).agg(F.collect_set("id").alias("_gone")).withColumnsRenamed(names)
    same_row = reduce(and_, (F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()))
    kept = F.filter(lists, lambda post: post["id"].isNotNull() & ~F.array_contains(F.coalesce("_gone", F.array().cast("array<bigint>")), post["id"]))
    return table.join(affected, same_row, "left").select(*(kept.alias(c) if c == lists else F.col(c) for c in table.columns))
