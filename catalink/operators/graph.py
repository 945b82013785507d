"""Connected components by alternating large-star and small-star steps.

Every node ends up pointing at the smallest node of its component. A large-star step hands each
node's larger neighbours to its smallest neighbour, a small-star step does the same with the
smaller ones; distances shrink geometrically, so a chain of any length needs a number of steps
that grows with its logarithm and there is no limit on them. Each step is a grouped minimum and
a join over the edge list; edges are checkpointed after every pair of steps to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink import workspace


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where(F.col("other") > F.col("node"))
    return larger.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") > F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.toDF("high", "low")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links, given in the first two columns of ``links``.

    component is the smallest node that can be reached. Links of a node with itself and links
    with a null end join nothing; nodes found only in those do not appear in the result.
    """
    workspace.checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        new_state = tuple(edges.agg(F.count(F.lit(1)), digest).first())
        if new_state == state or not new_state[0]:
            break
        state = new_state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the bipartite graph given as (node, link) edges.

    Returns (node, component, size): component is the smallest node of its component and
    size the number of nodes in it. ``link`` values only connect nodes; they are not nodes.
    Each link ties its nodes to the smallest of them, so no pairs are listed.
    """
    workspace.checkpoint_root(edges.sparkSession)
    edges = edges.select("node", "link").distinct().checkpoint()
    hubs = edges.groupBy("link").agg(F.min("node").alias("hub"))
    found = linked_components(edges.join(hubs, "link").select("node", "hub"))
    nodes = edges.select("node").distinct()
    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def product_mention_components(enriched: DataFrame) -> DataFrame:
    """(asin, component, size) for every asin holding at least one post."""
    edges = enriched.select(F.col("asin").alias("node"), F.explode("tweets.id").alias("link"))
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("asin"), "component", "size")
