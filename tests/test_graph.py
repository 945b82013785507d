"""Connected components against a brute-force union-find. Edges are made up for the test."""

import random

from catalink.operators.graph import connected_components, linked_components


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"B{rng.randrange(60):03d}", rng.randrange(40)) for _ in range(90)]
    # A long chain, so that labels must travel far.
    edges += [(f"C{i:03d}", 1000 + i) for i in range(30)] + [(f"C{i + 1:03d}", 1000 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "node string, link long")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == brute_force(edges)


def test_long_chain_in_random_order(spark):
    order = list(range(2000))
    random.Random(3).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = linked_components(chain).collect()
    assert len(got) == 2000 and {r.component for r in got} == {0}


def test_self_links_and_nulls_join_nothing(spark):
    links = spark.createDataFrame([(5, 5), (None, 3), (7, None), (2, 9), (9, 2)], "a long, b long")
    assert {tuple(r) for r in linked_components(links).collect()} == {(2, 2), (9, 2)}
