"""Source mixing and embedding links. All rows are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from catalink.llm.mixing import mix_documents, mix_sources, source_sizes, weighted_targets
from catalink.llm.vector_links import vector_links


def test_targets_are_shared_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 1000), (None, 10), ("c", 1000)], "source string, source_size long")
    got = {r.source: r.target for r in weighted_targets(sizes).collect()}
    # Weights 1, 2, 3, 1 for a, b, c, null; b and null stop at three times their size.
    assert got["b"] == 300 and got[None] == 30
    assert abs(got["a"] - 1780 / 4) < 1e-6 and abs(got["c"] - 3 * 1780 / 4) < 1e-6


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "b", None]), rng.randrange(0, 300)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    targets = weighted_targets(source_sizes(docs, F.col("size")))
    prior = F.when(F.col("doc_id") % 2 == 0, 2.0).otherwise(1.0)  # even documents are wanted more
    for options in ({}, {"prior": prior}):
        mixed = mix_sources(docs, targets, F.col("size"), **options).select("row.*", "copies")
        assert mixed.agg(F.max("copies")).first()[0] <= 3 and mixed.count() == 3000
        taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
        for row in targets.collect():
            assert abs(taken[row.source] - row.target) < 0.01 * row.target
        again = mix_sources(docs.repartition(7), targets, F.col("size"), **options).select("row.*", "copies")
        assert again.exceptAll(mixed).isEmpty()


def test_mixing_odd_documents(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "some words here", "a"), (3, "some words here", "a")], schema)
    assert {r.doc_id for r in mix_documents(docs).collect()} >= {3}
    assert mix_documents(docs.limit(0)).count() == 0


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(scale=s, size=16) for c in centres for s in (0, 0.05, 0.08, 0.12, 0.2)] * 2
    labels = [int(k) if k < 3 else None for k in rng.integers(0, 4, len(vectors))]
    vectors = [v.tolist() for v in vectors] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    labels += [0] * 6
    docs = spark.createDataFrame([(k, v, lab, 1) for k, (v, lab) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<double>, label int, cell int")
    n = len(vectors) - 6
    units = np.array(vectors[:n]) / np.linalg.norm(vectors[:n], axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    group = list(range(len(vectors)))
    links = [0] * len(vectors)
    for a in range(n):
        for b in range(n):
            if a != b and linked[a, b] and labels[a] == labels[b] is not None:
                links[a] += 1
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for options in ({}, {"block_vectors": 7, "pivots": 5}):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(docs, **options).collect()}
        assert got == {k: (links[k], group[k], group[k] == k) for k in range(len(vectors))}
    assert vector_links(docs.limit(0)).count() == 0
