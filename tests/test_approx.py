"""Approximate queries against exact answers computed here."""

import pytest
from pyspark.sql import functions as F

from catalink.functions.text import utf16_length
from catalink.jobs import catalog
from catalink.operators.filters import surviving_reviews
from compare import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_reviewer_estimates_within_bounds(spark, name):
    d = data_dir(name)
    approx = catalog.approx_distinct_reviewers(spark, d)
    exact = surviving_reviews(spark.read.parquet(f"{d}/reviews.parquet")).groupBy("asin").agg(
        F.count_distinct("reviewerID").alias("e")
    )
    rows = approx.join(exact, "asin", "full").collect()
    assert rows
    for r in rows:
        assert r.n_reviewers is not None and r.e is not None
        if r.e <= 5:
            assert r.n_reviewers == r.e
        else:
            assert abs(r.n_reviewers - r.e) <= 0.1 * r.e


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_title_length_quantiles_within_one_percent_of_rank(spark, name):
    d = data_dir(name)
    products = spark.read.parquet(f"{d}/products.parquet")
    lengths = sorted(r[0] for r in products.select(utf16_length(F.coalesce("title", F.lit("")))).collect())
    n = len(lengths)
    got = {r.quantile: r.title_length for r in catalog.approx_title_length_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        positions = [p for p, x in enumerate(lengths) if x == v]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
