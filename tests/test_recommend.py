"""Recommenders: dense ids, held-out accuracy of the rating model, and the shape of the output.
Ratings are made up for the tests from a known low-rank model."""

import random

from pyspark.sql import functions as F

from catalink.operators import recommend as rec
from compare import data_dir


def synthetic_ratings(spark, users=80, items=40, density=0.5, seed=3):
    rng = random.Random(seed)
    uf = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(users)]
    vf = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(items)]
    rows = []
    for u in range(users):
        for i in range(items):
            if rng.random() < density:
                r = 3 + uf[u][0] * vf[i][0] + uf[u][1] * vf[i][1] + rng.gauss(0, 0.1)
                rows.append((f"A{u:04d}", f"B{i:04d}", float(min(5, max(1, r)))))
    return spark.createDataFrame(rows, "reviewerID string, asin string, rating double")


def every_pair(spark, n):
    return spark.createDataFrame([(a, b) for a in range(n) for b in range(n) if a != b], "item int, related int")


def test_dense_ids_are_a_permutation(spark):
    keys = spark.createDataFrame([(f"k{i % 97}",) for i in range(500)], "key string")
    ids = rec.dense_ids(keys, "key", "id", buckets=7).collect()
    assert sorted(r.id for r in ids) == list(range(97))
    assert len({r.key for r in ids}) == 97


def test_als_beats_the_mean_on_held_out_ratings(spark):
    ratings = synthetic_ratings(spark)
    indexed, users, items = rec.indexed_ratings(ratings)
    train, test = indexed.randomSplit([0.8, 0.2], seed=11)
    model = rec.fit_als(train, rank=4, max_iter=15, reg=0.05)
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rec.rmse(model, test) < 0.7 * baseline


def test_recommendations_skip_rated_products(spark):
    ratings = synthetic_ratings(spark, users=20, items=15)
    indexed, users, items = rec.indexed_ratings(ratings)
    model = rec.fit_als(indexed, rank=3, max_iter=5)
    boost = spark.createDataFrame([(0, 10.0)], "item int, boost double")
    out = rec.recommend(model, indexed, users, items, every_pair(spark, 15), k=3, item_boost=boost)
    rated = {(r.reviewerID, r.asin) for r in ratings.collect()}
    got = out.collect()
    assert got and all((r.reviewerID, r.asin) not in rated for r in got)
    per_user = {}
    for r in got:
        per_user.setdefault(r.reviewerID, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per_user.values())


def test_recommendations_are_the_exact_top_products(spark):
    ratings = synthetic_ratings(spark, users=60, items=40, density=0.3)
    indexed, users, items = rec.indexed_ratings(ratings)
    model = rec.fit_als(indexed, rank=3, max_iter=10)
    got = {(r.reviewerID, r.asin) for r in rec.recommend(model, indexed, users, items, every_pair(spark, 40), k=5).collect()}
    # Brute force: score every (reviewer, unrated product) pair from the learned factors.
    uf = {r.id: r.features for r in model.userFactors.collect()}
    vf = {r.id: r.features for r in model.itemFactors.collect()}
    uname = {r.user: r.reviewerID for r in users.collect()}
    iname = {r.item: r.asin for r in items.collect()}
    rated = {(r.user, r.item) for r in indexed.collect()}
    exact = set()
    for u, f in uf.items():
        scores = sorted(
            ((sum(a * b for a, b in zip(f, g)), i) for i, g in vf.items() if (u, i) not in rated), key=lambda t: (-t[0], t[1])
        )
        exact |= {(uname[u], iname[i]) for _, i in scores[:5]}
    assert got == exact


def test_only_related_products_are_recommended(spark):
    ratings = synthetic_ratings(spark, users=10, items=12, density=0.3)
    indexed, users, items = rec.indexed_ratings(ratings)
    listed = [(f"B{i:04d}", [f"B{(i + 1) % 12:04d}", f"B{i:04d}", "unknown"]) for i in range(12)]
    related = rec.related_items(spark.createDataFrame(listed, "asin string, also_buy array<string>"), items)
    rated = {(r.reviewerID, int(r.asin[1:])) for r in ratings.collect()}
    want = {(u, (i + 1) % 12) for u, i in rated} - rated
    known = {int(r.asin[1:]) for r in items.collect()}
    got = rec.recommend(rec.fit_als(indexed, rank=2, max_iter=3), indexed, users, items, related, k=12).collect()
    assert {(r.reviewerID, int(r.asin[1:])) for r in got} == {(u, i) for u, i in want if i in known}


def test_training_data_equals_a_plain_version(spark):
    from collections import Counter

    from catalink.jobs.recommend import recommender_training_data

    d = data_dir("odd")
    best = {}
    for table in ("reviews", "ratings"):
        for r in spark.read.parquet(f"{d}/{table}.parquet").select("reviewerID", "asin", "overall", "unixReviewTime").collect():
            if r.overall is not None and 1 <= r.overall <= 5:
                key = (r.reviewerID, r.asin)
                best[key] = max(best.get(key, (float("-inf"), 0)), (r.unixReviewTime, r.overall))
    kept = set(best)
    while True:
        users, items = Counter(u for u, _ in kept), Counter(a for _, a in kept)
        smaller = {(u, a) for u, a in kept if users[u] >= 5 and items[a] >= 5}
        if smaller == kept:
            break
        kept = smaller
    order = {}
    for u, a in kept:
        order.setdefault(u, []).append((best[u, a][0], a))
    place = {(u, a): k for u, rows in order.items() for k, (_, a) in enumerate(sorted(rows, reverse=True))}
    want = {(u, a): (best[u, a][1], best[u, a][0], ("test", "validation")[place[u, a]] if place[u, a] < 2 else "train") for u, a in kept}
    rows = recommender_training_data(spark, d).collect()
    assert {(r.reviewerID, r.asin): (r.overall, r.unixReviewTime, r.split) for r in rows} == want
    assert len(rows) == len(want) > 100 and any(r.n_posts for r in rows)
