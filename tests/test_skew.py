"""A product mentioned in most posts: with broadcasts switched off and adaptive skew handling
set to split even tiny partitions, the search still returns exactly the brute-force matches.
Posts and queries are made up for the test."""

import random

from catalink.operators import search


def brute_force(queries, posts, fetch):
    import re

    docs = {}
    for pid, text, _ in posts:
        docs[int(pid)] = set(re.findall("[a-z0-9]+", text.lower()))
    out = set()
    for q in queries:
        toks = set(re.findall("[a-z0-9]+", q))
        if not toks:
            continue
        hits = sorted((i for i, t in docs.items() if toks <= t), reverse=True)[:fetch]
        out |= {(q, i) for i in hits}
    return out


def test_search_with_a_hot_product_under_skew_settings(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    posts = []
    for i in range(3000):
        # Two posts in three mention the hot product; the rest mention random words.
        body = "great hot movie" if i % 3 else " ".join(rng.sample(words, 3))
        posts.append((str(10**17 + i), f"{body} {rng.choice(words)}", None))
    queries = ["hot movie", "great hot movie", "w1 w2", "w3", "hot w5", "nothing"]
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        post_df = spark.createDataFrame(posts, "id string, text string, author_id string")
        query_df = spark.createDataFrame([(q,) for q in queries], "query string")
        limited = search.limit_posts_per_query(search.search_posts(query_df, search.post_documents(post_df)), 50)
        got = {(r.query, r.id) for r in limited.collect()}
        plan = limited._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == brute_force(queries, posts, 50)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    # The tokenised posts are shuffled once and reused by the postings and the final check.
    assert "ReusedExchange" in plan


def test_frequent_tokens_are_split_by_count_and_joined_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "FREQUENT_POSTS", 100)
    monkeypatch.setattr(search, "POSTS_PER_KEY", 50)
    rng = random.Random(7)
    common = ["the", "great", "movie", "of"]
    posts = []
    for i in range(3000):
        # A third of the posts hold "hot"; each common word is in about a quarter of them.
        text = [w for w in common if rng.random() < 0.25] + ["hot"] * (i % 3 == 0) + [f"w{rng.randrange(60)}"]
        posts.append((str(10**17 + i), " ".join(text), None))
    queries = ["hot", "the great", "the great movie of", "hot movie", "great w7", "w8", "the absent", "movie movie"]
    docs = search.post_documents(spark.createDataFrame(posts, "id string, text string, author_id string"))
    query_df = spark.createDataFrame([(q,) for q in queries], "query string")

    got = {(r.query, r.id) for r in search.search_posts(query_df, docs).collect()}
    assert got == brute_force(queries, posts, len(posts))

    keys = search.post_keys(docs, search.token_document_frequency(docs)).groupBy("tokens", "part").count()
    assert keys.agg({"count": "max"}).first()[0] < 2 * 50 + 30
    assert keys.where("size(tokens) = 1 and tokens[0] = 'hot'").count() == 20

    load = {r.query: (r.token, r.n_candidates, r.n_matches) for r in search.candidate_load(query_df, spark.createDataFrame(posts, "id string, text string, author_id string")).collect()}
    held = {w: sum(w in text.split() for _, text, _ in posts) for w in common}
    assert len(load["the great"][0].split()) == 2 and load["the great"][1] == load["the great"][2]
    assert load["the great movie of"][1] < min(held.values()) / 2
    assert load["hot"][:2] == ("hot", 1000) and load["the absent"] == (None, 0, 0)


def test_a_token_at_the_limit_of_frequent_ones_is_not_paired(spark, monkeypatch):
    monkeypatch.setattr(search, "FREQUENT_POSTS", 1)
    monkeypatch.setattr(search, "MAX_FREQUENT", 1)
    posts = [(str(i), "a b", None) for i in range(5)]
    docs = search.post_documents(spark.createDataFrame(posts, "id string, text string, author_id string"))
    assert search.search_posts(spark.createDataFrame([("a b",)], "query string"), docs).count() == 5
