"""Removing withdrawn posts from stored results. Posts and products are made up for the tests."""

import json

from catalink import workspace
from catalink.plans.enrichment import run_enrichment
from catalink.plans.purge import purge_withdrawn_posts
from catalink.settings import Settings
from catalink.sources.cache_store import SearchCacheStore

POSTS = "id string, text string, author_id string"


def test_purge_rewrites_cache_and_products(spark, scratch):
    reviews = spark.createDataFrame([("P1", "U1", 1325376000, "ok"), ("P2", "U1", 1325376000, "ok")], "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    products = spark.createDataFrame([("P1", "Alien"), ("P2", "Heat")], "asin string, title string")
    posts = spark.createDataFrame([("1", "alien", None), ("2", "alien heat", None), ("3", "heat", "9")], POSTS)
    store = SearchCacheStore(spark, f"{scratch}/cache")
    first = run_enrichment(spark, reviews, products, posts, store, f"{scratch}/out", Settings(title_limit=0))

    purged = purge_withdrawn_posts(spark, posts.where("id <> '2'"), store, f"{scratch}/out")
    ids = lambda rows: {r[0]: [p.id for p in r[1]] for r in rows.collect()}
    assert ids(store.read()) == {"alien": [1], "heat": [3]}
    assert ids(spark.read.parquet(purged.enriched_path).select("asin", "tweets")) == {"P1": [1], "P2": [3]}
    array = workspace.list_files(spark, purged.enriched_path.replace("/enriched/", "/enriched_json/"))
    name = next(f for f in array if f.startswith("part-"))
    with open(f"{purged.enriched_path.replace('/enriched/', '/enriched_json/')}/{name}", encoding="utf-8") as lines:
        assert [[p["id"] for p in row["tweets"]] for row in json.load(lines)] == [[1], [3]]
    assert {first.cache_version, first.enriched_path, first.json_path} == set(purged.superseded)

    again = purge_withdrawn_posts(spark, posts.where("id <> '2'"), store, f"{scratch}/out")
    assert ids(spark.read.parquet(again.enriched_path).select("asin", "tweets")) == {"P1": [1], "P2": [3]}


def test_odd_lists(spark):
    from catalink.operators.withdrawn import without_withdrawn

    schema = "k string, results array<struct<id:bigint,text:string,author_id:string>>, _gone int"
    post = lambda i: (i, f"text {i}", None)
    rows = [(None, [post(1), None, post(5), (None, "x", "y"), post(1)], 7), ("a", [post(5)], 8), ("b", [], 9), ("c", None, 10), ("d", [post(3), post(1)], 11)]
    table = spark.createDataFrame(rows, schema).withColumnRenamed("_gone", "other")
    got = {r.other: r.results if r.results is None else [p.id for p in r.results] for r in without_withdrawn(table, "results", spark.createDataFrame([("1", "", ""), ("3", "", "")], POSTS), ("k",)).collect()}
    assert got == {7: [1, 1], 8: [], 9: [], 10: None, 11: [3, 1]}
    assert without_withdrawn(table, "results", spark.createDataFrame([], POSTS), ("k",)).where("size(results) > 0").count() == 0
