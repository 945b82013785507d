"""Edge cases of filters, cleaning, parsing, search and cache, on small rows built here.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from catalink.functions.text import utf16_length
from catalink.operators import cache as cache_ops
from catalink.operators import catalog, filters, search
from catalink.settings import Settings

POST_SCHEMA = "id string, text string, author_id string"


def titles(spark, values):
    return spark.createDataFrame([(f"P{i}", v) for i, v in enumerate(values)], "asin string, title string")


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("Alien [VHS]", "Alien "),
        ("Tom &amp; Jerry (2 for 1)", "Tom  Jerry "),
        ("a (b (c) d) e", "a  d e"),
        ("Spider-Man: Amélie", "SpiderMan Amlie"),
        ("vhs VHS", "vhs "),
        ("&quot;Up&quot;", "quotUpquot"),
        ("千と千尋", ""),
        ("[a (b] c) d", "a  d"),
        ("&aVHSmp", ""),
        (None, None),
    ],
)
def test_clean_titles_in_order(spark, raw, cleaned):
    out = filters.clean_titles(titles(spark, [raw])).first()["title"]
    assert out == cleaned


def test_review_text_filter_keeps_white_space(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", " "), ("d", "x")], "asin string, reviewText string")
    assert sorted(r.asin for r in filters.filter_review_text(df).collect()) == ["c", "d"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_review_years_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(t,) for t in (1293839999, 1293840000, 1388534399, 1388534400)], "unixReviewTime bigint"
        )
        kept = sorted(r[0] for r in filters.filter_review_years(df, 2011, 2013).collect())
        assert kept == [1293840000, 1388534399]
        snap = df.select(F.timestamp_seconds("unixReviewTime").alias("reviewTime"))
        assert snap.transform(lambda d: filters.filter_review_years(d, 2011, 2013)).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_title_gate_counts_utf16_units(spark):
    values = ["x" * 99, "x" * 100, "x" * 101, "\U0001F600" * 50, None]
    df = titles(spark, values)
    assert [r[0] for r in df.select(utf16_length(F.coalesce("title", F.lit("")))).collect()] == [99, 100, 101, 100, 0]
    long_ = {r.asin for r in filters.filter_title_length(df, 100, "long").collect()}
    short = {r.asin for r in filters.filter_title_length(df, 100, "short").collect()}
    assert long_ == {"P1", "P2", "P3"}
    assert short == {"P0", "P1", "P3", "P4"}
    assert filters.filter_title_length(df, 0).count() == 5
    assert filters.filter_title_length(df, -1).count() == 5


def test_query_length_limit(spark):
    df = filters.derive_query(titles(spark, ["A" * 499, "A" * 500, "\U0001F600" * 250, None]))
    kept = filters.filter_query_length(df, 500).collect()
    assert [(r.asin, r.query[:3]) for r in kept] == [("P0", "aaa"), ("P3", "")]


def test_normalize_posts_keeps_exact_ids(spark):
    df = spark.createDataFrame([("9007199254740993", "t", None), ("1300000000000000001", "u ", "7")], POST_SCHEMA)
    rows = filters.normalize_posts(df).collect()
    assert [(r.id, r.text, r.author_id) for r in rows] == [(9007199254740993, "t", ""), (1300000000000000001, "u ", "7")]


def test_normalize_posts_rejects_bad_ids(spark):
    df = spark.createDataFrame([("12x", "t", None)], POST_SCHEMA)
    with pytest.raises(Exception, match="not a 64-bit integer"):
        filters.normalize_posts(df).collect()


def test_reviewed_products_semi_join_and_distinct(spark):
    reviews = spark.createDataFrame(
        [("A", "text", 1325376000), ("A", "more", 1325376000), ("B", "text", 1325376000), ("C", "", 1325376000)],
        "asin string, reviewText string, unixReviewTime bigint",
    )
    long_title = "T" * 100
    products = spark.createDataFrame(
        [("A", long_title), ("A", long_title), ("B", long_title + "!"), ("B", long_title + "?"), ("C", long_title), ("D", long_title)],
        "asin string, title string",
    )
    got = sorted((r.asin, r.title) for r in catalog.select_reviewed_products(reviews, products).collect())
    assert got == [("A", long_title), ("B", long_title)]
    raw = sorted(r.asin for r in catalog.reviewed_products(products, catalog.reviewed_asins(reviews)).collect())
    assert raw == ["A", "A", "B", "B"]


def _posts(spark, rows):
    return spark.createDataFrame([(str(i), t, a) for i, t, a in rows], POST_SCHEMA)


def test_search_needs_every_token_in_any_order(spark):
    posts = _posts(spark, [(1, "RING, red!", "1"), (2, "red string", None), (3, "a ring that is red", "2")])
    queries = spark.createDataFrame([("red ring",), ("千",), ("",), ("ring red ring",)], "query string")
    docs = search.post_documents(posts)
    got = sorted((r.query, r.id) for r in search.search_posts(queries, docs).collect())
    assert got == [("red ring", 1), ("red ring", 3), ("ring red ring", 1), ("ring red ring", 3)]


def test_search_results_are_newest_first_and_capped(spark):
    posts = _posts(spark, [(i, f"alien {i}", None) for i in range(1, 502)])
    queries = spark.createDataFrame([("alien",), ("nothing here",)], "query string")
    res = {r.query: r.results for r in search.search(queries, posts, fetch=500).collect()}
    ids = [p.id for p in res["alien"]]
    assert len(ids) == 500 and ids[0] == 501 and ids[-1] == 2 and ids == sorted(ids, reverse=True)
    assert res["nothing here"] == []


def test_posts_count_once_per_id(spark):
    posts = _posts(spark, [(5, "alien", "1"), (5, "alien", "1"), (6, "alien", None)])
    queries = spark.createDataFrame([("alien",)], "query string")
    counts = search.count_matches(queries, posts).collect()
    assert [(r.query, r.n_matches) for r in counts] == [("alien", 2)]


def test_cache_lookup_is_exact(spark):
    requests = spark.createDataFrame([("A", "x", "alien "), ("B", "y", "alien"), ("C", "z", "empty")], "asin string, title string, query string")
    cache = spark.createDataFrame([("alien", []), ("empty", [])], "query string, results array<struct<id:bigint,text:string,author_id:string>>")
    got = {r.asin: r.cache_hit for r in cache_ops.lookup_search_cache(requests, cache).collect()}
    assert got == {"A": False, "B": True, "C": True}


def test_merge_fresh_wins_and_is_idempotent(spark):
    schema = "query string, results array<struct<id:bigint,text:string,author_id:string>>"
    cache = spark.createDataFrame([("a", [(1, "old", "")]), ("b", [(2, "keep", "")])], schema)
    fresh = spark.createDataFrame([("a", []), ("c", [(3, "new", "9")])], schema)
    once = cache_ops.merge_search_cache(cache, fresh)
    twice = cache_ops.merge_search_cache(once, fresh)
    as_dict = lambda df: {r.query: [tuple(p) for p in r.results] for r in df.collect()}
    assert as_dict(once) == {"a": [], "b": [(2, "keep", "")], "c": [(3, "new", "9")]}
    assert as_dict(twice) == as_dict(once)


def test_attach_posts_keep_empty(spark):
    schema = "query string, results array<struct<id:bigint,text:string,author_id:string>>"
    answers = spark.createDataFrame([("a", []), ("b", [(2, "t", "")])], schema)
    requests = spark.createDataFrame([("A", "A", "a"), ("B", "B", "b")], "asin string, title string, query string")
    assert cache_ops.attach_posts(requests, answers, keep_empty=True).count() == 2
    assert [r.asin for r in cache_ops.attach_posts(requests, answers, keep_empty=False).collect()] == ["B"]


# Raw JSON lines, made up for the tests.
GOOD_REVIEW = '{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1325376000, "reviewText": "Good"}'
BAD_REVIEWS = [
    "",
    "   ",
    '{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1325376000',
    "not json",
    '{"asin": "P1", "asin": "P2", "reviewerID": "U1", "unixReviewTime": 1}',
    '{"reviewerID": "U1", "unixReviewTime": 1}',
    '{"asin": null, "reviewerID": "U1", "unixReviewTime": 1}',
    '{"asin": "P1", "unixReviewTime": 1}',
    '{"asin": "P1", "reviewerID": "U1"}',
    '{"asin": "P1", "reviewerID": "U1", "unixReviewTime": "12"}',
    '{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1.5}',
    '{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1} {"asin": "P2"}',
    '[{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1}]',
]


def lines(spark, values):
    return spark.createDataFrame([(i, "movies/r.json", v) for i, v in enumerate(values)], "line_id bigint, source_file string, line string")


def test_settings_validation():
    with pytest.raises(ValueError):
        Settings(title_keep="middle")
    with pytest.raises(ValueError):
        Settings(min_year=2014, max_year=2013)


def test_missing_table_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/nothing").collect()


def test_reviewer_activity_counts_copies_once(spark):
    from catalink.operators.reports import duplicate_reviews, reviewer_activity

    rows = [("U1", "P1", 1325376000, "ok", 5.0, (1, "x"))] * 2 + [("U1", "P1", 1325376000, "ok", 2.0, None)]
    df = spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime bigint, reviewText string, overall double, s struct<n:int,t:string>")
    assert [tuple(r) for r in reviewer_activity(df).collect()] == [("U1", 2, 1, 3.5)]
    assert [r.copies for r in duplicate_reviews(df).collect()] == [2]


def test_whole_job_from_raw_files(spark, scratch):
    import os

    from catalink.plans.enrichment import read_enriched, run_enrichment_from_files
    from catalink.sources.cache_store import SearchCacheStore

    # Raw files and posts made up for the test. Cleaning shortens the title below the length gate.
    os.makedirs(f"{scratch}/raw/movies")
    with open(f"{scratch}/raw/movies/reviews-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"asin": "P1", "reviewerID": "U1", "unixReviewTime": 1325376000, "reviewText": "a"}\nbroken\n')
    with open(f"{scratch}/raw/movies/meta-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"asin": "P1", "title": "Alien [%s]"}\n' % ("x" * 100))
    posts = spark.createDataFrame([("7", "an alien film", None)], "id string, text string, author_id string")
    store = SearchCacheStore(spark, f"{scratch}/cache")
    result = run_enrichment_from_files(spark, f"{scratch}/raw", "movies", posts, store, f"{scratch}/out")
    assert [(r.asin, r.title, [p.id for p in r.tweets]) for r in read_enriched(spark, result).collect()] == [("P1", "Alien ", [7])]
