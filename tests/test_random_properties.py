"""Randomised checks against plain-Python versions: title cleaning, UTF-16 length and the
keyword search. Strings are generated for the tests."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalink.functions.text import clean_title, utf16_length
from catalink.operators import search
from catalink.settings import DEFAULT_TITLE_PATTERNS

# Characters that exercise every pattern; Java's "." also stops at \r and some Unicode line
# breaks where Python's does not, so those are left out.
PIECES = st.sampled_from(
    ["VHS", "vhs", "(", ")", "[", "]", "&amp", "&", ";", " ", "  ", "a", "Z", "7", "é", "千", "\U0001F600", "-", ":", "x y"]
)
TITLES = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=25)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_clean(s):
    for p in DEFAULT_TITLE_PATTERNS:
        s = re.sub(p, "", s)
    return s


@SLOW
@given(titles=TITLES)
def test_cleaning_and_length_match_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    rows = df.select("title", clean_title("title").alias("c"), utf16_length("title").alias("n")).collect()
    for r in rows:
        assert r.c == python_clean(r.title)
        assert r.n == len(r.title.encode("utf-16-le")) // 2


WORDS = st.sampled_from(["red", "Ring", "ring", "blue", "7", "a1", "é", "x-y", "千", "RED", "st"])
TEXTS = st.lists(st.lists(WORDS, min_size=1, max_size=6).map(" ".join), min_size=1, max_size=30)
QUERIES = st.lists(st.lists(WORDS, max_size=3).map(lambda ws: " ".join(ws).lower()), min_size=1, max_size=8, unique=True)


def python_search(queries, texts, fetch):
    token = re.compile("[a-z0-9]+")
    docs = {i: set(token.findall(t.lower())) for i, t in texts.items()}
    out = set()
    for q in queries:
        need = set(token.findall(q.lower()))
        if need:
            hits = sorted((i for i, toks in docs.items() if need <= toks), reverse=True)[:fetch]
            out |= {(q, i) for i in hits}
    return out


@SLOW
@given(texts=TEXTS, queries=QUERIES)
def test_search_matches_python(spark, texts, queries):
    posts = {10**17 + i: t for i, t in enumerate(texts)}
    rows = [(str(i), t, None) for i, t in posts.items()] + [(str(i), t, None) for i, t in list(posts.items())[:3]]
    post_df = spark.createDataFrame(rows, "id string, text string, author_id string")
    query_df = spark.createDataFrame([(q,) for q in queries], "query string")
    got = search.limit_posts_per_query(search.search_posts(query_df, search.post_documents(post_df)), 4)
    assert {(r.query, r.id) for r in got.select("query", F.col("id")).collect()} == python_search(queries, posts, 4)
