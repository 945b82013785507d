"""Keyword search of posts: which posts mention every token of a query.

A post matches a query when the distinct tokens of its lower-cased text include every token of
the query, in any order. Joining every query token against every post token would make the
most common words (and the most mentioned product) dominate the join. Instead:

1. Posts are de-duplicated by id and tokenised once (``post_documents``).
2. A partial aggregate counts the posts that hold each token.
3. Each distinct query is joined to the posts holding its rarest token only; a query with a token no
   post holds cannot match and drops out here. Where even the rarest token is frequent, the query is
   joined on its two rarest tokens together, so a title made of common words brings in only the posts
   that hold both.
4. Candidates are confirmed by checking that no query token is missing from the post.

The posts of a frequent token or pair are spread over join keys by post id, as many as its count
asks for, with the few query rows repeated for each. A token held by a third of all posts therefore
never gathers in one task, and a rare one costs no extra rows. Per-query limits use a ranking window
that Spark turns into a partial top-k before the shuffle, so a query with millions of matches sends at
most ``fetch`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.text import tokens
from catalink.operators.filters import normalize_posts
from catalink.schemas import POSTS
from catalink.settings import DEFAULT_TOKEN_PATTERN

# A query whose rarest token is held by more posts than this is joined on two tokens.
FREQUENT_POSTS = 10_000
# Posts that share a join key, on average.
POSTS_PER_KEY = 100_000
# At most so many tokens count as frequent, the most frequent ones, so that Spark can broadcast them. Any other
# token holds less than this fraction of all postings.
MAX_FREQUENT = 10_000


def post_documents(posts: DataFrame, token_pattern: str = DEFAULT_TOKEN_PATTERN) -> DataFrame:
    """Normalised posts, once per numeric id, with their distinct tokens:
    (id bigint, text, author_id, tokens array<string>).

    Rows with equal ids are exact copies, so a hash ``distinct`` over the normalised columns
    removes them. Its grouping keys cannot be pruned away, so the frequency count, the token
    postings and the final check of a search all read one shared shuffle of the posts.
    """
    docs = normalize_posts(posts).distinct()
    return docs.withColumn("tokens", tokens("text", token_pattern))


def post_tokens(docs: DataFrame) -> DataFrame:
    """(id, token): one row per distinct token of each post.

    ``explode`` would let the optimizer infer ``size(tokens) > 0`` and push it below the
    de-duplication into the scan, tokenising every post twice; ``explode_outer`` followed by
    a null filter keeps the tokenisation in one place.
    """
    exploded = docs.select("id", F.explode_outer("tokens").alias("token"))
    return exploded.where(F.col("token").isNotNull())


def token_document_frequency(docs: DataFrame) -> DataFrame:
    """(token, n_posts): how many distinct posts hold each token."""
    return post_tokens(docs).groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"))


def frequent_tokens(frequency: DataFrame) -> DataFrame:
    """(token, n_posts) of the tokens that more than ``FREQUENT_POSTS`` posts hold."""
    return frequency.where(F.col("n_posts") > FREQUENT_POSTS).orderBy(F.col("n_posts").desc(), "token").limit(MAX_FREQUENT)


def _join_keys(n_posts: Column) -> Column:
    """Join keys over which the posts of a token are spread, from its count; one for other tokens."""
    return F.coalesce(F.ceil(n_posts / POSTS_PER_KEY), F.lit(1)).cast("int")


def join_tokens(queries: DataFrame, frequency: DataFrame, token_pattern: str = DEFAULT_TOKEN_PATTERN) -> DataFrame:
    """(query, tokens, n_keys): for each query that can match, the token held by the fewest posts or,
    where that one is frequent, the two rarest, and the join keys that share their posts.

    Queries without tokens, or with a token that no post holds, are left out: they match
    nothing. Ties go to the smallest token, so the choice is deterministic.
    """
    q = queries.select("query", F.explode(tokens("query", token_pattern)).alias("token"))
    frequent = frequent_tokens(frequency).select("token", F.col("n_posts").alias("n_frequent"))
    held = F.struct(F.coalesce("n_posts", F.lit(0)).alias("n"), "token", "n_frequent")
    scored = q.join(frequency, "token", "left").join(frequent, "token", "left")
    ranked = scored.groupBy("query").agg(F.sort_array(F.collect_list(held)).alias("held")).where("held[0].n > 0")
    both = F.col("held")[0]["n_frequent"].isNotNull() & F.get("held", F.lit(1))["n_frequent"].isNotNull()
    chosen = F.when(both, F.slice("held.token", 1, 2)).otherwise(F.slice("held.token", 1, 1))
    return ranked.select("query", chosen.alias("tokens"), _join_keys(F.col("held")[0]["n_frequent"]).alias("n_keys"))


def query_vocabulary(queries: DataFrame, token_pattern: str = DEFAULT_TOKEN_PATTERN) -> DataFrame:
    """(token): the distinct tokens of the queries."""
    return queries.select(F.explode(tokens("query", token_pattern)).alias("token")).distinct()


def post_keys(docs: DataFrame, frequency: DataFrame) -> DataFrame:
    """(tokens, part, id): the join keys of each post, one for each of its tokens and one for each pair of
    its tokens that are frequent by ``frequency``, of which a post holds few."""
    postings = post_tokens(docs).join(frequent_tokens(frequency), "token", "left")
    single = postings.select(F.array("token").alias("tokens"), _join_keys(F.col("n_posts")).alias("n_keys"), "id")
    held = F.sort_array(F.collect_list(F.struct("n_posts", "token"))).alias("held")
    frequent = postings.where("n_posts is not null").groupBy("id").agg(held).where(F.size("held") > 1)

    def with_later(rarer: Column, at: Column) -> Column:
        pair = lambda other: F.struct(F.array(rarer["token"], other["token"]).alias("tokens"), rarer["n_posts"].alias("n_posts"))
        return F.transform(F.slice("held", at + 2, F.size("held")), pair)

    pairs = frequent.select("id", F.explode(F.flatten(F.transform("held", with_later))).alias("pair"))
    both = pairs.select("pair.tokens", _join_keys(F.col("pair.n_posts")).alias("n_keys"), "id")
    return single.union(both).select("tokens", F.pmod(F.xxhash64("id"), "n_keys").cast("int").alias("part"), "id")


def search_candidates(
    queries: DataFrame,
    docs: DataFrame,
    frequency: DataFrame | None = None,
    token_pattern: str = DEFAULT_TOKEN_PATTERN,
) -> DataFrame:
    """(query, tokens, id): the posts that hold the tokens on which each query is joined."""
    counts = token_document_frequency(docs) if frequency is None else frequency
    counts = counts.join(query_vocabulary(queries, token_pattern), "token", "left_semi")
    parts = F.explode(F.sequence(F.lit(0), F.col("n_keys") - 1)).alias("part")
    wanted = join_tokens(queries, counts, token_pattern).select("query", "tokens", parts)
    return wanted.join(post_keys(docs, counts), ["tokens", "part"]).select("query", "tokens", "id")


def search_posts(
    queries: DataFrame,
    docs: DataFrame,
    frequency: DataFrame | None = None,
    token_pattern: str = DEFAULT_TOKEN_PATTERN,
) -> DataFrame:
    """Every (query, post) match, with no cap: (query, id, text, author_id).

    ``queries`` holds distinct queries in column ``query``; ``docs`` comes from
    ``post_documents``. Each (query, id) appears once, because posts are unique by id and each
    query is joined on one choice of its tokens.
    """
    candidates = search_candidates(queries, docs, frequency, token_pattern).select("query", "id")
    confirmed = candidates.join(docs, "id").where(
        F.size(F.array_except(tokens("query", token_pattern), F.col("tokens"))) == 0
    )
    return confirmed.select("query", "id", "text", "author_id")


def limit_posts_per_query(matches: DataFrame, fetch: int = 500) -> DataFrame:
    """Keep the ``fetch`` matches with the largest ids per query; ``rank`` 1 is the largest id."""
    w = Window.partitionBy("query").orderBy(F.col("id").desc())
    return matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= fetch)


def collect_search_results(queries: DataFrame, limited: DataFrame) -> DataFrame:
    """One row per query: (query, results), posts ordered by id descending, [] without match.

    Each list holds at most ``fetch`` posts, so collecting it in one task is bounded.
    """
    lists = limited.groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("id", "text", "author_id")), asc=False).alias("results")
    )
    return queries.select("query").join(lists, "query", "left").select(
        "query", F.coalesce(F.col("results"), F.array().cast(POSTS)).alias("results")
    )


def search(
    queries: DataFrame,
    posts: DataFrame,
    fetch: int = 500,
    token_pattern: str = DEFAULT_TOKEN_PATTERN,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Fresh search results for distinct queries: (query, results), at most ``fetch`` newest
    posts each, [] when nothing matches. ``docs`` may pass ``post_documents(posts)`` computed
    (and persisted) once by the caller."""
    if docs is None:
        docs = post_documents(posts, token_pattern)
    matches = search_posts(queries, docs, None, token_pattern)
    return collect_search_results(queries, limit_posts_per_query(matches, fetch))


def count_matches(queries: DataFrame, posts: DataFrame, token_pattern: str = DEFAULT_TOKEN_PATTERN) -> DataFrame:
    """(query, n_matches): how many distinct posts each query matches, with no cap; 0 when none."""
    docs = post_documents(posts, token_pattern)
    counts = search_posts(queries, docs, None, token_pattern).groupBy("query").agg(F.count(F.lit(1)).alias("n_matches"))
    return queries.select("query").join(counts, "query", "left").select(
        "query", F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches")
    )


def candidate_load(queries: DataFrame, posts: DataFrame, token_pattern: str = DEFAULT_TOKEN_PATTERN) -> DataFrame:
    """(query, token, n_candidates, n_matches): the token on which each query is joined (or the two, with a
    space between), the posts this brings into the search, and how many of them match. Queries that
    cannot match have a null token and 0 candidates; the ratio shows which queries make the join work
    hardest."""
    docs = post_documents(posts, token_pattern)
    frequency = token_document_frequency(docs)
    joined = join_tokens(queries, frequency.join(query_vocabulary(queries, token_pattern), "token", "left_semi"), token_pattern)
    load = search_candidates(queries, docs, frequency, token_pattern).groupBy("query").agg(F.count(F.lit(1)).alias("n_candidates"))
    matches = search_posts(queries, docs, frequency, token_pattern).groupBy("query").agg(F.count(F.lit(1)).alias("n_matches"))
    out = queries.select("query").join(joined, "query", "left").join(load, "query", "left").join(matches, "query", "left")
    return out.select(
        "query",
        F.array_join("tokens", " ").alias("token"),
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
    )
