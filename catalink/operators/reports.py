"""Reports over enriched products (asin, title, tweets) and over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.text import clean_title, has_token
from catalink.functions.time import instant_of, utc_year
from catalink.operators.filters import surviving_reviews, title_length
from catalink.settings import DEFAULT_TITLE_PATTERNS, Settings


# ---------------------------------------------------------------- enriched products


def product_post_pairs(enriched: DataFrame) -> DataFrame:
    """One row per (asin, title, list element): its 0-based position, post id and author."""
    return enriched.select("asin", "title", F.posexplode("tweets").alias("position", "post")).select(
        "asin", "title", F.col("position").cast("int").alias("position"),
        F.col("post.id").alias("post_id"), F.col("post.author_id").alias("author_id"),
    )


def posts_per_product(enriched: DataFrame) -> DataFrame:
    """(asin, title, n_posts, newest_id); newest_id is null for an empty list."""
    return enriched.select(
        "asin", "title", F.size("tweets").cast("int").alias("n_posts"),
        F.array_max(F.transform("tweets", lambda p: p["id"])).alias("newest_id"),
    )


def top_products_by_posts(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the longest lists (ties by asin, then title), ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge of k rows per
    partition, so no full sort happens.
    """
    order = [F.col("n_posts").desc(), F.col("asin").asc(), F.col("title").asc()]
    top = enriched.select("asin", "title", F.size("tweets").cast("int").alias("n_posts")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "asin", "title", "n_posts")


def product_posts(enriched: DataFrame) -> DataFrame:
    """Distinct (asin, post_id) over all titles of each asin."""
    return enriched.select("asin", F.explode("tweets.id").alias("post_id")).distinct()


def author_mentions(enriched: DataFrame) -> DataFrame:
    """Per author ('' for unknown): distinct attached posts and distinct asins they reach."""
    e = enriched.select("asin", F.explode("tweets").alias("p")).select(
        F.col("p.author_id").alias("author_id"), F.col("p.id").alias("post_id"), "asin"
    ).distinct()
    return e.groupBy("author_id").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count_distinct("asin").alias("n_products")
    )


def ambiguous_posts(enriched: DataFrame) -> DataFrame:
    """Posts attached to two or more distinct asins, with how many."""
    counts = product_posts(enriched).groupBy("post_id").agg(F.count(F.lit(1)).alias("n_asins"))
    return counts.where(F.col("n_asins") >= 2)


def product_co_mentions(enriched: DataFrame) -> DataFrame:
    """(asin_a, asin_b, n_shared) for asins (a < b) whose lists share post ids.

    Products with one query hold one list, and popular posts reach many products, so the pairs
    are counted while they are joined: no post's products are ever gathered in one row.
    """
    pp = product_posts(enriched)
    a = pp.select("post_id", F.col("asin").alias("asin_a"))
    b = pp.select("post_id", F.col("asin").alias("asin_b"))
    pairs = a.join(b, "post_id").where(F.col("asin_a") < F.col("asin_b"))
    return pairs.groupBy("asin_a", "asin_b").agg(F.count(F.lit(1)).alias("n_shared"))


# ---------------------------------------------------------------- catalogue


def title_length_histogram(products: DataFrame, length_col: str | None = None) -> DataFrame:
    """(title_length, n): products rows per exact raw title length (UTF-16, null as 0), ascending.

    ``length_col`` names a column that already holds the length, for example from a CSV export.
    """
    length = F.col(length_col).cast("int") if length_col else title_length("title")
    return products.select(length.alias("title_length")).groupBy("title_length").agg(
        F.count(F.lit(1)).alias("n")
    ).orderBy("title_length")


def approx_title_length_quantiles(products: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """(quantile, title_length) from ``percentile_approx``: a length that occurs in the data and
    whose rank is within 1/accuracy of the row count of the exact rank, with no full sort."""
    qs = list(quantiles)
    approx = products.select(
        F.percentile_approx(title_length("title"), qs, accuracy).alias("v")
    )
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("title_length"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.title_length").cast("int").alias("title_length"))


def conflicting_product_titles(products: DataFrame) -> DataFrame:
    """asins listed with two or more distinct non-null raw titles, with the sorted titles.

    Distinct (asin, title) pairs come first, so the lists hold distinct titles only.
    """
    pairs = products.where(F.col("title").isNotNull()).select("asin", "title").distinct()
    return pairs.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sort_array(F.collect_list("title")).alias("titles")
    ).where(F.col("n_titles") >= 2)


def cleaned_queries(products: DataFrame, patterns=DEFAULT_TITLE_PATTERNS) -> DataFrame:
    """(asin, title, query) for non-null titles: query is the lower-cased cleaned title."""
    return products.where(F.col("title").isNotNull()).select(
        "asin", "title", F.lower(clean_title("title", patterns)).alias("query")
    )


def query_sharing(products: DataFrame, patterns=DEFAULT_TITLE_PATTERNS) -> DataFrame:
    """Queries held by two or more distinct asins, with the sorted asins."""
    pairs = cleaned_queries(products, patterns).select("query", "asin").distinct()
    return pairs.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_asins"), F.sort_array(F.collect_list("asin")).alias("asins")
    ).where(F.col("n_asins") >= 2)


def empty_query_products(products: DataFrame, patterns=DEFAULT_TITLE_PATTERNS, token_pattern: str = "[a-z0-9]+") -> DataFrame:
    """Distinct (asin, raw title) whose cleaned, lower-cased title holds no token."""
    q = cleaned_queries(products, patterns)
    return q.where(~has_token("query", token_pattern)).select("asin", "title").distinct()


# ---------------------------------------------------------------- reviews


def reviews_per_product(reviews: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per asin with surviving reviews: count, distinct reviewers, first and last review."""
    s = surviving_reviews(reviews.select("asin", "reviewerID", "reviewText", "unixReviewTime"), settings)
    return s.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("reviewerID").alias("n_reviewers"),
        F.timestamp_seconds(F.min("unixReviewTime")).alias("first_review"),
        F.timestamp_seconds(F.max("unixReviewTime")).alias("last_review"),
    )


def reviews_by_year(reviews: DataFrame) -> DataFrame:
    """Reviews per UTC calendar year and how many carry text (white space counts as text)."""
    return reviews.select(
        utc_year(instant_of("unixReviewTime")).alias("year"), "reviewText"
    ).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("reviewText") != "").alias("n_with_text")
    )


def reviewer_activity(reviews: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per reviewer: distinct surviving rows, distinct products and mean rating over those rows."""
    distinct_rows = surviving_reviews(reviews, settings).distinct()
    return distinct_rows.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.avg("overall").alias("mean_rating"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Rows that occur more than once, equal in every column, with how many copies."""
    counted = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("asin", "reviewerID", "unixReviewTime", "reviewText", "copies")


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per asin that has no products row: count and distinct reviewers.

    Reviews are first reduced to one row per (asin, reviewer) and then per asin, with partial
    aggregation before each shuffle, so a product holding a large share of all reviews reaches
    the anti join as a single row.
    """
    per_reviewer = reviews.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"))
    per_asin = per_reviewer.groupBy("asin").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_reviewers")
    )
    return per_asin.join(products.select("asin"), "asin", "left_anti")


def approx_distinct_reviewers(reviews: DataFrame, settings: Settings = Settings(), lg_config_k: int = 12) -> DataFrame:
    """Per asin with surviving reviews, an HLL sketch estimate of its distinct reviewers.

    The sketch keeps exact coupon lists while a product has few reviewers and a fixed-size
    register array (2^lg_config_k) beyond, so a product with a third of all reviews costs the
    same memory as any other. Partial sketches merge before the shuffle.
    """
    s = surviving_reviews(reviews.select("asin", "reviewerID", "reviewText", "unixReviewTime"), settings)
    return s.groupBy("asin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewerID", lg_config_k)).alias("n_reviewers")
    )


# ---------------------------------------------------------------- coverage


def enrichment_coverage(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue category (``main_cat``, null as ''): enriched (asin, title) rows, how many
    got at least one post, and the distinct posts attached. An asin listed under two
    categories counts in both."""
    cats = products.select("asin", F.coalesce("main_cat", F.lit("")).alias("main_cat")).distinct()
    rows = enriched.join(cats, "asin")
    per_row = rows.groupBy("main_cat").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.size("tweets") > 0).alias("with_posts")
    )
    posts = rows.select("main_cat", F.explode("tweets.id").alias("post_id")).distinct().groupBy("main_cat").agg(
        F.count(F.lit(1)).alias("distinct_posts")
    )
    return per_row.join(posts, "main_cat", "left").select(
        "main_cat", "requests", "with_posts", F.coalesce("distinct_posts", F.lit(0)).alias("distinct_posts")
    )


def attached_post_languages(enriched: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post language (null as ''): distinct attached posts and the distinct asins they reach."""
    langs = posts.select(F.col("id").cast("long").alias("post_id"), F.coalesce("lang", F.lit("")).alias("lang")).distinct()
    attached = enriched.select("asin", F.explode("tweets.id").alias("post_id")).distinct()
    return attached.join(langs, "post_id").groupBy("lang").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count_distinct("asin").alias("n_products")
    )
