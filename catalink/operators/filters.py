"""Row filters and per-row projections of reviews, products and posts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.text import clean_title, lower_query, utf16_length
from catalink.functions.time import instant, utc_year_bounds
from catalink.settings import DEFAULT_TITLE_PATTERNS, Settings


def filter_review_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews whose text is null or ''; text made only of white space is kept."""
    return reviews.where(F.col("reviewText") != "")


def filter_review_years(reviews: DataFrame, min_year: int = 2011, max_year: int = 2013) -> DataFrame:
    """Keep reviews whose UTC calendar year lies in [min_year, max_year].

    Compares against epoch bounds rather than ``year()``, so the result does not depend on
    the session time zone and the range reaches the Parquet scan as a pushed filter. Uses
    ``unixReviewTime`` when the frame has it, else the ``reviewTime`` instant.
    """
    lo, hi = utc_year_bounds(min_year, max_year)
    if "unixReviewTime" in reviews.columns:
        t = F.col("unixReviewTime")
        return reviews.where((t >= lo) & (t < hi))
    t = F.col("reviewTime")
    return reviews.where((t >= instant(lo)) & (t < instant(hi)))


def surviving_reviews(reviews: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Reviews that pass the text and year filters."""
    if settings.require_review_text:
        reviews = filter_review_text(reviews)
    return filter_review_years(reviews, settings.min_year, settings.max_year)


def title_length(title="title"):
    """UTF-16 length of a raw title, null counted as ''."""
    c = F.col(title) if isinstance(title, str) else title
    return utf16_length(F.coalesce(c, F.lit("")))


def filter_title_length(products: DataFrame, limit: int = 100, keep: str = "long") -> DataFrame:
    """Title-length gate on raw titles, measured in UTF-16 code units (null counts as '').

    ``keep="long"`` keeps titles of at least ``limit`` units; ``keep="short"`` keeps titles of
    at most ``limit`` units; ``limit <= 0`` keeps every row.
    """
    if limit <= 0:
        return products
    n = title_length("title")
    if keep == "long":
        return products.where(n >= limit)
    if keep == "short":
        return products.where(n <= limit)
    raise ValueError(f"keep must be 'long' or 'short', not {keep!r}")


def clean_titles(products: DataFrame, patterns: Iterable[str] = DEFAULT_TITLE_PATTERNS) -> DataFrame:
    """Erase every match of each pattern from ``title``, in order, without trimming."""
    return products.withColumn("title", clean_title("title", tuple(patterns)))


def derive_query(products: DataFrame) -> DataFrame:
    """(asin, title, query): title with null as '', query the lower-cased title."""
    title = F.coalesce(F.col("title"), F.lit(""))
    return products.select("asin", title.alias("title"), lower_query("title").alias("query"))


def filter_query_length(requests: DataFrame, max_length: int = 500) -> DataFrame:
    """Keep requests whose query has fewer than ``max_length`` UTF-16 code units."""
    return requests.where(utf16_length("query") < max_length)


def post_id() -> Column:
    """The id string of a post as a number. It must be a 64-bit integer; anything else raises, whatever the
    ANSI setting. Null stays null."""
    raw = F.col("id")
    as_long = F.coalesce(
        raw.try_cast("long"),
        F.raise_error(F.concat(F.lit("post id is not a 64-bit integer: "), raw)).cast("long"),
    )
    return F.when(raw.isNotNull(), as_long)


def normalize_posts(posts: DataFrame) -> DataFrame:
    """Reduce raw posts to (id bigint, text, author_id with null as '')."""
    return posts.select(post_id().alias("id"), "text", F.coalesce(F.col("author_id"), F.lit("")).alias("author_id"))


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id; copies of a post are identical, so any copy is kept."""
    return posts.dropDuplicates(["id"])


def late_posts(posts: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Posts (once per id) received more than ``max_delay_seconds`` after they were written."""
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (
        dedupe_posts(posts.select("id", "created_at", "received_at"))
        .where(delay > max_delay_seconds * 1_000_000)
        .select("id", "created_at", "received_at", F.floor(delay / 1_000_000).cast("long").alias("delay_seconds"))
    )
