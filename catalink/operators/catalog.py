"""Which products were reviewed, and under which cleaned titles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalink.operators.filters import clean_titles, filter_title_length, surviving_reviews
from catalink.settings import Settings


def reviewed_asins(reviews: DataFrame, settings: Settings = Settings(), keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """Distinct product keys among surviving reviews.

    A partial hash aggregate runs before the shuffle, so a product with a large share of all
    reviews sends one row per map task, not one per review.
    """
    needed = reviews.select(*keys, "reviewText", *_time_cols(reviews))
    return surviving_reviews(needed, settings).select(*keys).distinct()


def _time_cols(reviews: DataFrame) -> list[str]:
    return ["unixReviewTime"] if "unixReviewTime" in reviews.columns else ["reviewTime"]


def reviewed_products(products: DataFrame, asins: DataFrame, keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """Products rows whose key occurs among ``asins``: a left semi join, so each products row
    appears at most once however many reviews its product has."""
    return products.join(asins, list(keys), "left_semi")


def distinct_products(products: DataFrame, keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """One row per distinct (key, title)."""
    return products.select(*keys, "title").distinct()


def select_reviewed_products(
    reviews: DataFrame, products: DataFrame, settings: Settings = Settings(), keys: tuple[str, ...] = ("asin",)
) -> DataFrame:
    """Distinct (asin, cleaned title) of products that have a surviving review.

    The title gate sees the raw title, cleaning follows, then a semi join with the reviewed
    keys and a distinct. When the semi join shuffles on asin, that partitioning already
    satisfies the distinct on (asin, title); when adaptive execution broadcasts the reviewed
    keys instead, the distinct is the only shuffle of the products.
    """
    gated = filter_title_length(products.select(*keys, "title"), settings.title_limit, settings.title_keep)
    cleaned = clean_titles(gated, settings.title_patterns)
    return distinct_products(reviewed_products(cleaned, reviewed_asins(reviews, settings, keys), keys), keys)
