"""Product recommendations learned from star ratings, optionally boosted by attached posts.

Ratings are factorised with Spark's alternating least squares (ALS), which needs integer ids.
``dense_ids`` numbers distinct keys without gathering them on the driver: keys are hashed into
buckets, numbered within their bucket by a window, and shifted by the sizes of the buckets
before them; only one count per bucket reaches the driver.

Scoring every reviewer against every product would grow with their product. A reviewer's
candidates are the products that the catalogue lists as related to one they rated. Every candidate
is scored, so their number grows with the ratings and the lists, not with the catalogue.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink import workspace
from catalink.operators.filters import surviving_reviews
from catalink.settings import Settings


def dense_ids(keys: DataFrame, column: str, id_column: str, buckets: int | None = None) -> DataFrame:
    """(column, id_column): every distinct value of ``column`` with an integer id in [0, n)."""
    spark = keys.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(column)))
    sizes = sorted((r["_bucket"], r["n"]) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for bucket, n in sizes:
        offsets.append((bucket, total))
        total += n
    if total >= 2**31:
        raise ValueError(f"{total} distinct values of {column} do not fit integer ids")
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_bucket long, _offset long")
    return numbered.join(F.broadcast(offset_df), "_bucket").select(
        column, (F.col("_offset") + F.col("_rn") - 1).cast("int").alias(id_column)
    )


def rating_table(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin, rating): exact repeated rows count once, and a reviewer who rated a
    product several times contributes the mean of those ratings."""
    rows = reviews.select("reviewerID", "asin", "unixReviewTime", "overall", "reviewText").distinct()
    return rows.groupBy("reviewerID", "asin").agg(F.avg("overall").alias("rating"))


def indexed_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with integer ids, and the two id tables (users, items)."""
    users = dense_ids(ratings, "reviewerID", "user")
    items = dense_ids(ratings, "asin", "item")
    indexed = ratings.join(users, "reviewerID").join(items, "asin").select("user", "item", "rating")
    return indexed, users, items


def fit_als(indexed: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> ALSModel:
    """Fit explicit-feedback ALS on (user, item, rating)."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    )
    return als.fit(indexed)


def related_items(products: DataFrame, items: DataFrame) -> DataFrame:
    """(item, related): pairs of products where the catalogue lists the second with the first."""
    pairs = products.select("asin", F.explode("also_buy").alias("other")).where("asin <> other").distinct()
    named = items.select(F.col("asin").alias("other"), F.col("item").alias("related"))
    return pairs.join(items, "asin").join(named, "other").select("item", "related")


def recommend(
    model: ALSModel,
    indexed: DataFrame,
    users: DataFrame,
    items: DataFrame,
    related: DataFrame,
    k: int = 10,
    item_boost: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` products per reviewer among those ``related`` to a product they rated and not yet
    rated themselves: (reviewerID, asin, score, rank). ``item_boost`` (item, boost) adds a
    per-product term to the predicted rating before ranking."""
    rated = indexed.select("user", "item")
    candidates = rated.join(related, "item").select("user", F.col("related").alias("item")).distinct()
    unseen = candidates.join(rated, ["user", "item"], "left_anti")
    factors_u = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("fu"))
    factors_i = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("fi"))
    dot = F.aggregate(F.zip_with("fu", "fi", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    scored = unseen.join(factors_i, "item").join(factors_u, "user").select("user", "item", dot.alias("score"))
    if item_boost is not None:
        scored = scored.join(item_boost, "item", "left").select(
            "user", "item", (F.col("score") + F.coalesce(F.col("boost"), F.lit(0.0))).alias("score")
        )
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(users, "user").join(items, "item").select(
        "reviewerID", "asin", "score", F.col("rank").cast("int").alias("rank")
    )


def post_boost(enriched: DataFrame, items: DataFrame, weight: float = 0.1) -> DataFrame:
    """(item, boost): ``weight * ln(1 + distinct posts attached to the product)``."""
    per_asin = enriched.select("asin", F.explode("tweets.id").alias("post_id")).distinct().groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    return per_asin.join(items, "asin").select("item", (F.lit(weight) * F.log1p("n_posts")).alias("boost"))


def rmse(model: ALSModel, indexed: DataFrame) -> float:
    """Root mean squared error of the model on (user, item, rating) rows it can score."""
    pred = model.transform(indexed).where(~F.isnan("prediction"))
    row = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("e")).first()
    return float(row["e"]) if row["e"] is not None else float("nan")


def latest_stars(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin, unixReviewTime, overall) of each reviewer's latest review of a product;
    among equally late ones the highest rating counts."""
    latest = F.max(F.struct("unixReviewTime", "overall")).alias("r")
    return reviews.groupBy("reviewerID", "asin").agg(latest).select("reviewerID", "asin", "r.*")


def posts_per_product(enriched: DataFrame) -> DataFrame:
    """(asin, n_posts): the distinct posts attached to a product under any of its titles."""
    posts = enriched.select("asin", F.explode_outer("tweets.id").alias("post_id")).distinct()
    return posts.groupBy("asin").agg(F.count("post_id").alias("n_posts"))


def interactions(reviews: DataFrame, enriched: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(reviewerID, asin, overall, unixReviewTime, n_posts): each reviewer's latest stars for every
    enriched product, with the distinct posts attached to the product under any of its titles."""
    stars = latest_stars(surviving_reviews(reviews, settings))
    return stars.join(posts_per_product(enriched), "asin").select("reviewerID", "asin", "overall", "unixReviewTime", "n_posts")


def dense_core(stars: DataFrame, least: int = 5) -> DataFrame:
    """The largest part of ``stars`` in which every reviewer has at least ``least`` products and every
    product as many reviewers. It is unique and may be empty.

    Whoever has too few is removed until nobody has. Each round removes reviewers first and then products that
    this leaves with too few, so a table of ratings needs few rounds; each is checkpointed.
    """
    workspace.checkpoint_root(stars.sparkSession)
    rows = stars.checkpoint()
    left = rows.count()
    while True:
        for key in ("reviewerID", "asin"):
            few = rows.groupBy(key).count().where(F.col("count") < least).select(key)
            rows = rows.join(few, key, "left_anti")
        rows = rows.checkpoint()
        before, left = left, rows.count()
        if left == before:
            return rows


def split_by_time(stars: DataFrame) -> DataFrame:
    """Add ``split``: each reviewer's last product is for the test, the one before it for validation, the
    others for training. Ties in time go by asin."""
    latest_first = Window.partitionBy("reviewerID").orderBy(F.col("unixReviewTime").desc(), F.col("asin").desc())
    place = F.row_number().over(latest_first)
    split = F.when(F.col("place") == 1, "test").when(F.col("place") == 2, "validation").otherwise("train")
    return stars.withColumn("place", place).select(*stars.columns, split.alias("split"))


def cross_category_similarity(
    reviews: DataFrame, products: DataFrame, first: str, second: str, settings: Settings = Settings()
) -> DataFrame:
    """(first_asin, second_asin, n_shared, similarity) of products of two categories that share
    reviewers: the cosine of their stars, each taken from the reviewer's own mean.

    A similarity is null where all stars of a product equal their reviewers' means. The join lists a
    reviewer's pairs across the two categories, which are the rows being compared; they are summed
    before the shuffle.
    """
    rated = surviving_reviews(reviews, settings).where(F.col("overall").between(1, 5))
    mean = F.avg("overall").over(Window.partitionBy("reviewerID"))
    stars = latest_stars(rated).select("reviewerID", "asin", (F.col("overall") - mean).alias("stars"))

    def of_category(category: str, name: str) -> tuple[DataFrame, DataFrame]:
        asins = products.where(F.col("main_cat") == category).select("asin").distinct()
        own = stars.join(asins, "asin", "left_semi").select("reviewerID", F.col("asin").alias(f"{name}_asin"), F.col("stars").alias(name))
        return own, own.groupBy(f"{name}_asin").agg(F.sum(F.col(name) * F.col(name)).alias(f"{name}_norm"))

    (a, a_norms), (b, b_norms) = of_category(first, "first"), of_category(second, "second")
    pairs = a.join(b, "reviewerID").where("first_asin <> second_asin").groupBy("first_asin", "second_asin").agg(
        F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("first") * F.col("second")).alias("dot")
    )
    norm = F.sqrt(F.col("first_norm") * F.col("second_norm"))
    return pairs.join(a_norms, "first_asin").join(b_norms, "second_asin").select(
        "first_asin", "second_asin", "n_shared", F.round(F.when(norm > 0, F.col("dot") / norm), 6).alias("similarity")
    )
