"""Recommendation jobs: star ratings alone, and ratings plus the posts attached to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink import workspace
from catalink.jobs._sql import enriched_ctes, surviving
from catalink.jobs.pipeline import enriched_rows
from catalink.operators import recommend as rec
from catalink.plans.enrichment import plan_enrichment, requests_from_products
from catalink.sinks.files import write_snapshot
from catalink.sources.cache_store import SearchCacheStore
from catalink.sources.tables import read_table, table_path


def _model(spark: SparkSession, tables_dir: str):
    workspace.checkpoint_root(spark)
    ratings = rec.rating_table(read_table(spark, tables_dir, "reviews"))
    indexed, users, items = rec.indexed_ratings(ratings)
    indexed = indexed.checkpoint(eager=True)
    return rec.fit_als(indexed), indexed, users, items


def _related(spark: SparkSession, tables_dir: str, items: DataFrame) -> DataFrame:
    return rec.related_items(read_table(spark, tables_dir, "products"), items)


def rating_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reviewer the 10 best products related to those they rated, by an ALS model of the
    star ratings: (reviewerID, asin, score, rank)."""
    model, indexed, users, items = _model(spark, tables_dir)
    return rec.recommend(model, indexed, users, items, _related(spark, tables_dir, items), k=10)


def post_enriched_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same recommendations, with a boost that grows with the number of social posts that the
    enrichment job attached to the product."""
    model, indexed, users, items = _model(spark, tables_dir)
    boost = rec.post_boost(enriched_rows(spark, tables_dir), items)
    return rec.recommend(model, indexed, users, items, _related(spark, tables_dir, items), k=10, item_boost=boost)


def recommender_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommender input, written as Parquet: every reviewer's latest stars for each enriched product,
    with how many posts the product drew."""
    path = workspace.new_run_dir(spark, "recommender_interactions")
    write_snapshot(rec.interactions(read_table(spark, tables_dir, "reviews"), enriched_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


def recommender_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training set for recommenders, written as Parquet by split: the dense core of all stars from
    reviews and panel ratings, with the posts that each product draws."""
    columns = ["reviewerID", "asin", "overall", "unixReviewTime"]
    given = read_table(spark, tables_dir, "reviews").select(columns).union(read_table(spark, tables_dir, "ratings").select(columns))
    core = rec.dense_core(rec.latest_stars(given.where(F.col("overall").between(1, 5))))

    products = read_table(spark, tables_dir, "products").join(core.select("asin").distinct(), "asin", "left_semi")
    cache = SearchCacheStore(spark, table_path(tables_dir, "search_cache")).read()
    enriched = plan_enrichment(requests_from_products(products), read_table(spark, tables_dir, "posts"), cache).enriched()
    drawn = core.join(rec.posts_per_product(enriched), "asin", "left")
    rows = drawn.select(*columns, F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"))
    path = workspace.new_run_dir(spark, "recommender_training_data")
    write_snapshot(rec.split_by_time(rows), path, ["split"])
    return spark.read.schema("reviewerID string, asin string, overall double, unixReviewTime bigint, n_posts bigint, split string").parquet(path)


def cross_category_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the same people rate each book and film, so that taste in one category can drive
    recommendations in the other."""
    reviews, products = read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "products")
    similar = rec.cross_category_similarity(reviews, products, "Books", "Movies & TV")
    return similar.withColumnsRenamed({"first_asin": "book_asin", "second_asin": "film_asin"})


# Independent DuckDB SQL stating the results of the jobs above, over the tables as views by name.

_LATEST = "row_number() OVER (PARTITION BY reviewerID, asin ORDER BY unixReviewTime DESC, overall DESC) = 1"

INTERACTIONS_SQL = f"""{enriched_ctes()},
stars AS (SELECT reviewerID, asin, overall, unixReviewTime FROM ({surviving()}) QUALIFY {_LATEST}),
attached AS (SELECT asin, unnest(tweets).id AS id FROM enriched),
drawn AS (SELECT e.asin, count(DISTINCT a.id) AS n_posts FROM enriched e LEFT JOIN attached a USING (asin) GROUP BY e.asin)
SELECT reviewerID, asin, overall, unixReviewTime, n_posts FROM stars JOIN drawn USING (asin)"""

CROSS_CATEGORY_SQL = f"""WITH latest AS (
  SELECT reviewerID, asin, overall FROM ({surviving()}) WHERE overall BETWEEN 1 AND 5 QUALIFY {_LATEST}
),
stars AS (SELECT reviewerID, asin, overall - avg(overall) OVER (PARTITION BY reviewerID) AS s FROM latest),
norms AS (SELECT asin, sum(s * s) AS n FROM stars GROUP BY asin),
pairs AS (
  SELECT b.asin AS book_asin, f.asin AS film_asin, count(*) AS n_shared, sum(b.s * f.s) AS dot
  FROM stars b JOIN stars f ON b.reviewerID = f.reviewerID AND b.asin <> f.asin
  WHERE b.asin IN (SELECT asin FROM products WHERE main_cat = 'Books')
    AND f.asin IN (SELECT asin FROM products WHERE main_cat = 'Movies & TV')
  GROUP BY b.asin, f.asin
)
SELECT book_asin, film_asin, n_shared, round(dot / nullif(sqrt(x.n * y.n), 0), 6) AS similarity
FROM pairs JOIN norms x ON x.asin = book_asin JOIN norms y ON y.asin = film_asin"""
