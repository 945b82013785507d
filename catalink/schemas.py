"""Schemas of the datasets the job reads and writes."""

from pyspark.sql import types as T

# One post as attached to a product or stored in the search cache.
POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
    ]
)
POSTS = T.ArrayType(POST)

# Reviews as stored in a review snapshot.
REVIEW_SNAPSHOT = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewTime", T.TimestampType()),
        T.StructField("reviewText", T.StringType()),
    ]
)

# Products as stored in a product snapshot.
PRODUCT_SNAPSHOT = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# The search cache: one row per query.
SEARCH_CACHE = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("results", POSTS),
    ]
)

# Products with their attached posts.
ENRICHED = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("tweets", POSTS),
    ]
)

# Raw posts as gathered by the collector.
RAW_POSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Raw JSON Lines, one row per line of a source file.
RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def bind(df, schema: T.StructType):
    """Select the schema's columns by name, in schema order, cast to the schema's types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
