"""catalink: link a product catalogue and its reviews to social-media posts with Spark.

The library reads reviews and product metadata (typed Parquet tables or raw JSON Lines),
filters and cleans them, keeps the products that were reviewed, finds the posts that mention
each product title with a distributed keyword join, reuses earlier searches through a
versioned cache table, and writes the enriched products for recommender systems.

Every step is a function from DataFrames to DataFrames built from Spark's own expressions,
so Catalyst plans the whole job and no data rows pass through the Spark driver.
"""

from catalink.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
