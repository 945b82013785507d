"""Ready-made jobs over a folder of tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the Parquet tables
``reviews``, ``products``, ``posts``, ``search_cache``, ``review_lines`` or ``product_lines``
from ``tables_dir`` and returns its result. Jobs that write (snapshots, cache versions,
exports) write into a new folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""
