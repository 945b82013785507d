"""Physical plans: filters reach the scan, the search has no Python or nested-loop join, and
per-query limits are applied before the shuffle."""

from catalink.jobs import catalog, search as search_jobs
from catalink.operators import search
from catalink.sources.tables import read_table
from compare import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_filters_are_pushed_to_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = catalog.reviewed_asins(spark, data_dir("sf0.001"))
        scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scan
    pushed = scan[0].split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(unixReviewTime,1293840000)" in pushed
    assert "LessThan(unixReviewTime,1388534400)" in pushed
    assert "ReadSchema: struct<asin:string,unixReviewTime:bigint,reviewText:string>" in scan[0]


def test_search_plan_has_no_python_or_nested_loop(spark):
    d = data_dir("sf0.001")
    posts = read_table(spark, d, "posts")
    queries = search_jobs._uncached_queries(spark, d)
    df = search.search(queries, posts)
    text = plan_text(df)
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text


def test_limit_runs_before_the_shuffle(spark):
    d = data_dir("sf0.001")
    df = search_jobs.limit_posts_per_query(spark, d)
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text + final
