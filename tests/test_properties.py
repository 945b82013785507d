"""Properties of the whole job: cache warmth, settings, partitioning and time zone do not
change results that should not change."""

from pyspark.sql import functions as F

from catalink.operators.reports import title_length_histogram
from catalink.plans.enrichment import run_enrichment
from catalink.settings import Settings
from catalink.sinks import files
from catalink.sources.cache_store import SearchCacheStore
from compare import data_dir


def tables(spark, name="sf0.001"):
    d = data_dir(name)
    return {n: spark.read.parquet(f"{d}/{n}.parquet") for n in ("reviews", "products", "posts", "search_cache")}


def enriched_rows(spark, result):
    df = spark.read.parquet(result.enriched_path)
    return sorted((r.asin, r.title, tuple(tuple(p) for p in r.tweets)) for r in df.collect())


def test_cold_partly_warm_and_warm_runs_agree(spark, scratch):
    t = tables(spark)
    run = lambda store, out, s=Settings(): run_enrichment(spark, t["reviews"], t["products"], t["posts"], store, out, s)
    cold = run(SearchCacheStore(spark, f"{scratch}/cold", seed=f"{data_dir('sf0.001')}/search_cache.parquet"), f"{scratch}/o1")
    committed = spark.read.parquet(cold.cache_version)
    # A cache holding the given entries plus half of the fresh ones.
    fresh = committed.join(t["search_cache"].select("query"), "query", "left_anti")
    half = t["search_cache"].select("query", "results").unionByName(fresh.where(F.abs(F.hash("query")) % 2 == 0))
    half.write.parquet(f"{scratch}/half")
    partly = run(SearchCacheStore(spark, f"{scratch}/partly", seed=f"{scratch}/half"), f"{scratch}/o2")
    warm = run(SearchCacheStore(spark, f"{scratch}/cold"), f"{scratch}/o3")
    assert enriched_rows(spark, cold) == enriched_rows(spark, partly) == enriched_rows(spark, warm)
    assert warm.counts["cache_misses"] == 0
    assert 0 < partly.counts["cache_misses"] < cold.counts["cache_misses"]
    assert warm.counts["output_rows"] == cold.counts["output_rows"] == len(enriched_rows(spark, cold))


def test_keep_empty_off_drops_only_empty_lists(spark, scratch):
    t = tables(spark)
    seed = f"{data_dir('sf0.001')}/search_cache.parquet"
    on = run_enrichment(spark, t["reviews"], t["products"], t["posts"], SearchCacheStore(spark, f"{scratch}/a", seed=seed), f"{scratch}/o1")
    off = run_enrichment(
        spark, t["reviews"], t["products"], t["posts"], SearchCacheStore(spark, f"{scratch}/b", seed=seed), f"{scratch}/o2",
        Settings(keep_empty=False),
    )
    assert enriched_rows(spark, off) == [r for r in enriched_rows(spark, on) if r[2]]
    assert off.counts["output_rows"] == len(enriched_rows(spark, off))


def test_results_do_not_depend_on_partitions_or_zone(spark, scratch):
    from catalink.jobs import pipeline

    d = data_dir("sf0.001")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for parts, zone in (("1", "UTC"), ("13", "Pacific/Kiritimati"), ("8", "America/Los_Angeles")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = pipeline.enriched_rows(spark, d)
            results.append(sorted((r.asin, r.title, tuple(p.id for p in r.tweets)) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert results[0] == results[1] == results[2]


def test_histogram_from_a_named_length_column(spark, scratch):
    # A headerless CSV export whose third column holds the length, made up for the test.
    path = f"{scratch}/export.csv"
    spark.createDataFrame([("A", "x", "3"), ("B", "y", "3"), ("C", "z", "10")], "a string, b string, c string").write.csv(path)
    exported = spark.read.csv(path).toDF("asin", "title", "length")
    got = [tuple(r) for r in title_length_histogram(exported, length_col="length").collect()]
    assert got == [(3, 2), (10, 1)]


def test_csv_input_escaped_values(spark, scratch):
    df = spark.createDataFrame([("A", 'say ""hi""')], "asin string, title string")
    files.write_csv(df, f"{scratch}/csv", input_escaped=True)
    back = files.read_csv_back(spark, f"{scratch}/csv", ["asin", "title"]).collect()
    assert back[0].title == 'say "hi"'


def lines_tables(spark, t, out):
    """A tables folder whose raw line tables are rebuilt from the typed tables, all good."""
    review_json = F.to_json(F.struct("asin", "reviewerID", "unixReviewTime", "reviewText"))
    t["reviews"].select(F.monotonically_increasing_id().alias("line_id"), F.lit("movies/reviews.json").alias("source_file"), review_json.alias("line")).write.parquet(f"{out}/review_lines.parquet")
    product_json = F.to_json(F.struct("asin", "title"))
    t["products"].select(F.monotonically_increasing_id().alias("line_id"), F.lit("movies/meta.json").alias("source_file"), product_json.alias("line")).write.parquet(f"{out}/product_lines.parquet")
    t["posts"].write.parquet(f"{out}/posts.parquet")
    t["search_cache"].write.parquet(f"{out}/search_cache.parquet")
    return out


def test_json_lines_job_equals_typed_tables_job(spark, scratch):
    from catalink.jobs import pipeline

    d = data_dir("sf0.001")
    t = tables(spark)
    out = lines_tables(spark, t, f"{scratch}/tables")
    got = pipeline.run_enrichment_from_json(spark, out)
    want = pipeline.enriched_rows(spark, d)
    norm = lambda df: sorted((r.asin, r.title, tuple(tuple(p) for p in r.tweets)) for r in df.collect())
    assert norm(got) == norm(want) and len(norm(got)) > 0


def test_strict_ingest_writes_filtered_snapshots(spark, scratch):
    from catalink.jobs import pipeline
    from catalink.operators import filters

    t = tables(spark)
    out = lines_tables(spark, t, f"{scratch}/tables")
    got = sorted((r.asin, r.title) for r in pipeline.ingest_json(spark, out).collect())
    gated = filters.clean_titles(filters.filter_title_length(t["products"].select("asin", "title")))
    want = sorted((r.asin, r.title) for r in gated.collect())
    assert got == want and len(got) > 0


def test_job_json_array_holds_the_enriched_rows(spark, scratch):
    import json
    import os

    t = tables(spark)
    seed = f"{data_dir('sf0.001')}/search_cache.parquet"
    result = run_enrichment(spark, t["reviews"], t["products"], t["posts"], SearchCacheStore(spark, f"{scratch}/c", seed=seed), f"{scratch}/o")
    part = next(f for f in os.listdir(result.json_path) if f.startswith("part-") and not f.endswith(".crc"))
    with open(os.path.join(result.json_path, part), encoding="utf-8") as fh:
        doc = json.load(fh)
    from_json = [(d["asin"], d["title"], tuple((p["id"], p["text"], p["author_id"]) for p in d["tweets"])) for d in doc]
    assert from_json == sorted(from_json, key=lambda r: (r[0].encode(), r[1].encode()))
    assert sorted(from_json) == enriched_rows(spark, result)
