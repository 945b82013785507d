"""Run one job from the command line.

    python -m catalink JOB TABLES_DIR [--out PATH] [--show N]
    spark-submit catalink/__main__.py JOB TABLES_DIR --out PATH

The job reads its tables from TABLES_DIR. With --out the result is written as Parquet to PATH,
which must not exist yet; otherwise --show rows are printed (20 by default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from catalink.jobs.registry import JOBS

    parser = argparse.ArgumentParser(prog="catalink", description="Run a catalink job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name, for example run_enrichment")
    parser.add_argument("tables_dir", help="folder holding reviews.parquet, products.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"catalink-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
