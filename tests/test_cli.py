"""The command line runs a job by name and writes its result."""

import pytest

from catalink.__main__ import main
from compare import data_dir


def test_cli_writes_a_result(spark, scratch):
    out = f"{scratch}/result"
    assert main(["select_reviewed_products", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["asin", "title"]


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", data_dir("sf0.001")])
