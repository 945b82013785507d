"""The strict JSON rules against an independent line-by-line validator in plain Python."""

import json

import pytest

from catalink.jobs import pipeline
from compare import data_dir


class Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate("duplicated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def is_good(line: str, required: dict) -> bool:
    if not line.strip():
        return False
    try:
        doc = json.loads(line, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False
    for name, kind in required.items():
        value = doc.get(name)
        if kind == "string" and not isinstance(value, str):
            return False
        if kind == "integer" and (not isinstance(value, int) or isinstance(value, bool) or not -(2**63) <= value < 2**63):
            return False
    return True


RULES = {
    "review_lines": {"asin": "string", "reviewerID": "string", "unixReviewTime": "integer"},
    "product_lines": {"asin": "string"},
}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_good_and_bad_lines_match_plain_python(spark, name):
    d = data_dir(name)
    got = {r.source_table: (r.good_lines, r.bad_lines) for r in pipeline.count_bad_lines(spark, d).collect()}
    quarantined = {(r.source_table, r.line_id) for r in pipeline.ingest_json_quarantine(spark, d).collect()}
    for table, required in RULES.items():
        lines = spark.read.parquet(f"{d}/{table}.parquet").select("line_id", "line").collect()
        bad = {r.line_id for r in lines if not is_good(r.line, required)}
        assert got[table] == (len(lines) - len(bad), len(bad))
        assert {i for t, i in quarantined if t == table} == bad
