"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalink.llm import hard_negatives
from catalink.llm.hard_negatives import mine_hard_negatives, threshold_search


def all_pairs(rows, every, positives=5, negatives=3):
    rows = {k: (label, [math.floor(256 * x) for x in v]) for k, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for k, (label, v) in rows.items():
        if k % every:
            continue
        scored = sorted((-dot(v, w), j, other) for j, (other, w) in rows.items() if j != k)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-s, j) for s, j, other in scored if other != label and -50 * minus <= -100 * s <= -95 * minus][:negatives]
            found |= {(k, p, rank + 1, j, -minus, s) for rank, (s, j) in enumerate(fits)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 12))
    made = []
    for k in range(700):
        v = centres[k % 4] + rng.normal(scale=0.8, size=12)
        made.append((k, (v / np.linalg.norm(v)).tolist(), int(k % 4 if k % 3 else rng.integers(0, 4))))
    made += [(700 + k, made[k][1], made[k][2]) for k in range(0, 60, 7)]  # ties
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0], []]
    return made + [(800 + 10 * k, v, 1) for k, v in enumerate(odd)] + [(900, made[0][1], None)]


@pytest.mark.parametrize("block", [1 << 12, 100])
def test_results_equal_all_pairs(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALLEST_BLOCK", block)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    got = [tuple(r) for r in mine_hard_negatives(docs.union(docs.limit(30)), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(rows, 10) and len(got) > 200


def test_search_stops_before_it_has_met_all_rows():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(20_000, 3)) * 100)
    anchor = np.array([300.0, -20.0, 0.0])
    enough = lambda bound, met, scores: np.count_nonzero(scores > bound) >= 5
    met, scores = threshold_search(points, np.argsort(points, axis=0), anchor, enough)
    assert len(met) < 2_000
    assert sorted(scores)[-5:] == sorted(points @ anchor)[-5:]


def test_anchors_that_read_together_find_what_each_finds_alone():
    rng = np.random.default_rng(3)
    points = np.floor(rng.normal(size=(20_000, 3)) * 100)
    anchors = np.array([[300.0, -20.0, 0.0], [-50.0, 0.0, 90.0], [0.0, 0.0, 0.0]])
    # The anchor of zeros scores 0 with every row and is content with any.
    enough = lambda bound, met, scores: (np.count_nonzero(scores > bound[:, None], axis=1) >= [5, 5, 0]).all()
    met, scores = threshold_search(points, np.argsort(points, axis=0), anchors, enough)
    assert len(set(met)) == len(met) < 4_000 and (scores == anchors @ points[met].T).all()
    assert (np.sort(scores)[:2, -5:] == np.sort(anchors @ points.T)[:2, -5:]).all()


def test_positives_are_looked_for_among_rows_of_the_label_only(monkeypatch):
    searched = []
    monkeypatch.setattr(hard_negatives, "threshold_search", lambda points, *rest: searched.append(len(points)) or threshold_search(points, *rest))
    vectors = np.random.default_rng(4).normal(size=(300, 8)).tolist()
    rows = pa.table({"id": range(300), "label": ["a", "b", "c"] * 100, "vector": pa.array(vectors, pa.list_(pa.float32()))})
    found = hard_negatives._positives(8, 256, 5)(rows.slice(0, 30), rows)
    assert len(found) == 150 and set(searched) == {100}
    assert all(a % 3 == b % 3 and a != b for a, b in zip(found["anchor_id"].to_pylist(), found["positive_id"].to_pylist()))


def test_labels_can_be_text_or_nan_and_one_vector_very_common(spark, rows):
    """A row labelled NaN has no positives, but is a negative of others."""
    common = [(k, rows[0][1] if k % 3 == 0 else v, label) for k, v, label in rows]
    schema = "vec_id long, embedding array<double>, label "
    for kind, named in (("string", lambda x: f"label {x}"), ("double", lambda x: math.nan if x == 2 else float(x))):
        changed = [(k, v, None if label is None else named(label)) for k, v, label in common]
        got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(changed, schema + kind), F.col("vec_id") % 10 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == all_pairs(changed, 10) and len(got) > 100


def test_no_vectors_or_no_anchors(spark):
    docs = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.1], "b")], "vec_id long, embedding array<float>, label string")
    assert mine_hard_negatives(docs.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(docs, F.lit(False)).count() == 0
    assert mine_hard_negatives(docs, F.lit(True)).count() == 0
