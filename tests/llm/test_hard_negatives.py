"""Mining against plain Python over all pairs, on vectors made for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives
from quire.llm.hard_negatives import mine_hard_negatives


def _expected(rows, is_anchor):
    ok = {}
    for i, v, label in sorted((r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                              key=lambda r: (r[0], r[2], [math.floor(256 * x) for x in r[1]]), reverse=True):
        ok[i] = ([math.floor(256 * x) for x in v], label)
    out = []
    for a, (v, label) in ok.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, (w, l) in ok.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(12, 8))
    vectors = centers[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) * 0.3
    vectors *= rng.choice([0.05, 0.4, 1, 3], (700, 1))  # lengths differ, some pairs point apart
    values = [*vectors.tolist(), *vectors[:60].tolist()]  # ties
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(values)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [None] + [1.0] * 7, 1), (910, [math.nan] * 8, 1), (920, [math.inf] + [1.0] * 7, 1),
             (930, values[0], None), (940, [1.0, 2.0], 1), (950, [0.0] * 8, 3), (0, values[5], 9)]
    return rows


@pytest.mark.parametrize("anchors, bucket", [(4096, 8192), (7, 50)])
def test_equals_all_pairs(spark, monkeypatch, anchors, bucket):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    rows = _rows()
    table = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "vec_id long, embedding array<double>, label int, vector string, length double")
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 10 == 0)


def test_ranges_leave_rows_out_but_no_result():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 6))  # of similar length, as in every bucket
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    bucket = hard_negatives.Bucket(np.arange(3000), np.zeros(3000), vectors)
    kept = 0
    for anchor in vectors[:50]:
        least = 0.9 * anchor @ anchor
        rows = bucket.candidates(anchor, least)
        if rows is None:
            rows = np.arange(3000)
        assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows)
        kept += len(rows)
    assert kept < 0.5 * 50 * 3000


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") == 1).count() == 0
