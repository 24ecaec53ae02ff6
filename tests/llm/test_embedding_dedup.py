"""The forest against all pairs compared in numpy, on vectors made for the test."""

import numpy as np
import pytest

from quire.llm import embedding_dedup
from quire.llm.embedding_dedup import near_duplicates


def _expected(rows):
    unit = lambda v: (w := np.array(v) / np.abs(v).max()) / np.linalg.norm(w)
    ok = [(i, unit(v), l) for i, v, l in rows
          if l is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    root, links = {i: i for i, *_ in rows}, dict.fromkeys(root_ids := [i for i, *_ in rows], 0)
    for k, (i, v, l) in enumerate(ok):
        for j, w, m in ok[:k]:
            if l == m and len(v) == len(w) and v @ w >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {a: low if b == high else b for a, b in root.items()}
    return [(i, links[i], root[i], root[i] == i) for i in sorted(root_ids)]


def _rows():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(150, 32))
    near = vectors[rng.integers(0, 30, 250)] + rng.normal(size=(250, 32)) * rng.uniform(0, 0.2, (250, 1))
    values = [*vectors.tolist(), *near.tolist(), *vectors[:20].tolist(), *(5 * vectors[:5]).tolist()]
    rows = [(v, int(rng.integers(0, 2))) for v in values]
    rows += [(None, 1), ([], 1), ([0.0] * 32, 1), ([None] + [1.0] * 31, 1), ([float("nan")] * 32, 1), ([float("inf")] + [1.0] * 31, 1),
             (values[0], None), (values[0], None), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1e-200] * 32, 0), ([1e200] * 32, 0)]
    return [(int(i), *r) for i, r in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("leaf_rows, block", [(256, 2048), (20, 2048), (40, 15)])
def test_groups_equal_all_pairs(spark, monkeypatch, leaf_rows, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rows = _rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, key int").repartition(3)
    got, expected = sorted(map(tuple, near_duplicates(table, leaf_rows=leaf_rows).collect())), _expected(rows)
    if leaf_rows == 256:  # one leaf: every pair is compared
        assert got == expected
    found, true = sum(r[1] for r in got), sum(r[1] for r in expected)
    assert 0.9 * true <= found <= true and all(a[1] <= b[1] for a, b in zip(got, expected))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
