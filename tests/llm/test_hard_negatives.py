"""Hard negatives against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import hard_negatives as module
from starhouse.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, rank int, bucket int"


def brute_force(rows, step):
    """Rows are (id, label, vector) without nulls."""
    out = []
    size = max(len(v) for *_, v in rows)
    full = {i: np.array(v + [0] * (size - len(v)), object) for i, _, v in rows}
    for a, label, _ in rows:
        if a % step:
            continue
        scored = sorted((-int(full[a] @ full[i]), i, other) for i, other, _ in rows if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def _rows(rng, n):
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-20, 21, 8).tolist()) for i in range(n)]
    rows += [(n + i, 1, rows[0][2]) for i in range(40)]  # a frequent vector
    return rows + [(n + 50, 0, [0] * 8), (n + 60, 2, [5, -3]), (n + 70, 1, [])]


@pytest.mark.parametrize("bucket", [8192, 60])
def test_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(module, "_BUCKET", bucket)
    monkeypatch.setattr(module, "_ANCHORS", bucket // 4)
    rows = _rows(np.random.default_rng(bucket), 400)
    odd = [(None, 1, [1] * 8), (1000, None, [1] * 8), (1050, 1, None), (1100, 1, [1, None])]
    df = spark.createDataFrame([(*row, 0, 0) for row in rows + odd], SCHEMA)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute_force(rows, 10) and len(got) > 200


def test_empty_tables_and_missing_partners(spark):
    df = spark.createDataFrame([(10, 1, [1, 2], 0, 0), (11, 2, [1, 2], 0, 0)], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_coordinates_rule_out_no_row_that_reaches_the_score():
    rng = np.random.default_rng(8)
    vectors = (50 * rng.normal(0, 1, (500, 12)) ** 5).astype(np.int64)
    bucket = Bucket(np.arange(500), np.zeros(500), list(vectors))
    for q in vectors[:40].astype(float):
        scores = vectors @ q
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1]):
            rows = bucket.feasible(q, float(np.sqrt(q @ q)), float(least))
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
    assert len(rows) < 50


def test_scores_above_floating_point_are_exact():
    bucket = Bucket(np.arange(3), np.array([0, 0, 0]), [[2**31 - 1, 1], [2**31 - 1, 2], [1, 1]])
    assert bucket.search(9, 0, [2**31 - 1, 1], [(0, 0, 2**63 - 1)], 2, True) == [
        (9, 0, 1, (2**31 - 1) ** 2 + 2), (9, 0, 0, (2**31 - 1) ** 2 + 1),
    ]
