"""Whitening against plain sums and numpy's covariance."""

import math
from collections import Counter

import numpy as np

from starhouse.llm.storage import table
from starhouse.llm.whitening import bit_products, whiten, whiten_embeddings


def test_bits_give_exact_products():
    rng = np.random.default_rng(1)
    for top in (1, 2, 700, 1 << 40):
        y = rng.integers(0, top, (131, 5)).astype(np.uint64)
        total = np.zeros((5, 5), object)
        for column, span, sums in bit_products(y):
            total[column, column:] += [int(x) << (24 * span) for x in sums]
        plain = y.astype(object)
        assert (np.triu(plain.T @ plain) == total).all()


def _check(rows, got, components=4):
    """Rows are (id, vector); compare with sums and eigenvectors taken the plain way."""
    size = max(len(v) for _, v in rows)
    rows = [(i, tuple(v) + (0,) * (size - len(v))) for i, v in rows]
    x = np.array(sorted({v for _, v in rows}), object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    deviation = Counter((i, sum((n * a - s) ** 2 for a, s in zip(v, sums))) for i, v in rows)
    top = [k for k in range(min(components, size))]
    assert Counter((r[0], int(r.deviation)) for r in got if r.component == 1) == deviation
    assert {r.n for r in got} == {n} and len(got) == len(rows) * len(top)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    for r in got:
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-6, abs_tol=1e-12)
    return dict(rows), sums / n, covariance, values


def test_small_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.integers(-300, 300, 6).tolist()) for k in range(200)]
    rows += [(k, rows[0][1]) for k in range(300, 340)] + [(5, [1, 2]), (5, [1, 2, 0, 0, 0, 0]), (None, [7])]
    extra = [(900, None), (901, [1, None])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + extra], "vec_id long, vector array<long>, n int, whitened int")
    got = whiten(df).collect()
    vectors, mean, covariance, values = _check(rows, got)
    # A whitened value times the root of its variance is the length along a unit eigenvector.
    z = {}
    for r in got:
        if r.vec_id is not None and r.vec_id < 200 and r.vec_id != 5:
            z.setdefault(r.vec_id, [0.0] * 4)[r.component - 1] = r.whitened * math.sqrt(values[r.component - 1])
    ids = sorted(z)
    centred = np.array([vectors[i] for i in ids], float) - mean.astype(float)
    axes = np.linalg.lstsq(centred, np.array([z[i] for i in ids]), rcond=None)[0]
    assert np.allclose(covariance @ axes, axes * values[:4]) and np.allclose(axes.T @ axes, np.eye(4))


def test_vectors_without_variance_and_none(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    got = whiten(df).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in got] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    assert whiten(df.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], "vec_id long, vector array<long>")
    got = {(r.vec_id, r.component): r.whitened for r in whiten(line).collect()}
    assert math.isclose(abs(got[1, 1]), 1) and math.isclose(got[1, 1], -got[2, 1]) and got[1, 2] is None


def test_huge_numbers_stay_exact(spark):
    rows = [(k, [10**15 + k, -(10**16) + k * k]) for k in range(20)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    _check(rows, got)


def test_embeddings(spark, odd):
    rows = []
    for r in table(spark, odd, "embeddings").collect():
        if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            rows.append((r.vec_id, [math.floor(256 * c) for c in r.embedding]))
    _check(rows, whiten_embeddings(spark, odd).collect())
