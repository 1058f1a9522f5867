"""Whitening of vectors of whole numbers, from exact cross-products.

The sums of products of all pairs of dimensions come from bits. Each dimension is
shifted to start at 0 and cut into bit planes; the same bit of 64 rows forms one word.
The ones that two planes share, counted word by word and weighted by the two bits'
values, add up to the exact sum of products. It is centred as a whole number too, so
nothing cancels before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

#: Rows whose bits are packed at once.
_ROWS = 8192
#: Weights of the bits are kept below 2 to this power; higher ones are counted apart.
_SPAN = 24
_WHITENED = "whitened array<double>, deviation decimal(38,0)"


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors on their main components, scaled to variance 1.

    ``vector_col`` holds arrays of whole numbers; shorter ones count as filled up with
    zeros. Rows whose vector is null or has a null entry are left out. Means and
    covariances are over the distinct vectors, so copies weigh once; rows may repeat ids.

    Returns one row per row and component, up to ``components``: the id, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum of
    squares of ``n * x - sum``), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (the largest difference between the covariance of the
    whitened vectors and the identity). Components without variance have a null
    ``whitened``. An empty table gives an empty result.
    """
    whole = F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull())
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(whole)
    sizes = rows.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    size = sizes.most or 0
    if sizes.least != size:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    fitted = _Fit(saved(rows.select("x").distinct(), "whitening-vectors"), size, components) if size else None
    kind = rows.schema["id"].dataType.simpleString()
    out = (rows if fitted else rows.limit(0)).mapInArrow(fitted.project if fitted else lambda batches: iter(()), f"id {kind}, {_WHITENED}")
    shares = F.array(*map(F.lit, fitted.explained)) if fitted else F.array(F.lit(0.0))
    return out.select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


class _Fit:
    """Mean, components and their variances of distinct vectors with ``size`` entries each."""

    def __init__(self, distinct: DataFrame, size: int, components: int):
        self.size = size
        least, most = _bounds(distinct, size)
        products = _products(distinct, least)
        self.n = n = products[size, size]
        shifted = products[:size, size]
        self.sums = shifted + n * least
        centred = n * products[:size, :size] - np.outer(shifted, shifted)
        # Whole numbers divide into the nearest double, however large they are.
        covariance = np.array([[x / (n * n) for x in row] for row in centred.tolist()])
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        trace = sum(centred.diagonal().tolist()) / (n * n)
        varied = values > max(values[0], 0) * size * np.finfo(float).eps
        self.explained = [float(v / trace) if ok else 0.0 for v, ok in zip(values, varied, strict=True)]
        self.scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
        # Beyond this size, numpy's whole numbers could overflow and Python's are used.
        largest = max(abs(x) for x in (*least, *most))
        self.exact = np.int64 if size * largest * largest * n < 1 << 62 else object
        self.identity_error = self._identity_error(distinct, varied)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        apart = self.n * x.astype(self.exact) - self.sums.astype(self.exact)
        return (apart.astype(float) / self.n) @ self.scaled

    def project(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = self.n, self.sums.astype(self.exact)
        squares = sum(x * x for x in self.sums.tolist())
        for batch in batches:
            x = _matrix(batch.column(1), self.size)
            z = self.whitened(x)
            x = x.astype(self.exact)
            own, mixed = (x * x).sum(axis=1).tolist(), (x @ sums).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, mixed, strict=True)]
            offsets = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            values = pa.array(z.reshape(-1), from_pandas=True)  # no variance: null
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(deviation, pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "whitened", "deviation"])

    def _identity_error(self, distinct: DataFrame, varied: np.ndarray) -> float:
        used = np.flatnonzero(varied)

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(used), len(used)))
            for batch in batches:
                z = self.whitened(_matrix(batch.column(0), self.size))[:, used]
                total += z.T @ z
            yield _listed(total.reshape(-1))

        if not len(used):
            return 0.0
        found = distinct.mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
        covariance = np.zeros(len(used) ** 2)
        for row in found:
            covariance[row["at"]] = row.x / self.n
        return float(np.abs(covariance.reshape(len(used), -1) - np.eye(len(used))).max())


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _listed(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "x"])


def _bounds(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest entry of each dimension, as Python's whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), size)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], names=["at", "least", "most"])

    found = vectors.mapInArrow(run, "at long, least long, most long").groupBy("at").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    rows = sorted(found.collect())
    return np.array([r.least for r in rows], object), np.array([r.most for r in rows], object)


def bit_products(y: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Sums of products of the columns of ``y``, which holds no negative numbers, by their bits.

    Yields ``column, span, sums``: the sums with that column and all later ones, as whole
    numbers that count 2 to the power of ``span * _SPAN`` each.
    """
    columns = y.shape[1]
    bits = max(1, int(y.max()).bit_length())
    padded = np.zeros((-(-len(y) // 64) * 64, columns), np.uint64)
    padded[: len(y)] = y
    planes = np.empty((columns, bits, len(padded) // 64), np.uint64)
    for bit in range(bits):
        ones = ((padded >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        planes[:, bit] = np.ascontiguousarray(np.packbits(ones, axis=0).T).view(np.uint64)
    for column in range(columns):
        spans: dict[int, np.ndarray] = {}
        for bit in range(bits):
            shared = np.bitwise_count(planes[column:] & planes[column, bit]).sum(axis=2, dtype=np.int64)
            for other in range(bits):
                span, place = divmod(bit + other, _SPAN)
                spans[span] = spans.get(span, 0) + (shared[:, other] << place)
        for span, sums in spans.items():
            yield column, span, sums


def _products(vectors: DataFrame, least: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of shifted dimensions.

    A further dimension that is 1 in every row gives the sums of each and the number of rows.
    """
    size = len(least) + 1
    shift = np.array([x % (1 << 64) for x in least], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                x = _matrix(batch.column(0).slice(at, _ROWS), size - 1)
                y = np.concatenate([x.view(np.uint64) - shift, np.ones((len(x), 1), np.uint64)], axis=1)
                for column, span, sums in bit_products(y):
                    place = pa.array((span * size + column) * size + np.arange(column, size))
                    yield pa.RecordBatch.from_arrays([place, pa.array(sums)], names=["at", "x"])

    sums = vectors.mapInArrow(run, "at long, x long").groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    total = np.zeros((size, size), object)
    for row in sums.collect():  # one row for each pair of dimensions
        span, at = divmod(row["at"], size * size)
        total[divmod(at, size)] += int(row.x) << (span * _SPAN)
    return np.where(np.tri(size, k=-1, dtype=bool), total.T, total)


def whiten_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings on their four main components, in steps of 1/256; ``deviation`` is null where no long holds it."""
    source = table(spark, location, "embeddings")
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(256 * c.cast("double")))
    rows = source.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return whiten(rows).withColumn("deviation", F.col("deviation").try_cast("long"))
