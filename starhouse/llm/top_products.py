"""Exact highest inner products, longest vectors first.

An inner product is at most the product of the two lengths. Vectors are therefore
searched in blocks of falling length: the first block gives each query scores to beat,
and later blocks are skipped by every query whose bound on them is lower. Within a block
all vectors are rotated so that the first coordinates carry most of their length. A
partial sum over these, and Cauchy-Schwarz for the rest, rules out most others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

_BLOCK = 8192
_QUERIES = 4096
_STEP = 1024


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have an id and an array of whole numbers below 2**20 in size. Returns
    ``query_id, rank, vec_id, score``, ties going to the smaller id; a vector is no answer to
    the query of the same id. Shorter vectors count as filled up with zeros. Rows with a
    null id or vector, or a null component, take no part.
    """
    whole = F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    every = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(whole).withColumn("length", F.sqrt(length))
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(whole).withColumn("length", F.sqrt(length))
    every = saved(every, "products-vectors")
    facts = every.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("size")).first()
    size = max(1, facts.size or 1)
    parts = max(1, -(-facts.n // _BLOCK))
    ranged = every.repartitionByRange(parts, F.desc("length"), "id").withColumn("block", F.spark_partition_id())
    blocks = saved(ranged, "products-blocks")
    chunks = max(1, -(-asked.count() // _QUERIES))
    asked = saved(asked.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")), "products-queries")
    search = _search(_rotation(every, size), size, k)
    bounds = saved(blocks.groupBy("block").agg(F.max("length").alias("longest")), "products-bounds")
    first = bounds.agg(F.min("block").alias("block")).first().block
    if first is None:
        return _nothing(asked)
    least = F.lit(float("-inf"))
    start = _paired(asked.withColumn("least", least).withColumn("block", F.lit(first)), blocks.where(F.col("block") == first), chunks, search)
    found = saved(start, "products-first")
    beaten = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    known = asked.join(beaten, F.col("id") == F.col("query_id"), "left").select(
        "id", "v", "length", "chunk", F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(least).alias("least")
    )
    # One row per block; every query goes to the blocks that can still hold an answer.
    later = F.broadcast(bounds.where(F.col("block") != first).agg(F.collect_list(F.struct("block", "longest")).alias("blocks")))
    sent = (
        known.withColumn("one", F.lit(1)).join(later.withColumn("one", F.lit(1)), "one")
        .select("id", "v", "length", "chunk", "least", F.explode("blocks").alias("b"))
        .where(F.col("length") * F.col("b.longest") >= F.col("least") - 1)
        .select("id", "v", "length", "chunk", "least", "b.block")
    )
    rest = _paired(sent, blocks.where(F.col("block") != first), chunks, search)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nothing(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], _FOUND).withColumn("rank", F.lit(1)).select("query_id", "rank", "vec_id", "score")


_FOUND = "query_id long, vec_id long, score long"


def _paired(asked: DataFrame, blocks: DataFrame, chunks: int, search) -> DataFrame:
    """Search each block for each chunk of queries; both are bounded."""
    spread = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    return asked.groupBy("block", "chunk").cogroup(spread.groupBy("block", "chunk")).applyInPandas(search, _FOUND)


def _matrix(vectors, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of all vectors, from their products by coordinate."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            matrix = _matrix(batch.column(0).to_pylist(), size)
            total += matrix.T @ matrix
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1))], names=["at", "x"])

    sums = vectors.select("v").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    total = np.zeros(size * size)
    for row in sums:
        total[row["at"]] = row.x
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _search(rotation: np.ndarray, size: int, k: int):
    head = max(1, size // 4)

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        block = block.sort_values(["length", "id"], ascending=[False, True])
        q, x = _matrix(asked.v, size), _matrix(block.v, size)
        qr, xr = q @ rotation, x @ rotation
        q_rest, x_rest = (np.sqrt((m[:, head:] ** 2).sum(axis=1)) for m in (qr, xr))
        own, ids = asked.id.to_numpy(np.int64), block.id.to_numpy(np.int64)
        best = np.full((len(q), k), -np.inf)
        best_ids = np.full((len(q), k), np.iinfo(np.int64).max)
        least = asked.least.to_numpy(float)
        for at in range(0, len(x), _STEP):
            part = slice(at, at + _STEP)
            bar = np.maximum(least, best[:, -1])
            able = np.flatnonzero(asked.length.to_numpy() * block.length.iloc[at] >= bar - 1)
            if not len(able):
                break
            bound = qr[able, :head] @ xr[part, :head].T + q_rest[able, None] * x_rest[None, part]
            left = bound >= bar[able, None] - 1
            rows, columns = able[left.any(axis=1)], np.flatnonzero(left.any(axis=0)) + at
            if not len(rows):
                continue
            # Whole numbers: these sums are exact.
            scores = np.where(own[rows, None] == ids[None, columns], -np.inf, q[rows] @ x[columns].T)
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([best_ids[rows], np.broadcast_to(ids[columns], (len(rows), len(columns)))], axis=1)
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        hit = np.isfinite(best)
        return pd.DataFrame({"query_id": np.repeat(own, k)[hit.reshape(-1)], "vec_id": best_ids[hit], "score": best[hit].astype(np.int64)})

    return search


def search_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five best answers among all embeddings to every fiftieth of them."""
    source = table(spark, location, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = source.where(F.col("embedding").isNotNull() & finite).select("vec_id", scaled.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
