"""Hard negatives for contrastive training, mined by lengths and coordinates.

An anchor's positives are the rows of its label with the highest inner products. Its hard
negatives are rows of other labels that score nearly as high, but not higher, since those
are often mislabelled positives. Rows are kept in buckets of similar length, each with its
coordinates in sorted lists. A row that reaches a score lies at a small angle to the
anchor, which bounds each of its coordinates. So the ranges of the anchor's few largest
coordinates are looked up in the lists, and only rows within all of them are multiplied.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.storage import saved

#: Rows in a bucket, and anchors that meet a bucket at once.
_BUCKET = 8192
_ANCHORS = 4096
#: Coordinates of an anchor that are looked up.
_FOCUS = 4
_FOUND = "anchor_id long, goal int, vec_id long, score long"


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """The best rows of other labels that score between ``percent`` of each positive's score.

    ``vector_col`` holds arrays of whole numbers, and ``anchors`` is a condition on
    ``vectors``. Scores are inner products, which must fit in a long; shorter vectors count
    as filled up with zeros. Ties go to the smaller id. Rows with a null id, label or
    vector, or a null entry, take no part. Of anchors that share an id one is used; other
    rows that share an id count each, but never for an anchor of that id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``
    with up to ``negatives`` rows for each of up to ``positives`` positives of an anchor.
    A positive without any negative, such as one with a score below 0, has no row.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<long>").alias("v"), anchors.alias("asks")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
    rows = saved(rows.withColumn("length", length), "negatives-rows")
    buckets = _Buckets(rows)
    asked = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v", "length")).alias("r")).select("id", "r.*")
    asked = saved(asked, "negatives-anchors")

    every = F.array(F.struct(F.lit(0).alias("goal"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    best = saved(buckets.best(asked.withColumn("goals", every), positives, same_label=True), "negatives-positives")
    positive = best.select("anchor_id", F.col("rank").alias("goal"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.lit(p).cast("decimal(20,0)") * F.col("positive_score") / 100 for p in percent)
    goals = (
        positive.where("positive_score >= 0")
        .select("anchor_id", F.struct("goal", F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high")).alias("g"))
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list("g").alias("goals"))  # one for each positive
    )
    found = buckets.best(saved(asked.join(goals, "id"), "negatives-goals"), negatives, same_label=False)
    return found.join(positive, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


class _Buckets:
    """Rows in buckets by label and falling length."""

    def __init__(self, rows: DataFrame):
        parts = max(1, -(-rows.count() // _BUCKET))
        ranged = rows.drop("asks").repartitionByRange(parts, "label", F.desc("length"), "id")
        self.rows = saved(ranged.withColumn("bucket", F.spark_partition_id()), "negatives-buckets")
        self.bounds = saved(
            self.rows.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.max("length").alias("longest")), "negatives-bounds"
        )

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows for each of an anchor's goals, which are ranges of scores.

        Each anchor first meets one bucket. What it finds there raises the scores to beat,
        and it goes on only to the buckets whose longest row can still beat them.
        """
        chunks = max(1, -(-asked.count() // _ANCHORS))
        asked = asked.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
        inside = F.col("label").between(F.col("first"), F.col("last"))
        fits = inside if same_label else ~(inside & (F.col("first") == F.col("last")))
        everywhere = self.bounds.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        places = asked.select("id", "label", "chunk").join(everywhere, "chunk").where(fits)
        start = saved(places.groupBy("id").agg(F.max_by("bucket", F.struct("longest", "bucket")).alias("start")), "negatives-start")
        asked = asked.join(start, "id")
        first = saved(self._searched(asked.withColumn("bucket", F.col("start")), k, same_label), "negatives-first")

        beaten = first.groupBy("anchor_id", "goal").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
        beaten = beaten.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("goal", "least"))).alias("beaten"))
        raised = F.transform("goals", lambda g: F.struct(g["goal"], F.greatest(g["low"], F.try_element_at("beaten", g["goal"])).alias("low"), g["high"]))
        known = asked.join(beaten, "id", "left").withColumn("goals", raised).drop("beaten")
        least = F.array_min(F.transform("goals", lambda g: g["low"]))
        reaches = (F.col("length") * F.col("longest") * (1 + 1e-9) >= least) & (F.col("bucket") != F.col("start"))
        sent = known.join(everywhere, "chunk").where(fits & reaches).drop("first", "last", "longest")
        found = first.unionByName(self._searched(sent, k, same_label))
        order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def _searched(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Search buckets for the anchors sent to them; a bucket is copied only to chunks that need it."""
        asked = saved(asked, "negatives-asked")
        needed = asked.select("bucket", F.col("chunk").alias("to")).distinct()
        rows = self.rows.join(needed, "bucket").withColumnRenamed("to", "chunk")

        def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asked) and len(rows):
                bucket = Bucket(rows.id.to_numpy(np.int64), rows.label.to_numpy(), rows.v, max(map(len, asked.v)))
                for anchor in asked.itertuples():
                    goals = [(g["goal"], g["low"], g["high"]) for g in anchor.goals]
                    found += bucket.search(anchor.id, anchor.label, anchor.v, goals, k, same_label)
            return pd.DataFrame(found, columns=["anchor_id", "goal", "vec_id", "score"])

        return asked.groupBy("bucket", "chunk").cogroup(rows.groupBy("bucket", "chunk")).applyInPandas(search, _FOUND)


class Bucket:
    """Rows of similar length with their coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors, size: int = 0):
        self.ids, self.labels = ids, labels
        size = max([size, 1, *map(len, vectors)])
        self.whole = np.zeros((len(ids), size), np.int64)
        for row, vector in enumerate(vectors):
            self.whole[row, : len(vector)] = vector
        self.float = self.whole.astype(float)
        lengths = np.sqrt((self.float**2).sum(axis=1))
        self.longest = float(lengths.max())
        self.unit = self.float / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray:
        """Places of all rows that can score ``least``, and of few others."""
        if least <= 0:
            return np.arange(len(self.ids))
        reach = least / (length * self.longest) * (1 - 1e-9) if length * self.longest else 2.0
        if reach > 1:
            return np.arange(0)
        # The row is at most ``angle`` from the anchor, and so from each axis by that more or less.
        angle = np.arccos(reach)
        focus = np.argsort(-np.abs(anchor))[:_FOCUS]
        apart = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, apart + angle)) - 1e-9
        high = np.cos(np.maximum(0, apart - angle)) + 1e-9
        begin = [np.searchsorted(self.sorted[:, f], x) for f, x in zip(focus, low, strict=True)]
        end = [np.searchsorted(self.sorted[:, f], x, side="right") for f, x in zip(focus, high, strict=True)]
        shortest = int(np.argmin(np.subtract(end, begin)))
        rows = self.order[begin[shortest] : end[shortest], focus[shortest]]
        for k, f in enumerate(focus):
            if k != shortest:
                values = self.unit[rows, f]
                rows = rows[(values >= low[k]) & (values <= high[k])]
        return rows

    def search(self, anchor_id: int, label, vector, goals: list[tuple[int, int, int]], k: int, same_label: bool) -> list[tuple]:
        """The best ``k`` rows with a score in each goal's range: anchor id, goal, id and score."""
        whole = np.zeros(self.whole.shape[1], np.int64)
        whole[: len(vector)] = vector
        anchor = whole.astype(float)
        length = float(np.sqrt(anchor @ anchor))
        rows = self.feasible(anchor, length, min(low for _, low, _ in goals))
        rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)]
        # Floating point is exact up to 2**53 and much faster.
        exact = length * self.longest < 1 << 52
        scores = (self.float[rows] @ anchor).astype(np.int64) if exact else self.whole[rows] @ whole
        out = []
        for goal, low, high in goals:
            at = np.flatnonzero((scores >= low) & (scores <= high))
            if len(at) > k:
                at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
            at = at[np.lexsort((self.ids[rows[at]], -scores[at]))[:k]]
            out += [(anchor_id, goal, i, s) for i, s in zip(self.ids[rows[at]].tolist(), scores[at].tolist(), strict=True)]
        return out
