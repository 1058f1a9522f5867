"""Near-duplicate documents by MinHash with tensored banding.

Plain banding with 256 tables needs fresh hashes for each table. Here two small
collections of 16 half keys are made from 3 MinHash values each, and every pair
of a left and a right half is the key of one table: 256 tables from 96 values.
Two sets of similarity 0.75 meet in a table with probability 0.9997, and those
of similarity 0.1 with 0.0003. What meets is confirmed on the whole sets.

A half key that no other document has cannot lead to a shared table, so tables
are only formed from half keys that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import shingles
from starhouse.llm.similar_sets import SIMILAR_PERCENT, components_in_buckets
from starhouse.llm.storage import saved, table

HALVES = 16
HALF_WIDTH = 3


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = SIMILAR_PERCENT,
    halves: int = HALVES,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of ``percent``.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether it is
    that document). Documents with fewer than five words have their whole word
    sequence as their only shingle; null, empty and wordless texts have no
    shingles and are linked with nothing. Rows with a null id are linked with
    nothing and kept. Rows that repeat an id and a text are kept or dropped together.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    sketches = saved(_sketches(rows, halves, half_width), "near-dedup-sketches")
    alike = saved(
        sketches.where("id is not null and n > 0")
        .groupBy("set_id")
        .agg(F.min(F.struct("id", "print")).alias("first"))
        .select("set_id", "first.id", "first.print", F.monotonically_increasing_id().alias("node")),
        "near-dedup-classes",
    )
    first = alike.join(sketches, ["set_id", "id", "print"])
    keys = saved(_tensored(first.select("node", "left", "right").dropDuplicates(["node"])), "near-dedup-keys")

    def fetch(nodes: DataFrame) -> DataFrame:
        places = alike.join(nodes, "node").select("id", "print", "node")
        return rows.join(places, ["id", "print"]).dropDuplicates(["id", "print", "node"]).select("node", "text")

    found = components_in_buckets(keys, fetch, percent)
    linked = saved(alike.join(found, "node", "left").select("set_id", "id", "component"), "near-dedup-linked")
    least = saved(linked.where("component is not null").groupBy("component").agg(F.min("id").alias("least")), "near-dedup-least")
    classes = linked.where("component is null").select("set_id", F.col("id").alias("component")).unionByName(
        linked.join(least, "component").select("set_id", F.col("least").alias("component"))
    )
    own = F.coalesce("component", "id")
    return (
        sketches.select("id", "n", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("set_id")).alias("set_id"))
        .join(saved(classes, "near-dedup-components"), "set_id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            own.alias("component_id"),
            F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
        )
    )


def _tensored(halves: DataFrame) -> DataFrame:
    """``node, key`` for every pair of a left and a right half key that other nodes have too."""
    each = halves.select("node", F.lit(True).alias("is_left"), F.explode("left").alias("half")).unionByName(
        halves.select("node", F.lit(False).alias("is_left"), F.explode("right").alias("half"))
    )
    shared = each.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    own = (
        each.join(saved(shared, "near-dedup-halves"), "half")
        .groupBy("node")
        .agg(  # at most `halves` values each
            F.collect_list(F.when(F.col("is_left"), F.col("half"))).alias("left"),
            F.collect_list(F.when(~F.col("is_left"), F.col("half"))).alias("right"),
        )
    )
    return (
        own.select("node", "right", F.explode("left").alias("l"))
        .select("node", "l", F.explode("right").alias("r"))
        .select("node", F.xxhash64("l", "r").alias("key"))
    )


def _sketches(rows: DataFrame, halves: int, half_width: int) -> DataFrame:
    """Set size, set digest and half keys of every text."""
    by = shingles.multipliers(2 * halves * half_width, seed=1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for found in shingles.shingle_sets(x.as_py() for x in batch.column(1)):
                least = shingles.min_hashes(found, by).reshape(2, -1)
                sizes.append(len(found))
                ids.append(shingles.set_id(found))
                keys.append(np.stack([shingles.band_keys(least[k], half_width, tag=k) for k in (0, 1)]))
            flat = np.array(keys, np.int64).reshape(-1, 2, halves)
            offsets = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * halves)
            sides = [pa.ListArray.from_arrays(offsets, pa.array(flat[:, k].reshape(-1))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), *sides],
                names=["id", "print", "n", "set_id", "left", "right"],
            )

    return rows.mapInArrow(sketch, "id long, print long, n long, set_id binary, left array<long>, right array<long>")


def find_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(table(spark, location, "documents"))
