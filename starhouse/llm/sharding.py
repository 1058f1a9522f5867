"""Shards of nearly equal size through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, whatever the number of shards.
A small map says which shard holds each slot. It is made from the bytes in each slot
and stored by version; rebalancing writes a new version that moves few slots, and
records never need to be hashed again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.storage import table
from starhouse.sources.workspace import run_folder

SLOTS = 4096
SHARDS = 24
#: Bytes of a record besides its text.
_RECORD = 8


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, ``size`` (text bytes plus 8), ``text_crc32`` and ``virtual_slot`` of each row.

    A null text has no bytes. Rows that repeat an id share a slot if their texts are equal.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sizes = docs.select(F.col(id_col), (F.length(data) + _RECORD).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    slot = F.pmod(F.xxhash64(F.col(id_col), F.col("text_crc32")), F.lit(slots)).cast("int")
    return sizes.withColumn("virtual_slot", slot)


def balance(sizes: dict[int, int], shards: int, present: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """The shard of each slot, given the bytes in each slot.

    Without a ``present`` map the largest slots are dealt first, each to the lightest
    shard. With one, slots stay where they are unless their shard is gone or above the
    mean; then its smallest slots go first, to the lightest shards.
    """
    mean = sum(sizes.values()) / shards
    loads, result = [0] * shards, {}
    for slot in sorted(range(slots), key=lambda x: (-sizes.get(x, 0), x)):
        shard = (present or {}).get(slot, shards)
        if shard < shards and loads[shard] + sizes.get(slot, 0) <= mean:
            result[slot] = shard
            loads[shard] += sizes.get(slot, 0)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(set(range(slots)) - set(result), key=lambda x: (-sizes.get(x, 0), x)):
        load, shard = heapq.heappop(heap)
        result[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return result


def store_map(spark: SparkSession, folder: str, version: int, shards: dict[int, int]) -> DataFrame:
    """Write one version of the map beside the others and return it."""
    rows = spark.createDataFrame(sorted(shards.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")  # one row per slot
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def assign(records: DataFrame, shard_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    Places are counted within virtual slots, and each of these begins where the one
    before it in the shard ends, so no task orders a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        records.groupBy("virtual_slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(shard_map), "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    # Both tables have one row per virtual slot.
    return (
        records.withColumn("slot", inside)
        .join(F.broadcast(firsts), "virtual_slot")
        .withColumn("slot", (F.col("slot") + F.col("first")).cast("long"))
        .drop("first")
    )


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    records = sized(table(spark, location, "documents"))
    sizes = {row.virtual_slot: row.size for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect()}
    shard_map = store_map(spark, run_folder(spark, "shard-map"), 1, balance(sizes, SHARDS))
    return assign(records, shard_map, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
