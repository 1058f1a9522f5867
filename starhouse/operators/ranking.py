"""Ranking and running totals: per group, and over a whole table without one task.

A window with no partition key sends every row to a single task. For a rank
and running total over a whole table, ``global_rank`` instead range-partitions
the rows by the sort order, ranks inside each range, and adds the counts and
sums of all earlier ranges, which form a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.workspace import shared_root


def top_n(
    df: DataFrame,
    n: int,
    order: list[Column],
    within: list[str] = (),
    rank_col: str = "rank",
    salt: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``n`` rows by ``order`` (overall, or per ``within`` group), with their rank.

    Ties must be broken inside ``order`` (end it with a unique key); ranks are
    then 1..n without gaps. With ``salt`` (a column naming the row), a group
    is first cut into ``buckets`` hash buckets and each keeps its own first
    ``n``; the final ranking sees at most ``n × buckets`` rows per group, so
    one very large group is ranked by many tasks.
    """
    if within:
        if salt is not None:
            bucket = F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets))
            local = Window.partitionBy(*within, bucket).orderBy(*order)
            df = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n).drop("_local")
        w = Window.partitionBy(*within).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    # A distributed top-k: each partition keeps its first n, then one merge.
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(
    df: DataFrame,
    order: list[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "running_total",
    total_col: str = "grand_total",
) -> DataFrame:
    """Rank every row by ``order`` and add the running sum of ``value`` and its grand total.

    ``order`` must be a total order (end it with a unique key). The rows are
    range-partitioned once and saved to the shared checkpoint folder, so both
    the per-range offsets and the ranking read the same ranges, and no task
    holds more than one range.
    """
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_v").over(before), F.lit(0)).alias("_v_before"),
        F.sum("_v").over(everything).alias(total_col),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_r", F.row_number().over(inside)).withColumn(
        "_s", F.sum(value).over(upto)
    )
    # One row per range: bounded by the number of shuffle partitions.
    return (
        ranked.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, F.col("_n_before") + F.col("_r"))
        .withColumn(running_col, F.col("_v_before") + F.col("_s"))
        .drop("_range", "_n_before", "_v_before", "_r", "_s")
    )
