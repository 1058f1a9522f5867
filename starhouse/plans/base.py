"""Building blocks shared by the retail jobs: distinct lines and their orders.

Order lines are the largest table. They are hash-partitioned on ``order_id``
once; dropping re-delivered copies (equal ``order_id, item_id``), rolling lines
up to their order and joining the order header all reuse that partitioning,
so the lines cross the network once. Headers grow with the data and are
shuffled, never broadcast; small dictionaries are left to Spark's
size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.amounts import net_amount
from starhouse.sources.catalog import Source


#: Order lines that one task takes. What a task holds in memory grows with them.
LINES_PER_TASK = 500_000


def line_tasks(src: Source) -> int:
    """Partitions for a shuffle of all order lines; 0 if they are few and best left to Spark."""
    tasks = -(-src.row_count("order_lines") // LINES_PER_TASK)
    return tasks if tasks > src.spark.sparkContext.defaultParallelism else 0


def lines_by_order(src: Source) -> DataFrame:
    """The order lines as delivered, partitioned by order_id.

    More lines make more partitions, not larger ones, whatever number of shuffle
    partitions the session has.
    """
    tasks = line_tasks(src)
    return src["order_lines"].repartition(*([tasks] if tasks else []), "order_id")


def distinct_lines(src: Source) -> DataFrame:
    """Each order line once, with its net amount; partitioned by order_id."""
    return (
        lines_by_order(src)
        .dropDuplicates(["order_id", "item_id"])
        .withColumn("net_amount", net_amount())
    )


def order_rollup(src: Source) -> DataFrame:
    """One row per order_id on lines; stays partitioned by order_id."""
    return distinct_lines(src).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").alias("net_amount"),
    )


def orders_with_header(src: Source, header_cols: list[str], how: str = "inner") -> DataFrame:
    """Order rollups joined 1:1 to the listed header columns."""
    headers = src["order_headers"].select("order_id", *header_cols)
    return order_rollup(src).join(headers, "order_id", how)


def month_grid(keys: DataFrame, first: str, last: str) -> DataFrame:
    """Every key row repeated for each month from ``first`` to ``last`` (yyyy-MM-dd).

    A generator over a fixed calendar range, not a join: it adds columns
    ``year`` and ``month`` and multiplies rows by the number of months only.
    """
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    return (
        keys.withColumn("_m", F.explode(months))
        .withColumn("year", F.year("_m"))
        .withColumn("month", F.month("_m"))
        .drop("_m")
    )


def product_names(src: Source) -> DataFrame:
    """product_id with its brand and category names; 'Unknown' where missing."""
    brands = src["brands"].select("brand_id", "brand_name")
    categories = src["categories"].select("category_id", "category_name")
    return (
        src["products"].select("product_id", "brand_id", "category_id")
        .join(brands, "brand_id", "left")
        .join(categories, "category_id", "left")
        .select(
            "product_id",
            F.coalesce("brand_name", F.lit("Unknown")).alias("brand_name"),
            F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
        )
    )
