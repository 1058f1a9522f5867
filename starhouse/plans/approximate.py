"""Cheap estimates for large data: sketch-based distinct counts and percentiles.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and percentiles
use Greenwald-Khanna summaries (``percentile_approx``). Both are mergeable
partial aggregates: each task builds a small sketch and only sketches cross
the network, so cost stays flat however many rows share a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starhouse.functions.amounts import TOTAL
from starhouse.operators.profiling import approx_distinct, profile_columns
from starhouse.plans.base import orders_with_header
from starhouse.sources.catalog import SOURCE_TABLES, Source

# Rank accuracy of percentile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def profile_columns_approx(spark: SparkSession, location: str) -> DataFrame:
    """Row, null and estimated distinct counts for every column of the ten source tables."""
    src = Source(spark, location)
    return profile_columns({t: src[t] for t in SOURCE_TABLES}, exact=False).select(
        "table_name", "column_name", "row_count", "null_count",
        F.col("distinct_count").alias("approx_distinct"),
    )


def approx_distinct_customers_by_store_month(spark: SparkSession, location: str) -> DataFrame:
    """Orders and estimated distinct customers per store and order month."""
    h = Source(spark, location)["order_headers"]
    return h.groupBy(
        "store_id", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        approx_distinct(F.col("customer_id"), LongType()).alias("approx_customers"),
    )


def days_to_ship_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Median, 90th and 99th percentile of days from order to shipment per store (early ships kept)."""
    h = Source(spark, location)["order_headers"].where(
        F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    )
    days = F.datediff("shipped_date", "order_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = h.groupBy("store_id").agg(F.count(F.lit(1)).alias("shipped_orders"), q.alias("q"))
    return out.select(
        "store_id", "shipped_orders",
        *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50_days", "p90_days", "p99_days"])],
    )


def order_value_percentiles_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Quartiles and 95th percentile of order value per order year (orders with lines)."""
    orders = orders_with_header(Source(spark, location), ["order_date"])
    q = F.percentile_approx(F.col("net_amount").cast(TOTAL), [0.25, 0.5, 0.75, 0.95], PERCENTILE_ACCURACY)
    out = orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    names = ["p25_value", "p50_value", "p75_value", "p95_value"]
    return out.select("order_year", "orders", *[F.col("q")[i].cast(TOTAL).alias(n) for i, n in enumerate(names)])
