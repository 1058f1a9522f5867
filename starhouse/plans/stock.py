"""Stock measures from shelf counts: month-end balances, cover days, unsold products.

Stock on hand is semi-additive: it sums across stores and products but not
across time, where the latest valid count of each product is what counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_index
from starhouse.functions.text import trim_space
from starhouse.plans.base import distinct_lines, month_grid, product_names
from starhouse.sources.catalog import Source

COVER_FROM, COVER_TO, COVER_DAYS = "2024-10-03", "2024-12-31", 90


def valid_counts(src: Source) -> DataFrame:
    """Distinct shelf counts (re-deliveries dropped) with a usable quantity (not null, not negative)."""
    return (
        src["stock_counts"]
        .where(F.col("quantity").isNotNull() & (F.col("quantity") >= 0))
        .dropDuplicates(["count_id"])
    )


def latest_counts(src: Source) -> DataFrame:
    """The latest valid count per (store, product): latest counted_at, ties by highest count_id."""
    order = F.struct("counted_at", "count_id")
    return valid_counts(src).groupBy("store_id", "product_id").agg(
        F.max_by("quantity", order).alias("quantity"),
        F.max(order).alias("_latest"),
    ).select("store_id", "product_id", "quantity",
             F.col("_latest.counted_at").alias("counted_at"), F.col("_latest.count_id").alias("count_id"))


def stock_closing_balance_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Closing stock per store at each month end, 2017-2024, from each product's latest valid count.

    Each (store, product) keeps its last count per month; the change from its
    previous month's value is an event, and a running sum of events per store
    over the month grid gives the balance. Work grows with the counts, not
    with products × months.
    """
    lo, hi = 2017 * 12, 2024 * 12 + 11
    src = Source(spark, location)
    per_month = (
        valid_counts(src)
        .withColumn("m", month_index("counted_at"))
        .groupBy("store_id", "product_id", "m")
        .agg(F.max_by("quantity", F.struct("counted_at", "count_id")).alias("q"))
    )
    series = Window.partitionBy("store_id", "product_id").orderBy("m")
    prev = F.lag("q").over(series)
    events = per_month.select(
        "store_id",
        F.greatest("m", F.lit(lo)).alias("m"),
        (F.col("q") - F.coalesce(prev, F.lit(0))).alias("dq"),
        F.when(prev.isNull(), 1).otherwise(0).alias("dn"),
    ).where(F.col("m") <= hi)
    per_store = events.groupBy("store_id", "m").agg(F.sum("dq").alias("dq"), F.sum("dn").alias("dn"))
    grid = month_grid(per_store.select("store_id").distinct(), "2017-01-01", "2024-12-01").withColumn(
        "m", F.col("year") * 12 + F.col("month") - 1
    )
    running = Window.partitionBy("store_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(per_store, ["store_id", "m"], "left").select(
        "store_id",
        F.last_day(F.make_date("year", "month", F.lit(1))).alias("month_end"),
        F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("bigint").alias("products_counted"),
        F.sum(F.coalesce("dq", F.lit(0))).over(running).cast("bigint").alias("closing_units"),
    )
    return out.where(F.col("products_counted") > 0)


STOCK_CLOSING_BALANCE_MONTHLY_SQL = """
WITH v AS (SELECT DISTINCT * FROM stock_counts WHERE quantity >= 0),
me AS (SELECT CAST(last_day(CAST(t.d AS DATE)) AS DATE) AS month_end
       FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
b AS (SELECT me.month_end, v.store_id, v.product_id,
             arg_max(v.quantity, (v.counted_at, v.count_id)) AS q
      FROM me JOIN v ON v.counted_at < me.month_end + INTERVAL 1 DAY
      GROUP BY 1, 2, 3)
SELECT store_id, month_end, CAST(count(*) AS BIGINT) AS products_counted, CAST(sum(q) AS BIGINT) AS closing_units
FROM b GROUP BY 1, 2
"""


def stock_cover_days(spark: SparkSession, location: str) -> DataFrame:
    """Days of sales the latest stock covers per store and product, from the last 90 days of sales."""
    src = Source(spark, location)
    recent = src["order_headers"].where(F.col("order_date").between(COVER_FROM, COVER_TO)).select(
        "order_id", "store_id"
    )
    sold = (
        distinct_lines(src)
        .join(recent, "order_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    on_hand = latest_counts(src).select("store_id", "product_id", F.col("quantity").alias("on_hand"))
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return on_hand.join(sold, ["store_id", "product_id"], "left").select(
        "store_id",
        "product_id",
        "on_hand",
        units.alias("units_sold_90d"),
        F.try_divide(F.col("on_hand").cast("double") * COVER_DAYS, units.cast("double")).alias("cover_days"),
    )


STOCK_COVER_DAYS_SQL = """
WITH v AS (SELECT DISTINCT * FROM stock_counts WHERE quantity >= 0),
o AS (SELECT store_id, product_id, arg_max(quantity, (counted_at, count_id)) AS on_hand FROM v GROUP BY 1, 2),
l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT h.store_id, l.product_id, sum(l.quantity) AS u
      FROM l JOIN order_headers h ON l.order_id = h.order_id
      WHERE h.order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY 1, 2)
SELECT o.store_id, o.product_id, o.on_hand, CAST(coalesce(s.u, 0) AS BIGINT) AS units_sold_90d,
       CAST(o.on_hand AS DOUBLE) * 90 / nullif(CAST(coalesce(s.u, 0) AS DOUBLE), 0) AS cover_days
FROM o LEFT JOIN s ON o.store_id = s.store_id AND o.product_id = s.product_id
"""


def product_never_sold(spark: SparkSession, location: str) -> DataFrame:
    """Products on no order line, with their category and latest stock summed across stores."""
    src = Source(spark, location)
    # Distinct sold ids, combined map-side: the anti-join never carries every line.
    sold = src["order_lines"].select("product_id").distinct()
    unsold = src["products"].join(sold, "product_id", "left_anti")
    stock = latest_counts(src).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("on_hand"))
    return (
        unsold.join(product_names(src).select("product_id", "category_name"), "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            trim_space("product_name").alias("product_name"),
            F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
            "on_hand",
        )
    )


PRODUCT_NEVER_SOLD_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM stock_counts WHERE quantity >= 0),
o AS (SELECT store_id, product_id, arg_max(quantity, (counted_at, count_id)) AS q FROM v GROUP BY 1, 2),
s AS (SELECT product_id, CAST(sum(q) AS BIGINT) AS on_hand FROM o GROUP BY 1)
SELECT p.product_id, regexp_replace(p.product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_name,
       coalesce(c.category_name, 'Unknown') AS category_name, s.on_hand
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id LEFT JOIN s ON p.product_id = s.product_id
WHERE p.product_id NOT IN (SELECT product_id FROM order_lines)
"""
