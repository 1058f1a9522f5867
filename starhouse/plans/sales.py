"""Sales measures by store, time and relationship.

Every job here starts from distinct order lines (copies dropped) with their net
amount, rolls them up to the order where it can, and only then joins headers
and dictionaries, so joins and shuffles carry one row per order instead of one
per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL, ratio, total
from starhouse.operators.measures import filtered_sum, period_to_date, prior_period, share_of_total
from starhouse.plans.base import distinct_lines, month_grid, order_rollup, orders_with_header, product_names
from starhouse.sources.catalog import Source


def store_year_revenue(src: Source, keep_orphans: bool = True) -> DataFrame:
    """Lines, orders, net revenue and average order value per store and order year."""
    headers = src["order_headers"].select(
        "order_id", "store_id", F.year("order_date").alias("order_year")
    )
    orders = order_rollup(src).join(headers, "order_id", "left" if keep_orphans else "inner")
    by_group = orders.groupBy("store_id", "order_year").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        total("net_amount").alias("net_revenue"),
    )
    stores = src["stores"].select("store_id", "store_name")
    return by_group.join(stores, "store_id", "left").select(
        "store_id",
        "order_year",
        "store_name",
        "line_count",
        "order_count",
        "net_revenue",
        ratio("net_revenue", "order_count").alias("avg_order_value"),
    )


def net_revenue_by_store_year(spark: SparkSession, location: str) -> DataFrame:
    """Flagship: net revenue, lines, orders and average order value by store and order year.

    Lines without a header fall in the row with null store and year, so the
    totals over all rows equal the totals over all lines.
    """
    return store_year_revenue(Source(spark, location))


NET_REVENUE_BY_STORE_YEAR_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (
  SELECT h.store_id, year(h.order_date) AS order_year, l.order_id,
         l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
  FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id
)
SELECT x.store_id, CAST(x.order_year AS INT) AS order_year, s.store_name,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT x.order_id) AS BIGINT) AS order_count,
       CAST(sum(x.net) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(x.net) AS DOUBLE) / count(DISTINCT x.order_id) AS avg_order_value
FROM x LEFT JOIN stores s ON x.store_id = s.store_id
GROUP BY x.store_id, x.order_year, s.store_name
"""


def revenue_by_ship_month(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue by month of shipment: the ship-date relationship instead of the order date.

    Lines whose header has no shipped date, and lines without a header, land in
    one row with null year and month, so all rows add up to the total revenue.
    """
    src = Source(spark, location)
    orders = orders_with_header(src, ["shipped_date"], how="left")
    return orders.groupBy(
        F.year("shipped_date").alias("ship_year"), F.month("shipped_date").alias("ship_month")
    ).agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        total("net_amount").alias("net_revenue"),
    )


REVENUE_BY_SHIP_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year(h.shipped_date) AS INT) AS ship_year, CAST(month(h.shipped_date) AS INT) AS ship_month,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS DECIMAL(38,4)) AS net_revenue
FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id
GROUP BY 1, 2
"""


def revenue_by_customer_vs_store_state(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue by state through two relationships: customer's home state and store's state.

    Orders are rolled up by customer and by store before the dimension joins,
    so a hot key (the walk-in account, a busy store) is pre-aggregated map-side
    and the joins carry one row per customer or store.
    """
    from starhouse.functions.text import trim_space

    src = Source(spark, location)
    orders = orders_with_header(src, ["customer_id", "store_id"])
    by_customer = orders.groupBy("customer_id").agg(F.sum("net_amount").alias("rev"))
    shoppers = src["shoppers"].select("customer_id", trim_space("state").alias("state"))
    customer_side = (
        by_customer.join(shoppers, "customer_id", "left")
        .groupBy(F.coalesce("state", F.lit("Unknown")).alias("state"))
        .agg(total("rev").alias("revenue_by_customer_state"))
    )
    by_store = orders.groupBy("store_id").agg(F.sum("net_amount").alias("rev"))
    store_side = (
        by_store.join(src["stores"].select("store_id", "state"), "store_id", "left")
        .groupBy(F.coalesce("state", F.lit("Unknown")).alias("state"))
        .agg(total("rev").alias("revenue_by_store_state"))
    )
    zero = F.lit(0).cast(TOTAL)
    return customer_side.join(store_side, "state", "full").select(
        "state",
        F.coalesce("revenue_by_customer_state", zero).alias("revenue_by_customer_state"),
        F.coalesce("revenue_by_store_state", zero).alias("revenue_by_store_state"),
    )


REVENUE_BY_CUSTOMER_VS_STORE_STATE_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT h.customer_id, h.store_id, l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id),
c AS (SELECT coalesce(regexp_replace(s.state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 'Unknown') AS state, sum(net) AS rev
      FROM x LEFT JOIN shoppers s ON x.customer_id = s.customer_id GROUP BY 1),
st AS (SELECT coalesce(s.state, 'Unknown') AS state, sum(net) AS rev
       FROM x LEFT JOIN stores s ON x.store_id = s.store_id GROUP BY 1)
SELECT coalesce(c.state, st.state) AS state,
       CAST(coalesce(c.rev, 0) AS DECIMAL(38,4)) AS revenue_by_customer_state,
       CAST(coalesce(st.rev, 0) AS DECIMAL(38,4)) AS revenue_by_store_state
FROM c FULL JOIN st ON c.state = st.state
"""


def store_month_sales_and_stock(spark: SparkSession, location: str) -> DataFrame:
    """Sales and stock-count measures side by side per store and month.

    Each fact is aggregated on its own to (store, year, month) and only the
    small results are joined, so neither fact's rows multiply the other's.
    """
    src = Source(spark, location)
    orders = orders_with_header(src, ["store_id", "order_date"])
    sales_side = orders.groupBy(
        "store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(total("net_amount").alias("net_revenue"), F.sum("units").cast("bigint").alias("units_sold"))
    counts = (
        src["stock_counts"]
        .dropDuplicates(["count_id"])
        .where(F.col("quantity").isNotNull() & (F.col("quantity") >= 0))
    )
    stock_side = counts.groupBy(
        "store_id", F.year("counted_at").alias("year"), F.month("counted_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("counts_taken"),
        F.sum("quantity").cast("bigint").alias("units_counted"),
    )
    keys = ["store_id", "year", "month"]
    cond = [sales_side[k].eqNullSafe(stock_side[k]) for k in keys]
    return sales_side.join(stock_side, cond, "full").select(
        *[F.coalesce(sales_side[k], stock_side[k]).alias(k) for k in keys],
        "net_revenue",
        "units_sold",
        "counts_taken",
        "units_counted",
    )


STORE_MONTH_SALES_AND_STOCK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT h.store_id, year(h.order_date) AS y, month(h.order_date) AS m,
             sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS net, sum(l.quantity) AS units
      FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2, 3),
c AS (SELECT store_id, year(counted_at) AS y, month(counted_at) AS m, count(*) AS n, sum(quantity) AS q
      FROM (SELECT DISTINCT * FROM stock_counts) WHERE quantity >= 0 GROUP BY 1, 2, 3)
SELECT coalesce(s.store_id, c.store_id) AS store_id, CAST(coalesce(s.y, c.y) AS INT) AS year,
       CAST(coalesce(s.m, c.m) AS INT) AS month,
       CAST(s.net AS DECIMAL(38,4)) AS net_revenue, CAST(s.units AS BIGINT) AS units_sold,
       CAST(c.n AS BIGINT) AS counts_taken, CAST(c.q AS BIGINT) AS units_counted
FROM s FULL JOIN c ON s.store_id = c.store_id AND s.y = c.y AND s.m = c.m
"""


def rejected_revenue_beside_net(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of completed and of rejected orders next to all revenue, by store and year.

    The status filters live inside the aggregates (conditional sums), so they
    narrow one measure without touching the others.
    """
    src = Source(spark, location)
    orders = orders_with_header(src, ["store_id", "order_date", "order_status"])
    out = orders.groupBy("store_id", F.year("order_date").alias("order_year")).agg(
        total("net_amount").alias("net_revenue"),
        filtered_sum("net_amount", F.col("order_status") == 4).cast(TOTAL).alias("completed_revenue"),
        filtered_sum("net_amount", F.col("order_status") == 3).cast(TOTAL).alias("rejected_revenue"),
    )
    return out.withColumn("rejected_share", ratio("rejected_revenue", "net_revenue"))


REJECTED_REVENUE_BESIDE_NET_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT h.store_id, year(h.order_date) AS y, h.order_status,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id),
g AS (SELECT store_id, CAST(y AS INT) AS order_year,
             CAST(sum(net) AS DECIMAL(38,4)) AS net_revenue,
             CAST(sum(net) FILTER (WHERE order_status = 4) AS DECIMAL(38,4)) AS completed_revenue,
             CAST(sum(net) FILTER (WHERE order_status = 3) AS DECIMAL(38,4)) AS rejected_revenue
      FROM x GROUP BY 1, 2)
SELECT *, CAST(rejected_revenue AS DOUBLE) / nullif(CAST(net_revenue AS DOUBLE), 0) AS rejected_share FROM g
"""


def brand_share_within_category(spark: SparkSession, location: str) -> DataFrame:
    """Each brand's share of net revenue within its product category.

    Lines are rolled up per product before the product join; the share is a
    window over the already tiny (category, brand) result.
    """
    src = Source(spark, location)
    by_product = distinct_lines(src).groupBy("product_id").agg(F.sum("net_amount").alias("rev"))
    named = by_product.join(product_names(src), "product_id", "left").select(
        F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
        F.coalesce("brand_name", F.lit("Unknown")).alias("brand_name"),
        "rev",
    )
    by_brand = named.groupBy("category_name", "brand_name").agg(total("rev").alias("net_revenue"))
    return share_of_total(by_brand, "net_revenue", ["category_name"], "category_revenue", "share_of_category")


BRAND_SHARE_WITHIN_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT coalesce(c.category_name, 'Unknown') AS category_name, coalesce(b.brand_name, 'Unknown') AS brand_name,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l LEFT JOIN products p ON l.product_id = p.product_id
      LEFT JOIN brands b ON p.brand_id = b.brand_id
      LEFT JOIN categories c ON p.category_id = c.category_id),
g AS (SELECT category_name, brand_name, sum(net) AS net_revenue FROM x GROUP BY 1, 2)
SELECT category_name, brand_name, CAST(net_revenue AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY category_name) AS DECIMAL(38,4)) AS category_revenue,
       CAST(net_revenue AS DOUBLE) / nullif(CAST(sum(net_revenue) OVER (PARTITION BY category_name) AS DOUBLE), 0)
         AS share_of_category
FROM g
"""


def _store_month_revenue(src: Source) -> DataFrame:
    orders = orders_with_header(src, ["store_id", "order_date"])
    return orders.groupBy(
        "store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum("net_amount").alias("month_revenue"))


def revenue_year_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Year-to-date net revenue per store for every month of 2017-2024, empty months included.

    Months come from a calendar grid, not from the data, so a month without
    sales still has a row and ``lag``-free running sums never skip a month.
    """
    src = Source(spark, location)
    grid = month_grid(src["stores"].select("store_id"), "2017-01-01", "2024-12-01")
    monthly = grid.join(_store_month_revenue(src), ["store_id", "year", "month"], "left").select(
        "store_id", "year", "month", F.col("month_revenue").cast(TOTAL).alias("month_revenue")
    )
    return period_to_date(monthly, "month_revenue", ["store_id", "year"], ["month"], "ytd_revenue")


REVENUE_YEAR_TO_DATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT h.store_id, year(h.order_date) AS y, month(h.order_date) AS mo,
             sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev
      FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2, 3),
g AS (SELECT s.store_id, y.y, mo.mo FROM stores s, range(2017, 2025) y(y), range(1, 13) mo(mo))
SELECT g.store_id, CAST(g.y AS INT) AS year, CAST(g.mo AS INT) AS month,
       CAST(m.rev AS DECIMAL(38,4)) AS month_revenue,
       CAST(sum(m.rev) OVER (PARTITION BY g.store_id, g.y ORDER BY g.mo
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_revenue
FROM g LEFT JOIN m ON g.store_id = m.store_id AND g.y = m.y AND g.mo = m.mo
"""


def revenue_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Monthly net revenue against the same month a year earlier, with change and growth.

    The 96-month grid guarantees ``lag(12)`` lands on the same month of the
    previous year even when months are empty.
    """
    src = Source(spark, location)
    monthly = _store_month_revenue(src).groupBy("year", "month").agg(
        F.sum("month_revenue").alias("revenue")
    )
    grid = month_grid(src.spark.range(1).select(), "2017-01-01", "2024-12-01")
    series = grid.join(monthly, ["year", "month"], "left").select(
        "year", "month", F.col("revenue").cast(TOTAL).alias("revenue")
    )
    # 96 grid rows: the window over the whole series is a few rows by construction.
    return prior_period(series, "revenue", ["year", "month"], 12, prior_col="prior_year_revenue")


REVENUE_YEAR_OVER_YEAR_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT year(h.order_date) AS y, month(h.order_date) AS mo,
             sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev
      FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2),
g AS (SELECT y.y, mo.mo FROM range(2017, 2025) y(y), range(1, 13) mo(mo)),
s AS (SELECT g.y, g.mo, m.rev, p.rev AS prev
      FROM g LEFT JOIN m ON g.y = m.y AND g.mo = m.mo
      LEFT JOIN m p ON p.y = g.y - 1 AND p.mo = g.mo)
SELECT CAST(y AS INT) AS year, CAST(mo AS INT) AS month, CAST(rev AS DECIMAL(38,4)) AS revenue,
       CAST(prev AS DECIMAL(38,4)) AS prior_year_revenue, CAST(rev - prev AS DECIMAL(38,4)) AS change,
       CAST(rev - prev AS DOUBLE) / nullif(CAST(prev AS DOUBLE), 0) AS growth_rate
FROM s
"""


def daily_revenue_moving_average(spark: SparkSession, location: str) -> DataFrame:
    """Daily net revenue per store over every day of 2017-2024, with a trailing 28-day mean.

    The store × day grid is generated from the calendar range; the window is
    per store and bounded to 28 rows, so no partition grows with the data.
    """
    from pyspark.sql import Window

    src = Source(spark, location)
    orders = orders_with_header(src, ["store_id", "order_date"])
    daily = orders.groupBy("store_id", F.col("order_date").alias("date")).agg(
        F.sum("net_amount").alias("rev")
    )
    days = F.sequence(F.lit("2017-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    grid = src["stores"].select("store_id").withColumn("date", F.explode(days))
    filled = grid.join(daily, ["store_id", "date"], "left").withColumn(
        "revenue", F.coalesce(F.col("rev"), F.lit(0)).cast(TOTAL)
    )
    trailing = Window.partitionBy("store_id").orderBy("date").rowsBetween(-27, Window.currentRow)
    return filled.select(
        "store_id",
        "date",
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(trailing).alias("avg_28d"),
    )


DAILY_REVENUE_MOVING_AVERAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT h.store_id, h.order_date AS date, sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev
      FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2),
g AS (SELECT s.store_id, CAST(t.date AS DATE) AS date
      FROM stores s, range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(date)),
f AS (SELECT g.store_id, g.date, CAST(coalesce(d.rev, 0) AS DECIMAL(38,4)) AS revenue
      FROM g LEFT JOIN d ON g.store_id = d.store_id AND g.date = d.date)
SELECT store_id, date, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id ORDER BY date
           ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_28d
FROM f
"""


def discount_effect_by_category(spark: SparkSession, location: str) -> DataFrame:
    """How much discounting costs per product category and order year.

    Lines meet their header at line grain (the year is per order, the category
    per product); the result is rolled up per product and year before the
    product dimension joins in.
    """
    from starhouse.functions.amounts import TOTAL_2, gross_amount

    src = Source(spark, location)
    lines = distinct_lines(src).join(
        src["order_headers"].select("order_id", F.year("order_date").alias("order_year")), "order_id"
    )
    by_product = lines.groupBy("product_id", "order_year").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.coalesce(F.col("discount"), F.lit(0)) > 0).alias("discounted_lines"),
        F.sum(gross_amount()).alias("gross"),
        F.sum("net_amount").alias("net"),
    )
    named = by_product.join(product_names(src).select("product_id", "category_name"), "product_id", "left")
    out = named.groupBy(
        F.coalesce("category_name", F.lit("Unknown")).alias("category_name"), "order_year"
    ).agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("discounted_lines").cast("bigint").alias("discounted_lines"),
        F.sum("gross").cast(TOTAL_2).alias("gross_revenue"),
        total("net").alias("net_revenue"),
    )
    return out.withColumn(
        "discount_amount", (F.col("gross_revenue") - F.col("net_revenue")).cast(TOTAL)
    ).withColumn("discount_rate", ratio("discount_amount", "gross_revenue"))


DISCOUNT_EFFECT_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT coalesce(c.category_name, 'Unknown') AS category_name, year(h.order_date) AS y,
             coalesce(l.discount, 0) AS d, l.quantity * l.list_price AS gross,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id
      LEFT JOIN products p ON l.product_id = p.product_id
      LEFT JOIN categories c ON p.category_id = c.category_id)
SELECT category_name, CAST(y AS INT) AS order_year, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS discounted_lines,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross_revenue, CAST(sum(net) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(gross) - sum(net) AS DECIMAL(38,4)) AS discount_amount,
       CAST(sum(gross) - sum(net) AS DOUBLE) / nullif(CAST(sum(gross) AS DOUBLE), 0) AS discount_rate
FROM x GROUP BY 1, 2
"""


def late_shipment_rate_by_store_month(spark: SparkSession, location: str) -> DataFrame:
    """Share of completed, shipped orders that left after their required date, per store and month."""
    h = Source(spark, location)["order_headers"].where(
        (F.col("order_status") == 4) & F.col("shipped_date").isNotNull() & F.col("required_date").isNotNull()
    )
    out = h.groupBy(
        "store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late_orders"),
    )
    return out.withColumn("late_rate", ratio("late_orders", "shipped_orders"))


LATE_SHIPMENT_RATE_BY_STORE_MONTH_SQL = """
SELECT store_id, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS shipped_orders,
       CAST(count(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE shipped_date > required_date) AS DOUBLE) / count(*) AS late_rate
FROM order_headers
WHERE order_status = 4 AND shipped_date IS NOT NULL AND required_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def order_backlog_month_end(spark: SparkSession, location: str) -> DataFrame:
    """Open, unshipped orders and their value at each month end per store (a snapshot measure).

    Each order becomes two events: +1 (and +value) at the first month end it
    is open, −1 at the first month end it is no longer open. A running sum of
    the events per store over the month grid gives the backlog, with work
    linear in the number of orders however long an order stays open.
    """
    from pyspark.sql import Window

    from starhouse.functions.dates import month_index

    first, last = "2017-01-01", "2024-12-01"
    lo = 2017 * 12
    hi = 2024 * 12 + 11
    src = Source(spark, location)
    orders = (
        src["order_headers"]
        .where(F.col("order_status").isin(1, 2, 4))
        .select("order_id", "store_id", "order_date", "shipped_date")
        .join(order_rollup(src).select("order_id", "net_amount"), "order_id", "left")
        .withColumn("value", F.coalesce("net_amount", F.lit(0)))
        .withColumn("open_m", month_index("order_date"))
        .withColumn("close_m", month_index("shipped_date"))
        .where(F.col("close_m").isNull() | (F.col("close_m") > F.col("open_m")))
    )
    events = orders.select(
        "store_id",
        F.explode(
            F.array(
                F.struct(F.greatest("open_m", F.lit(lo)).alias("m"), F.lit(1).alias("n"), F.col("value").alias("v")),
                F.struct(F.when(F.col("close_m").isNotNull(), F.greatest("close_m", F.lit(lo))).alias("m"), F.lit(-1).alias("n"), (-F.col("value")).alias("v")),
            )
        ).alias("e"),
    ).where(F.col("e.m").isNotNull() & (F.col("e.m") <= hi))
    per_month = events.groupBy("store_id", F.col("e.m").alias("m")).agg(
        F.sum("e.n").alias("dn"), F.sum("e.v").alias("dv")
    )
    grid = month_grid(per_month.select("store_id").distinct(), first, last).withColumn(
        "m", F.col("year") * 12 + F.col("month") - 1
    )
    running = Window.partitionBy("store_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_month, ["store_id", "m"], "left").select(
        "store_id",
        F.last_day(F.make_date("year", "month", F.lit(1))).alias("month_end"),
        F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("bigint").alias("open_orders"),
        F.sum(F.coalesce("dv", F.lit(0))).over(running).cast(TOTAL).alias("open_value"),
    )
    return filled.where(F.col("open_orders") > 0)


ORDER_BACKLOG_MONTH_END_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(quantity * list_price * (1 - coalesce(discount, 0))) AS val FROM l GROUP BY 1),
o AS (SELECT h.order_id, h.store_id, h.order_date, h.shipped_date, coalesce(v.val, 0) AS val
      FROM order_headers h LEFT JOIN v ON h.order_id = v.order_id WHERE h.order_status IN (1, 2, 4)),
me AS (SELECT CAST(last_day(CAST(t.d AS DATE)) AS DATE) AS month_end
       FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d))
SELECT o.store_id, me.month_end, CAST(count(*) AS BIGINT) AS open_orders, CAST(sum(o.val) AS DECIMAL(38,4)) AS open_value
FROM me JOIN o ON o.order_date <= me.month_end AND (o.shipped_date IS NULL OR o.shipped_date > me.month_end)
GROUP BY 1, 2
"""


def presented_store_year_report(spark: SparkSession, location: str) -> DataFrame:
    """The store-year revenue report ready to print: display names, formatted numbers, store id hidden."""
    from starhouse.operators.presentation import Display, present

    report = store_year_revenue(Source(spark, location))
    return present(
        report,
        {
            "order_year": Display("Year"),
            "store_name": Display("Store"),
            "line_count": Display("Lines", decimals=0),
            "order_count": Display("Orders", decimals=0),
            "net_revenue": Display("Net revenue", decimals=2),
            "avg_order_value": Display("Average order value", decimals=2),
        },
        hide=("store_id",),
        as_text=True,
    )


PRESENTED_STORE_YEAR_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (
  SELECT h.store_id, year(h.order_date) AS order_year, l.order_id,
         l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
  FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id
),
g AS (
  SELECT x.store_id, CAST(x.order_year AS INT) AS y, s.store_name, count(*) AS n, count(DISTINCT x.order_id) AS o,
         CAST(sum(x.net) AS DECIMAL(38,4)) AS rev
  FROM x LEFT JOIN stores s ON x.store_id = s.store_id GROUP BY x.store_id, x.order_year, s.store_name
)
SELECT y AS "Year", store_name AS "Store", format('{:,}', n) AS "Lines", format('{:,}', o) AS "Orders",
       format('{:,.2f}', CAST(rev AS DOUBLE)) AS "Net revenue",
       format('{:,.2f}', CAST(rev AS DOUBLE) / o) AS "Average order value"
FROM g
"""


def store_sales_since_opening(spark: SparkSession, location: str) -> DataFrame:
    """Monthly net revenue and orders of each store by months since it opened, to compare ramp-ups.

    Orders are rolled up per store and month first; the store list (one row
    per store) then supplies the opening month; orders of store ids not in the
    list have no opening date and are left out. Months before opening, from
    orders keyed against a store before its recorded opening, are kept with a
    negative offset so no revenue is hidden.
    """
    from starhouse.functions.dates import month_index

    src = Source(spark, location)
    orders = orders_with_header(src, ["store_id", "order_date"])
    monthly = orders.groupBy("store_id", month_index("order_date").alias("m")).agg(
        F.count(F.lit(1)).alias("order_count"), total("net_amount").alias("net_revenue")
    )
    stores = src["stores"].select("store_id", "store_name", month_index("opened_on").alias("open_m"))
    return monthly.join(stores, "store_id").select(
        "store_id",
        "store_name",
        (F.col("m") - F.col("open_m")).cast("int").alias("months_since_opening"),
        "order_count",
        "net_revenue",
    )


STORE_SALES_SINCE_OPENING_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT h.store_id, year(h.order_date) * 12 + month(h.order_date) - 1 AS m, l.order_id,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id)
SELECT x.store_id, s.store_name,
       CAST(x.m - (year(s.opened_on) * 12 + month(s.opened_on) - 1) AS INT) AS months_since_opening,
       CAST(count(DISTINCT x.order_id) AS BIGINT) AS order_count, CAST(sum(x.net) AS DECIMAL(38,4)) AS net_revenue
FROM x JOIN stores s ON x.store_id = s.store_id
GROUP BY x.store_id, s.store_name, x.m, s.opened_on
"""
