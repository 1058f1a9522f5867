"""Report datasets: drill-down totals, cross-tabs, top lists, Pareto classes, team totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL, total
from starhouse.functions.text import trim_space
from starhouse.operators.hierarchy import ancestor_pairs
from starhouse.operators.ranking import global_rank, top_n
from starhouse.plans.base import distinct_lines, orders_with_header, product_names
from starhouse.sources.catalog import Source


def revenue_rollup_state_city_store(spark: SparkSession, location: str) -> DataFrame:
    """Drill-down revenue from state to city to store, with subtotals and a grand total.

    The rollup runs over order-grain rows, so every level's order count is a
    fresh count of the orders in that group, never a sum of lower levels.
    """
    src = Source(spark, location)
    orders = orders_with_header(src, ["store_id"])
    stores = src["stores"].select("store_id", "state", "city", "store_name")
    unknown = F.lit("Unknown")
    placed = orders.join(stores, "store_id", "left").select(
        F.coalesce("state", unknown).alias("state"),
        F.coalesce("city", unknown).alias("city"),
        F.coalesce("store_name", unknown).alias("store_name"),
        "order_id",
        "line_count",
        "net_amount",
    )
    g = F.grouping_id()
    out = placed.rollup("state", "city", "store_name").agg(
        g.alias("_g"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.count("order_id").alias("order_count"),
        total("net_amount").alias("net_revenue"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return out.select("state", "city", "store_name", level.cast("int").alias("level"),
                      "line_count", "order_count", "net_revenue")


REVENUE_ROLLUP_STATE_CITY_STORE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT coalesce(s.state, 'Unknown') AS state, coalesce(s.city, 'Unknown') AS city,
             coalesce(s.store_name, 'Unknown') AS store_name, l.order_id,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id LEFT JOIN stores s ON h.store_id = s.store_id)
SELECT state, city, store_name,
       CAST(CASE grouping_id(state, city, store_name) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INT) AS level,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(net) AS DECIMAL(38,4)) AS net_revenue
FROM x GROUP BY ROLLUP (state, city, store_name)
"""

MATRIX_YEARS = list(range(2017, 2025))


def revenue_matrix_category_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue with product categories down and order years 2017-2024 across.

    Lines are reduced to (product, year) before the category join; the pivot
    lists its year values explicitly, so Spark needs no extra pass to find them.
    """
    src = Source(spark, location)
    lines = distinct_lines(src).join(
        src["order_headers"].select("order_id", F.year("order_date").alias("order_year")), "order_id"
    )
    by_product = lines.groupBy("product_id", "order_year").agg(F.sum("net_amount").alias("rev"))
    named = by_product.join(product_names(src).select("product_id", "category_name"), "product_id", "left")
    named = named.withColumn("category_name", F.coalesce("category_name", F.lit("Unknown")))
    wide = named.groupBy("category_name").pivot("order_year", MATRIX_YEARS).agg(total("rev"))
    return wide.select("category_name", *[F.col(str(y)).cast(TOTAL).alias(f"y{y}") for y in MATRIX_YEARS])


REVENUE_MATRIX_CATEGORY_BY_YEAR_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT coalesce(c.category_name, 'Unknown') AS category_name, year(h.order_date) AS y,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id
      LEFT JOIN products p ON l.product_id = p.product_id LEFT JOIN categories c ON p.category_id = c.category_id)
SELECT category_name,
""" + ",\n".join(
    f"       CAST(sum(net) FILTER (WHERE y = {y}) AS DECIMAL(38,4)) AS y{y}" for y in MATRIX_YEARS
) + """
FROM x GROUP BY category_name
"""


def top_products_per_store(spark: SparkSession, location: str) -> DataFrame:
    """The five products with the highest net revenue in each store, ties by product id.

    Lines are aggregated to (store, product) first; the ranking window then
    holds at most one row per product a store sold.
    """
    src = Source(spark, location)
    lines = distinct_lines(src).join(src["order_headers"].select("order_id", "store_id"), "order_id")
    by_product = lines.groupBy("store_id", "product_id").agg(
        total("net_amount").alias("net_revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    best = top_n(
        by_product, 5, [F.desc("net_revenue"), F.asc("product_id")], within=["store_id"], salt="product_id"
    )
    names = src["products"].select("product_id", trim_space("product_name").alias("product_name"))
    return best.join(names, "product_id", "left").select(
        "store_id", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "net_revenue", "units"
    )


TOP_PRODUCTS_PER_STORE_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT h.store_id, l.product_id,
             sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev, sum(l.quantity) AS units
      FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rev DESC, product_id) AS rk FROM g)
SELECT r.store_id, CAST(r.rk AS INT) AS rank, r.product_id,
       regexp_replace(p.product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_name,
       CAST(r.rev AS DECIMAL(38,4)) AS net_revenue, CAST(r.units AS BIGINT) AS units
FROM r LEFT JOIN products p ON r.product_id = p.product_id WHERE r.rk <= 5
"""


def top_staff_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The ten staff with the highest net revenue across the chain, ties by staff id."""
    src = Source(spark, location)
    orders = orders_with_header(src, ["staff_id"]).where(F.col("staff_id").isNotNull())
    by_staff = orders.groupBy("staff_id").agg(
        total("net_amount").alias("net_revenue"), F.count("order_id").alias("order_count")
    )
    best = top_n(by_staff, 10, [F.desc("net_revenue"), F.asc("staff_id")])
    staff = src["staff_members"].select(
        "staff_id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"), "store_id"
    )
    return best.join(staff, "staff_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "staff_id", "full_name", "store_id", "net_revenue", "order_count"
    )


TOP_STAFF_BY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT h.staff_id, sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev,
             count(DISTINCT l.order_id) AS n
      FROM l JOIN order_headers h ON l.order_id = h.order_id WHERE h.staff_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, staff_id) AS rk FROM g)
SELECT CAST(r.rk AS INT) AS rank, r.staff_id, s.first_name || ' ' || s.last_name AS full_name, s.store_id,
       CAST(r.rev AS DECIMAL(38,4)) AS net_revenue, CAST(r.n AS BIGINT) AS order_count
FROM r LEFT JOIN staff_members s ON r.staff_id = s.staff_id WHERE r.rk <= 10
"""


def abc_product_classification(spark: SparkSession, location: str) -> DataFrame:
    """Pareto classes of sold products: A up to 80% of cumulative net revenue, B up to 95%, C after.

    The cumulative share needs a rank over every product; ``global_rank``
    computes it range by range instead of in one task.
    """
    src = Source(spark, location)
    by_product = distinct_lines(src).groupBy("product_id").agg(total("net_amount").alias("net_revenue"))
    ranked = global_rank(
        by_product, [F.desc("net_revenue"), F.asc("product_id")], "net_revenue",
        running_col="_running", total_col="_total",
    )
    share = F.try_divide(F.col("_running").cast("double"), F.col("_total").cast("double"))
    return ranked.select(
        "product_id",
        "net_revenue",
        F.col("rank").cast("int").alias("rank"),
        share.alias("cumulative_share"),
        F.when(share <= 0.8, "A").when(share <= 0.95, "B").otherwise("C").alias("abc_class"),
    )


ABC_PRODUCT_CLASSIFICATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT product_id, CAST(sum(quantity * list_price * (1 - coalesce(discount, 0))) AS DECIMAL(38,4)) AS rev
      FROM l GROUP BY 1),
r AS (SELECT product_id, rev, row_number() OVER (ORDER BY rev DESC, product_id) AS rk,
             CAST(sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST(sum(rev) OVER () AS DOUBLE) AS share
      FROM g)
SELECT product_id, rev AS net_revenue, CAST(rk AS INT) AS rank, share AS cumulative_share,
       CASE WHEN share <= 0.8 THEN 'A' WHEN share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def staff_revenue_hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue of each staff member and of everyone below them in the management tree.

    Revenue is first totalled per staff id (a small table), then spread up the
    (member, ancestor) pairs of the hierarchy; revenue of ids that are not
    staff members is credited to nobody.
    """
    src = Source(spark, location)
    staff = src["staff_members"].select("staff_id", "manager_id")
    own = (
        orders_with_header(src, ["staff_id"])
        .where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.sum("net_amount").alias("own"))
    )
    members = staff.join(own, "staff_id", "left").select(
        "staff_id", F.coalesce("own", F.lit(0)).cast(TOTAL).alias("own_revenue")
    )
    pairs = ancestor_pairs(staff, "staff_id", "manager_id").where("ancestor_is_member and ancestor <> node")
    below = (
        pairs.join(members.withColumnRenamed("staff_id", "node"), "node")
        .groupBy(F.col("ancestor").alias("staff_id"))
        .agg(F.count(F.lit(1)).alias("team_size"), F.sum("own_revenue").alias("team_own"))
    )
    return members.join(below, "staff_id", "left").select(
        "staff_id",
        "own_revenue",
        F.coalesce("team_size", F.lit(0)).cast("bigint").alias("team_size"),
        (F.col("own_revenue") + F.coalesce("team_own", F.lit(0))).cast(TOTAL).alias("team_revenue"),
    )


STAFF_REVENUE_HIERARCHY_ROLLUP_SQL = """
WITH RECURSIVE up(node, anc, path) AS (
  SELECT staff_id, manager_id, [staff_id] FROM staff_members WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT up.node, m.manager_id, list_append(up.path, up.anc)
  FROM up JOIN staff_members m ON up.anc = m.staff_id
  WHERE m.manager_id IS NOT NULL AND NOT list_contains(list_append(up.path, up.anc), m.manager_id)
),
l AS (SELECT DISTINCT * FROM order_lines),
own AS (SELECT h.staff_id, sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS rev
        FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1),
m AS (SELECT s.staff_id, coalesce(own.rev, 0) AS rev FROM staff_members s LEFT JOIN own ON s.staff_id = own.staff_id),
t AS (SELECT up.anc AS staff_id, count(*) AS n, sum(m.rev) AS rev
      FROM (SELECT DISTINCT node, anc FROM up) up JOIN m ON up.node = m.staff_id GROUP BY 1)
SELECT m.staff_id, CAST(m.rev AS DECIMAL(38,4)) AS own_revenue, CAST(coalesce(t.n, 0) AS BIGINT) AS team_size,
       CAST(m.rev + coalesce(t.rev, 0) AS DECIMAL(38,4)) AS team_revenue
FROM m LEFT JOIN t ON m.staff_id = t.staff_id
"""
