"""Customer analytics: RFM scores, cohorts, new versus returning, purchase gaps,
running distinct counts, store overlap, basket pairs and duplicate records.

The walk-in account holds a large share of orders. Every per-customer step
here either aggregates (combined map-side before the shuffle) or works on data
already reduced to one row per customer and month, so that account never
makes one task hold its raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL, ratio
from starhouse.functions.dates import month_index
from starhouse.functions.text import clean_text, match_key, trim_space
from starhouse.operators.graph import connected_components
from starhouse.operators.measures import distinct_by_level
from starhouse.operators.ranking import global_rank
from starhouse.operators.scalars import attach_scalars
from starhouse.plans.base import month_grid, order_rollup
from starhouse.sources.catalog import Source
from starhouse.sources.store import publish_together, read_published
from starhouse.sources.workspace import materialize, run_folder

WALK_IN_CUSTOMER = 1
RFM_AS_OF = "2024-12-31"


def _customer_orders(src: Source) -> DataFrame:
    """Headers with a customer: order_id, customer_id, order_date, month index."""
    return (
        src["order_headers"]
        .where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", "order_date", month_index("order_date").alias("m"))
    )


def _first_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.min("m").alias("first_m"))


def _index_to_date(m: str) -> F.Column:
    return F.make_date((F.col(m) / 12).cast("int"), (F.col(m) % 12 + 1).cast("int"), F.lit(1))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every known customer at the end of 2024.

    Scores are ceil(5 × position / n) over three global orderings; each
    ordering is ranked range by range, never in a single task.
    """
    src = Source(spark, location)
    orders = (
        src["order_headers"]
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER))
        .select("order_id", "customer_id", "order_date")
        .join(order_rollup(src).select("order_id", "net_amount"), "order_id", "left")
    )
    per_customer = (
        orders.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(TOTAL).alias("monetary"),
        )
        .join(src["shoppers"].select("customer_id"), "customer_id", "left_semi")
        .withColumn("recency_days", F.datediff(F.lit(RFM_AS_OF).cast("date"), "last_order"))
        .drop("last_order")
        .withColumn("_one", F.lit(1))
    )

    def score(df: DataFrame, order: list, name: str) -> DataFrame:
        ranked = global_rank(df, order, "_one", rank_col="_pos", running_col="_run", total_col="_n")
        return ranked.withColumn(name, F.ceil(F.col("_pos") * 5 / F.col("_n")).cast("int")).drop(
            "_pos", "_run", "_n"
        )

    scored = score(per_customer, [F.desc("recency_days"), F.asc("customer_id")], "r_score")
    scored = score(scored, [F.asc("frequency"), F.asc("customer_id")], "f_score")
    scored = score(scored, [F.asc("monetary"), F.asc("customer_id")], "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm"),
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(quantity * list_price * (1 - coalesce(discount, 0))) AS val FROM l GROUP BY 1),
c AS (SELECT h.customer_id, max(h.order_date) AS last_order, count(*) AS frequency,
             CAST(coalesce(sum(v.val), 0) AS DECIMAL(38,4)) AS monetary
      FROM order_headers h LEFT JOIN v ON h.order_id = v.order_id
      WHERE h.customer_id IS NOT NULL AND h.customer_id <> 1
        AND h.customer_id IN (SELECT customer_id FROM shoppers)
      GROUP BY 1),
s AS (SELECT customer_id, CAST(DATE '2024-12-31' - last_order AS INT) AS recency_days,
             CAST(frequency AS BIGINT) AS frequency, monetary,
             CAST(ceil(5.0 * row_number() OVER (ORDER BY DATE '2024-12-31' - last_order DESC, customer_id) / count(*) OVER ()) AS INT) AS r_score,
             CAST(ceil(5.0 * row_number() OVER (ORDER BY frequency, customer_id) / count(*) OVER ()) AS INT) AS f_score,
             CAST(ceil(5.0 * row_number() OVER (ORDER BY monetary, customer_id) / count(*) OVER ()) AS INT) AS m_score
      FROM c)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
"""


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Monthly cohorts by first order and the share of each cohort ordering in each later month."""
    src = Source(spark, location)
    active = _customer_orders(src).select("customer_id", "m").distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    cohort_sizes = first.groupBy("first_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active.join(first, "customer_id")
        .groupBy("first_m", (F.col("m") - F.col("first_m")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(cohort_sizes, "first_m").select(
        _index_to_date("first_m").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM order_headers WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1),
act AS (SELECT f.cohort, date_diff('month', f.cohort, a.m) AS k, count(*) AS n
        FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT act.cohort AS cohort_month, CAST(act.k AS INT) AS months_since, CAST(sz.n AS BIGINT) AS cohort_size,
       CAST(act.n AS BIGINT) AS active_customers, CAST(act.n AS DOUBLE) / sz.n AS retention
FROM act JOIN sz ON act.cohort = sz.cohort
"""


def new_vs_returning_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Each month's customers and revenue split between first-time and returning customers."""
    src = Source(spark, location)
    orders = _customer_orders(src).join(order_rollup(src).select("order_id", "net_amount"), "order_id", "left")
    per_month = orders.groupBy("customer_id", "m").agg(F.sum("net_amount").alias("rev"))
    first = per_month.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    tagged = per_month.join(first, "customer_id").withColumn("is_new", F.col("m") == F.col("first_m"))
    zero = F.lit(0).cast(TOTAL)
    out = tagged.groupBy("m").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.sum(F.when(F.col("is_new"), F.col("rev"))).alias("new_rev"),
        F.sum(F.when(~F.col("is_new"), F.col("rev"))).alias("ret_rev"),
    )
    return out.select(
        (F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "new_customers",
        "returning_customers",
        F.coalesce(F.col("new_rev").cast(TOTAL), zero).alias("new_revenue"),
        F.coalesce(F.col("ret_rev").cast(TOTAL), zero).alias("returning_revenue"),
    )


NEW_VS_RETURNING_CUSTOMERS_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(quantity * list_price * (1 - coalesce(discount, 0))) AS val FROM l GROUP BY 1),
o AS (SELECT h.customer_id, year(h.order_date) * 12 + month(h.order_date) - 1 AS m, v.val
      FROM order_headers h LEFT JOIN v ON h.order_id = v.order_id WHERE h.customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS fm FROM o GROUP BY 1),
cm AS (SELECT o.customer_id, o.m, sum(o.val) AS rev, o.m = f.fm AS is_new
       FROM o JOIN f ON o.customer_id = f.customer_id GROUP BY 1, 2, 4)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE is_new), 0) AS DECIMAL(38,4)) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,4)) AS returning_revenue
FROM cm GROUP BY m
"""


def repeat_purchase_interval(spark: SparkSession, location: str) -> DataFrame:
    """Days between consecutive orders per customer: count, mean, longest and latest gap.

    Orders are sorted per customer by date, then order id. To keep a customer
    with very many orders (the walk-in account) from landing in one window
    task, gaps are first computed inside (customer, month) chunks; the chunk
    edges, one row per chunk, then supply the gaps between chunks. The mean
    gap telescopes to (last − first) / (orders − 1).
    """
    src = Source(spark, location)
    orders = _customer_orders(src)
    in_chunk = Window.partitionBy("customer_id", "m").orderBy("order_date", "order_id")
    gaps = orders.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(in_chunk)))
    chunks = gaps.groupBy("customer_id", "m").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.max("gap").alias("max_gap"),
        F.max_by("gap", F.struct("order_date", "order_id")).alias("last_gap"),
    )
    across = Window.partitionBy("customer_id").orderBy("m")
    edges = chunks.withColumn("edge_gap", F.datediff("first_date", F.lag("last_date").over(across)))
    per_customer = edges.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.greatest(F.max("max_gap"), F.max("edge_gap")).alias("max_gap_days"),
        F.max_by(
            F.when(F.col("n") >= 2, F.col("last_gap")).otherwise(F.col("edge_gap")), F.col("m")
        ).alias("last_gap_days"),
    )
    return per_customer.where(F.col("orders") >= 2).select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        (F.datediff("last_date", "first_date") / (F.col("orders") - 1)).cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
        F.col("last_gap_days").cast("int").alias("last_gap_days"),
    )


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT customer_id, order_date, order_id,
                  order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS back
           FROM order_headers WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, avg(gap) AS avg_gap_days,
       CAST(max(gap) AS INT) AS max_gap_days, CAST(max(gap) FILTER (WHERE back = 1) AS INT) AS last_gap_days
FROM o GROUP BY 1 HAVING count(*) >= 2
"""


def running_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """New customers per month and the running count of distinct customers, 2017-2024.

    The running count is the running sum of first-time customers: a distinct
    count over time computed without re-counting any earlier month.
    """
    src = Source(spark, location)
    active = _customer_orders(src).select("customer_id", "m").distinct()
    active_by_m = active.groupBy("m").agg(F.count(F.lit(1)).alias("active_customers"))
    new_by_m = _first_month(active).groupBy(F.col("first_m").alias("m")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    grid = month_grid(spark.range(1).select(), "2017-01-01", "2024-12-01").select(
        (F.col("year") * 12 + F.col("month") - 1).alias("m"), F.lit(True).alias("in_grid")
    )
    series = grid.join(new_by_m, "m", "full").join(active_by_m, "m", "left")
    so_far = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = series.select(
        "m",
        "in_grid",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.sum(F.coalesce("new_customers", F.lit(0))).over(so_far).cast("bigint").alias("cumulative_customers"),
    )
    return out.where("in_grid").select(
        (F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "active_customers",
        "new_customers",
        "cumulative_customers",
    )


RUNNING_DISTINCT_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
           FROM order_headers WHERE customer_id IS NOT NULL),
g AS (SELECT y.y * 12 + mo.mo - 1 AS m FROM range(2017, 2025) y(y), range(1, 13) mo(mo)),
f AS (SELECT customer_id, min(m) AS fm FROM a GROUP BY 1)
SELECT CAST(g.m // 12 AS INT) AS year, CAST(g.m % 12 + 1 AS INT) AS month,
       CAST((SELECT count(*) FROM a WHERE a.m = g.m) AS BIGINT) AS active_customers,
       CAST((SELECT count(*) FROM f WHERE f.fm = g.m) AS BIGINT) AS new_customers,
       CAST((SELECT count(*) FROM f WHERE f.fm <= g.m) AS BIGINT) AS cumulative_customers
FROM g
"""


def store_customer_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of stores sharing customers (walk-in excluded), with counts and Jaccard index.

    Each customer's set of stores is bounded by the store list. Customers
    with the same set are counted together first, and pairs are generated
    once per distinct set with that count as weight, not once per customer.
    """
    src = Source(spark, location)
    visits = (
        src["order_headers"]
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER))
        .select("customer_id", "store_id")
        .distinct()
    )
    per_store = visits.groupBy("store_id").agg(F.count(F.lit(1)).alias("customers"))
    store_sets = visits.groupBy("customer_id").agg(F.array_sort(F.collect_set("store_id")).alias("stores"))
    weighted = store_sets.where(F.size("stores") >= 2).groupBy("stores").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("stores") - 2),
                    lambda i: F.transform(
                        F.slice("stores", i + 2, F.size("stores")),
                        lambda b: F.struct(F.element_at("stores", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    shared = pairs.groupBy(F.col("p.a").alias("store_a"), F.col("p.b").alias("store_b")).agg(
        F.sum("w").cast("bigint").alias("shared_customers")
    )
    a = per_store.select(F.col("store_id").alias("store_a"), F.col("customers").alias("customers_a"))
    b = per_store.select(F.col("store_id").alias("store_b"), F.col("customers").alias("customers_b"))
    out = shared.join(a, "store_a").join(b, "store_b")
    union = F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    return out.select(
        "store_a", "store_b", "shared_customers", "customers_a", "customers_b",
        ratio("shared_customers", union).alias("jaccard"),
    )


STORE_CUSTOMER_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT customer_id, store_id FROM order_headers WHERE customer_id IS NOT NULL AND customer_id <> 1),
n AS (SELECT store_id, count(*) AS c FROM v GROUP BY 1),
p AS (SELECT x.store_id AS store_a, y.store_id AS store_b, count(*) AS shared
      FROM v x JOIN v y ON x.customer_id = y.customer_id AND x.store_id < y.store_id GROUP BY 1, 2)
SELECT p.store_a, p.store_b, CAST(p.shared AS BIGINT) AS shared_customers, CAST(na.c AS BIGINT) AS customers_a,
       CAST(nb.c AS BIGINT) AS customers_b, CAST(p.shared AS DOUBLE) / (na.c + nb.c - p.shared) AS jaccard
FROM p JOIN n na ON p.store_a = na.store_id JOIN n nb ON p.store_b = nb.store_id
"""

MIN_PAIR_ORDERS = 5


def basket_product_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Product pairs bought together in at least five orders, with support, confidence and lift.

    Products in fewer than five baskets cannot be in a frequent pair, so they
    are pruned before pairing (the first Apriori step). Pairs come from an
    equi-join of basket items on the order id, which adaptive execution can
    split when one basket is very large, and are counted with map-side
    combining before the shuffle.
    """
    src = Source(spark, location)
    items = src["order_lines"].select("order_id", "product_id").distinct()
    baskets = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n_baskets"))
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= MIN_PAIR_ORDERS)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    x = kept.select("order_id", F.col("product_id").alias("product_a"))
    y = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        x.join(y, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= MIN_PAIR_ORDERS)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = attach_scalars(pairs.join(sa, "product_a").join(sb, "product_b"), baskets)
    n = F.col("n_baskets").cast("double")
    return out.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (F.col("pair_orders") / n).alias("support"),
        ratio("pair_orders", "orders_a").alias("confidence_a_b"),
        ratio("pair_orders", "orders_b").alias("confidence_b_a"),
        (F.col("pair_orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


BASKET_PRODUCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM i),
s AS (SELECT product_id, count(*) AS c FROM i GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.a AS product_a, p.b AS product_b, CAST(p.c AS BIGINT) AS pair_orders, CAST(sa.c AS BIGINT) AS orders_a,
       CAST(sb.c AS BIGINT) AS orders_b, CAST(p.c AS DOUBLE) / n.n AS support, CAST(p.c AS DOUBLE) / sa.c AS confidence_a_b,
       CAST(p.c AS DOUBLE) / sb.c AS confidence_b_a, CAST(p.c AS DOUBLE) * n.n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM p JOIN s sa ON p.a = sa.product_id JOIN s sb ON p.b = sb.product_id, n
"""


def shopper_clusters(src: Source) -> DataFrame:
    """Shopper records that belong to one person: clusters of two or more, for merging.

    Records match on a normalised email, or on normalised first name, last
    name, street and zip code together (trimmed, NFC, lower case; empty as
    missing). Matching is transitive, so clusters are the connected components
    of records linked through shared match keys.
    """
    shoppers = src["shoppers"].select(
        "customer_id",
        match_key("email").alias("e"),
        match_key("first_name").alias("f"),
        match_key("last_name").alias("l"),
        match_key("street").alias("s"),
        match_key("zip_code").alias("z"),
    )
    by_email = shoppers.select(
        F.col("customer_id").alias("node"),
        F.when(F.col("e").isNotNull(), F.concat(F.lit("e:"), "e")).alias("key"),
    )
    person = F.when(
        F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("s").isNotNull() & F.col("z").isNotNull(),
        F.to_json(F.array("f", "l", "s", "z")),
    )
    by_person = shoppers.select(F.col("customer_id").alias("node"), F.concat(F.lit("p:"), person).alias("key"))
    components = connected_components(by_email.unionByName(by_person))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def duplicate_shopper_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Each shopper record that shares its person with others, with the cluster's smallest id and size."""
    return shopper_clusters(Source(spark, location))


DUPLICATE_SHOPPER_CLUSTERS_SQL = r"""
WITH RECURSIVE n AS (
  SELECT customer_id,
         nullif(lower(nfc_normalize(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '') AS e,
         nullif(lower(nfc_normalize(regexp_replace(first_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '') AS f,
         nullif(lower(nfc_normalize(regexp_replace(last_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '') AS l,
         nullif(lower(nfc_normalize(regexp_replace(street, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '') AS s,
         nullif(lower(nfc_normalize(regexp_replace(zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))), '') AS z
  FROM shoppers),
e AS (SELECT x.customer_id AS a, y.customer_id AS b FROM n x JOIN n y
      ON x.customer_id <> y.customer_id
     AND ((x.e IS NOT NULL AND x.e = y.e)
       OR (x.f IS NOT NULL AND x.l IS NOT NULL AND x.s IS NOT NULL AND x.z IS NOT NULL
           AND x.f = y.f AND x.l = y.l AND x.s = y.s AND x.z = y.z))),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
c AS (SELECT a AS customer_id, least(a, min(b)) AS cluster_id FROM r GROUP BY a)
SELECT customer_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM c
"""


def merged_shoppers(shoppers: DataFrame, ids: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person from all their shopper records and orders.

    ``ids`` maps every ``customer_id`` to its person's ``merged_id``. Name and address come
    together from the newest record, so that they fit each other; email and phone each from
    the newest record that has one.
    """
    members = shoppers.join(ids, "customer_id")
    newest = F.struct("created_at", "customer_id")
    place = ["first_name", "last_name", "street", "city", "state", "zip_code"]

    def last_known(c: str) -> F.Column:
        return F.max_by(c, F.when(trim_space(c) != "", newest)).alias(c)

    people = members.groupBy("merged_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.min("created_at").alias("created_at"),
        F.max_by(F.struct(*place), newest).alias("p"), last_known("email"), last_known("phone"),
    ).select("merged_id", "member_count", "created_at", "p.*", "email", "phone")
    # Orders are counted per old id first: the walk-in account is then one row.
    history = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    history = history.join(ids, "customer_id").groupBy("merged_id").agg(
        F.sum("n").alias("n"), F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date")
    )
    text = {c: F.nullif(clean_text(c), F.lit("")).alias(c) for c in [*place, "email", "phone"]}
    return people.join(history, "merged_id", "left").select(
        F.col("merged_id").alias("customer_id"), "member_count", text["first_name"], text["last_name"], text["email"], text["phone"],
        text["street"], text["city"], text["state"], text["zip_code"], "created_at",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"), "first_order_date", "last_order_date",
    )


def merge_duplicate_shoppers(spark: SparkSession, location: str) -> DataFrame:
    """Merge the shopper records of each person, and give them all their orders.

    Publishes the merged customers, the table from every old id to its merged one, and the
    order headers under merged ids, all at once.
    """
    src, root = Source(spark, location), run_folder(spark, "merged_shoppers")
    shoppers, orders = src["shoppers"], src["order_headers"]
    ids = shoppers.select("customer_id").join(shopper_clusters(src), "customer_id", "left")
    ids = materialize(ids.select("customer_id", F.coalesce("cluster_id", "customer_id").alias("merged_id")))
    renamed = orders.join(ids, "customer_id", "left").withColumn("customer_id", F.coalesce("merged_id", "customer_id"))
    publish_together(spark, root, {
        "customers": (merged_shoppers(shoppers, ids, orders), ()),
        "customer_ids": (ids, ()),
        "order_headers": (renamed.select(*orders.columns), ()),
    })
    return read_published(spark, root, "customers")


def _clean_sql(c: str) -> str:
    return rf"nullif(nfc_normalize(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')), '')"


def _newest_sql(c: str, where: str = "true") -> str:
    return f"{_clean_sql(f'arg_max({c}, (created_at, s.customer_id)) FILTER ({where})')} AS {c}"


MERGE_DUPLICATE_SHOPPERS_SQL = f"""
WITH k AS ({DUPLICATE_SHOPPER_CLUSTERS_SQL}),
i AS (SELECT s.customer_id, coalesce(k.cluster_id, s.customer_id) AS m FROM shoppers s LEFT JOIN k ON s.customer_id = k.customer_id),
t AS (SELECT customer_id, created_at, email, phone, {", ".join(f"coalesce({c}, '') AS {c}" for c in ("first_name", "last_name", "street", "city", "state", "zip_code"))} FROM shoppers),
o AS (SELECT i.m, count(*) AS n, min(order_date) AS a, max(order_date) AS b FROM order_headers h JOIN i ON h.customer_id = i.customer_id GROUP BY 1),
p AS (SELECT i.m AS customer_id, count(*) AS member_count, {_newest_sql("first_name")}, {_newest_sql("last_name")},
             {_newest_sql("email", f"{_clean_sql('email')} IS NOT NULL")}, {_newest_sql("phone", f"{_clean_sql('phone')} IS NOT NULL")},
             {_newest_sql("street")}, {_newest_sql("city")}, {_newest_sql("state")}, {_newest_sql("zip_code")}, min(created_at) AS created_at
      FROM t s JOIN i ON s.customer_id = i.customer_id GROUP BY 1)
SELECT p.*, coalesce(o.n, 0) AS order_count, o.a AS first_order_date, o.b AS last_order_date
FROM p LEFT JOIN o ON p.customer_id = o.m
"""


def store_share_of_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Each store's share of the distinct customers of its state and of the chain, per order year.

    A customer of several stores counts once in the coarser numbers, so shares can add up to
    more than 1.
    """
    src = Source(spark, location)
    states = src["stores"].select("store_id", "state")
    orders = src["order_headers"].select("store_id", F.year("order_date").alias("order_year"), "customer_id")
    placed = orders.join(states, "store_id", "left").withColumn("state", F.coalesce("state", F.lit("Unknown")))
    counts = distinct_by_level(
        placed, ["order_year", "state", "store_id"], "customer_id", ["chain_customers", "state_customers", "customers"]
    )
    return counts.select(
        "store_id", "order_year", "state", "customers", "state_customers", "chain_customers",
        ratio("customers", "state_customers").alias("share_of_state"), ratio("customers", "chain_customers").alias("share_of_chain"),
    )


STORE_SHARE_OF_DISTINCT_CUSTOMERS_SQL = """
WITH o AS (SELECT h.store_id, CAST(year(h.order_date) AS INT) AS order_year, coalesce(s.state, 'Unknown') AS state, h.customer_id
           FROM order_headers h LEFT JOIN stores s ON h.store_id = s.store_id WHERE h.customer_id IS NOT NULL),
a AS (SELECT order_year, count(DISTINCT customer_id) AS n FROM o GROUP BY 1),
b AS (SELECT order_year, state, count(DISTINCT customer_id) AS n FROM o GROUP BY 1, 2),
c AS (SELECT store_id, order_year, state, count(DISTINCT customer_id) AS n FROM o GROUP BY 1, 2, 3)
SELECT c.store_id, c.order_year, c.state, c.n AS customers, b.n AS state_customers, a.n AS chain_customers,
       c.n / b.n AS share_of_state, c.n / a.n AS share_of_chain
FROM c JOIN b ON c.order_year = b.order_year AND c.state = b.state JOIN a ON c.order_year = a.order_year
"""
