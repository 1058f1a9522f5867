"""The star schema: dimensions, calendars and facts, and the full load that publishes them.

Tables:
  dim_store, dim_staff, dim_product, dim_customer   one row per source key + unknown member (-1)
  cal_order_date, cal_required_date, cal_shipped_date   one gap-free calendar per date role
  fact_sales (line grain), fact_order (order grain), fact_stock (count grain)

Facts carry the source ids as keys, replaced by -1 when the reference is
null or undefined, so every fact row joins every dimension and no fact row is
dropped or added. Reference checks run at order grain where they can (one row
per header, not per line) and the lines meet their header once, on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL, discount_rate, gross_amount
from starhouse.functions.dates import UNKNOWN_KEY, date_key
from starhouse.functions.text import clean_text, trim_space
from starhouse.operators.calendars import CALENDAR_SCHEMA, build_calendar
from starhouse.operators.dimensions import reference_key, with_unknown_member
from starhouse.operators.hierarchy import ancestor_pairs
from starhouse.plans.base import distinct_lines, order_rollup
from starhouse.sources.catalog import Source
from starhouse.sources.store import conform_to, publish, publish_together, published_tables, read_published
from starhouse.sources.workspace import run_folder

STATUS_NAMES = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}
DATE_ROLES = ("order_date", "required_date", "shipped_date")
WALK_IN_CUSTOMER = 1


# Dimensions ---------------------------------------------------------------

def store_dimension(src: Source) -> DataFrame:
    staff = src["staff_members"].groupBy("store_id").agg(
        F.count(F.lit(1)).alias("staff_count"), F.count_if(F.col("active")).alias("active_staff_count")
    )
    stores = src["stores"].join(staff, "store_id", "left").select(
        F.col("store_id").alias("store_key"),
        "store_id",
        "store_name",
        "city",
        "state",
        "opened_on",
        F.coalesce("staff_count", F.lit(0)).cast("bigint").alias("staff_count"),
        F.coalesce("active_staff_count", F.lit(0)).cast("bigint").alias("active_staff_count"),
    )
    return with_unknown_member(
        stores, {"store_key": UNKNOWN_KEY, "store_name": "Unknown", "staff_count": 0, "active_staff_count": 0}
    )


def build_store_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Store dimension with staff head counts and an unknown member."""
    return store_dimension(Source(spark, location))


BUILD_STORE_DIMENSION_SQL = """
SELECT s.store_id AS store_key, s.store_id, s.store_name, s.city, s.state, s.opened_on,
       CAST(count(m.staff_id) AS BIGINT) AS staff_count, CAST(count(*) FILTER (WHERE m.active) AS BIGINT) AS active_staff_count
FROM stores s LEFT JOIN staff_members m ON s.store_id = m.store_id
GROUP BY ALL
UNION ALL
SELECT -1, NULL, 'Unknown', NULL, NULL, NULL, 0, 0
"""


def staff_dimension(src: Source) -> DataFrame:
    """One row per staff member with level, management chain (head first) and head."""
    staff = src["staff_members"]
    pairs = ancestor_pairs(staff.select("staff_id", "manager_id"), "staff_id", "manager_id")
    # A walk reaches a head when its last ancestor is a member without a manager.
    heads = pairs.where(F.col("ancestor_is_member") & F.col("ancestor_parent").isNull()).select(
        F.col("node").alias("staff_id"), F.col("ancestor").alias("head_id"), F.col("depth")
    )
    chains = pairs.join(heads.select(F.col("staff_id").alias("node")), "node", "left_semi").groupBy(
        F.col("node").alias("staff_id")
    ).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("k"), F.col("ancestor").alias("a")))),
            lambda s: s["a"],
        ).alias("manager_chain")
    )
    is_head = F.col("manager_id").isNull()
    return (
        staff.join(heads, "staff_id", "left")
        .join(chains, "staff_id", "left")
        .select(
            "staff_id",
            F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
            "store_id",
            "manager_id",
            "active",
            F.when(is_head, 1).otherwise(F.col("depth") + 1).cast("int").alias("level"),
            F.when(is_head, F.array().cast("array<int>")).otherwise(F.col("manager_chain")).alias("manager_chain"),
            F.when(is_head, F.col("staff_id")).otherwise(F.col("head_id")).cast("int").alias("head_id"),
        )
    )


def build_staff_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Staff with level, full management chain and head, flattened from the manager hierarchy."""
    return staff_dimension(Source(spark, location))


BUILD_STAFF_DIMENSION_SQL = """
WITH RECURSIVE up(node, anc, depth, path) AS (
  SELECT staff_id, manager_id, 1, [staff_id] FROM staff_members WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT up.node, m.manager_id, up.depth + 1, list_append(up.path, up.anc)
  FROM up JOIN staff_members m ON up.anc = m.staff_id
  WHERE m.manager_id IS NOT NULL AND NOT list_contains(list_append(up.path, up.anc), m.manager_id)
),
h AS (SELECT up.node, up.anc AS head_id, up.depth FROM up JOIN staff_members m ON up.anc = m.staff_id
      WHERE m.manager_id IS NULL),
c AS (SELECT up.node, list(up.anc ORDER BY up.depth DESC) AS chain FROM up WHERE up.node IN (SELECT node FROM h)
      GROUP BY 1)
SELECT s.staff_id, s.first_name || ' ' || s.last_name AS full_name, s.store_id, s.manager_id, s.active,
       CAST(CASE WHEN s.manager_id IS NULL THEN 1 ELSE h.depth + 1 END AS INT) AS level,
       CASE WHEN s.manager_id IS NULL THEN CAST([] AS INT[]) ELSE c.chain END AS manager_chain,
       CAST(CASE WHEN s.manager_id IS NULL THEN s.staff_id ELSE h.head_id END AS INT) AS head_id
FROM staff_members s LEFT JOIN h ON s.staff_id = h.node LEFT JOIN c ON s.staff_id = c.node
"""


def product_dimension(src: Source) -> DataFrame:
    brands = src["brands"].select("brand_id", "brand_name")
    categories = src["categories"].select("category_id", "category_name")
    unknown = F.lit("Unknown")
    products = (
        src["products"]
        .join(brands, "brand_id", "left")
        .join(categories, "category_id", "left")
        .select(
            F.col("product_id").alias("product_key"),
            "product_id",
            trim_space("product_name").alias("product_name"),
            F.coalesce("brand_name", unknown).alias("brand_name"),
            F.coalesce("category_name", unknown).alias("category_name"),
            "model_year",
            "list_price",
        )
    )
    return with_unknown_member(
        products,
        {"product_key": UNKNOWN_KEY, "product_name": "Unknown", "brand_name": "Unknown", "category_name": "Unknown"},
    )


def build_product_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Product dimension with brand and category names flattened in and an unknown member."""
    return product_dimension(Source(spark, location))


BUILD_PRODUCT_DIMENSION_SQL = r"""
SELECT p.product_id AS product_key, p.product_id,
       regexp_replace(p.product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_name,
       coalesce(b.brand_name, 'Unknown') AS brand_name, coalesce(c.category_name, 'Unknown') AS category_name,
       p.model_year, p.list_price
FROM products p LEFT JOIN brands b ON p.brand_id = b.brand_id LEFT JOIN categories c ON p.category_id = c.category_id
UNION ALL
SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown', NULL, NULL
"""


def customer_dimension(src: Source) -> DataFrame:
    history = (
        src["order_headers"]
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    customers = (
        src["shoppers"]
        .join(history, "customer_id", "left")
        .select(
            F.col("customer_id").alias("customer_key"),
            "customer_id",
            F.concat_ws(" ", clean_text("first_name"), clean_text("last_name")).alias("full_name"),
            trim_space("city").alias("city"),
            trim_space("state").alias("state"),
            (F.col("customer_id") == WALK_IN_CUSTOMER).alias("is_walk_in"),
            "first_order_date",
            "last_order_date",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        )
    )
    return with_unknown_member(
        customers, {"customer_key": UNKNOWN_KEY, "full_name": "Unknown", "is_walk_in": False, "order_count": 0}
    )


def build_customer_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Customer dimension from shoppers with order-history attributes and an unknown member."""
    return customer_dimension(Source(spark, location))


BUILD_CUSTOMER_DIMENSION_SQL = r"""
WITH h AS (SELECT customer_id, min(order_date) AS f, max(order_date) AS l, count(*) AS n
           FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT s.customer_id AS customer_key, s.customer_id,
       nfc_normalize(regexp_replace(s.first_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) || ' ' ||
       nfc_normalize(regexp_replace(s.last_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS full_name,
       regexp_replace(s.city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city,
       regexp_replace(s.state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS state,
       s.customer_id = 1 AS is_walk_in, h.f AS first_order_date, h.l AS last_order_date,
       CAST(coalesce(h.n, 0) AS BIGINT) AS order_count
FROM shoppers s LEFT JOIN h ON s.customer_id = h.customer_id
UNION ALL
SELECT -1, NULL, 'Unknown', NULL, NULL, false, NULL, NULL, 0
"""


# Calendars ----------------------------------------------------------------

def calendars(src: Source) -> DataFrame:
    headers = src["order_headers"]
    out = None
    for role in DATE_ROLES:
        cal = build_calendar(headers.select(role), role, role)
        out = cal if out is None else out.unionByName(cal)
    return out


def build_calendars(spark: SparkSession, location: str) -> DataFrame:
    """One gap-free daily calendar per date role of orders, each with an unknown row."""
    return calendars(Source(spark, location))


def _calendar_sql(role: str) -> str:
    return f"""
SELECT '{role}' AS role, CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS date, CAST(year(d) AS INT) AS year,
       CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INT) AS day, CAST(isoyear(d) AS INT) AS iso_year, CAST(week(d) AS INT) AS iso_week,
       CAST(isodow(d) AS INT) AS iso_weekday, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(make_date(CAST(year(min({role})) AS INT), 1, 1),
                                          make_date(CAST(year(max({role})) AS INT), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
      FROM order_headers)
UNION ALL
SELECT '{role}', -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""


BUILD_CALENDARS_SQL = "\nUNION ALL".join(_calendar_sql(r) for r in DATE_ROLES)


# Facts --------------------------------------------------------------------

def _header_keys(src: Source) -> DataFrame:
    """One row per header with its reference keys checked (-1 for null or undefined)."""
    h = src["order_headers"]
    h = reference_key(h, "customer_id", src["shoppers"], "customer_id", "customer_key")
    h = reference_key(h, "store_id", src["stores"], "store_id", "store_key")
    h = reference_key(h, "staff_id", src["staff_members"], "staff_id", "staff_key")
    return h


def sales_fact(src: Source, keep_orphans: bool = True) -> DataFrame:
    """One row per distinct line; lines without a header keep -1 keys.

    With ``keep_orphans=False`` lines without a header are left out (they
    wait in quarantine for their header instead).
    """
    headers = _header_keys(src).select(
        "order_id",
        "customer_key",
        "store_key",
        "staff_key",
        date_key("order_date").alias("order_date_key"),
        date_key("shipped_date").alias("shipped_date_key"),
        "order_status",
        F.year("order_date").alias("order_year"),
    )
    # Lines meet their header first, reusing the order_id partitioning of the
    # distinct lines; only then is the product reference checked.
    placed = distinct_lines(src).join(headers, "order_id", "left" if keep_orphans else "inner")
    lines = reference_key(placed, "product_id", src["products"], "product_id", "product_key")
    unknown = F.lit(UNKNOWN_KEY)
    return lines.select(
        "order_id",
        "item_id",
        F.coalesce("customer_key", unknown.cast("bigint")).alias("customer_key"),
        F.coalesce("store_key", unknown).alias("store_key"),
        F.coalesce("staff_key", unknown).alias("staff_key"),
        "product_key",
        F.coalesce("order_date_key", unknown).alias("order_date_key"),
        F.coalesce("shipped_date_key", unknown).alias("shipped_date_key"),
        "order_status",
        "quantity",
        "list_price",
        discount_rate().alias("discount_rate"),
        gross_amount().alias("gross_amount"),
        "net_amount",
        "order_year",
    )


SALES_FACT_COLUMNS = [
    "order_id", "item_id", "customer_key", "store_key", "staff_key", "product_key", "order_date_key",
    "shipped_date_key", "order_status", "quantity", "list_price", "discount_rate", "gross_amount", "net_amount",
]


def build_sales_fact(spark: SparkSession, location: str) -> DataFrame:
    """Sales fact at line grain, written partitioned by order year and read back."""
    src = Source(spark, location)
    root = run_folder(spark, "sales_fact")
    publish(sales_fact(src), root, "fact_sales", partition_by=("order_year",))
    return read_published(spark, root, "fact_sales").select(*SALES_FACT_COLUMNS)


BUILD_SALES_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.item_id,
       CASE WHEN s.customer_id IS NOT NULL THEN h.customer_id ELSE -1 END AS customer_key,
       CAST(CASE WHEN st.store_id IS NOT NULL THEN h.store_id ELSE -1 END AS INT) AS store_key,
       CAST(CASE WHEN sm.staff_id IS NOT NULL THEN h.staff_id ELSE -1 END AS INT) AS staff_key,
       CASE WHEN p.product_id IS NOT NULL THEN l.product_id ELSE -1 END AS product_key,
       CAST(coalesce(strftime(h.order_date, '%Y%m%d'), '-1') AS INT) AS order_date_key,
       CAST(coalesce(strftime(h.shipped_date, '%Y%m%d'), '-1') AS INT) AS shipped_date_key,
       h.order_status, l.quantity, l.list_price, CAST(coalesce(l.discount, 0) AS DECIMAL(4,2)) AS discount_rate,
       CAST(l.quantity * l.list_price AS DECIMAL(18,2)) AS gross_amount,
       CAST(l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS DECIMAL(18,4)) AS net_amount
FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id
LEFT JOIN shoppers s ON h.customer_id = s.customer_id
LEFT JOIN stores st ON h.store_id = st.store_id
LEFT JOIN staff_members sm ON h.staff_id = sm.staff_id
LEFT JOIN products p ON l.product_id = p.product_id
"""


def order_fact(src: Source) -> DataFrame:
    """One row per header with date-role keys, status name, line totals and timeliness."""
    status = F.element_at(F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                          F.col("order_status").cast("int"))
    lines = order_rollup(src)
    return _header_keys(src).join(lines, "order_id", "left").select(
        "order_id",
        "customer_key",
        "store_key",
        "staff_key",
        date_key("order_date").alias("order_date_key"),
        date_key("required_date").alias("required_date_key"),
        date_key("shipped_date").alias("shipped_date_key"),
        F.coalesce(status, F.lit("Unknown")).alias("status_name"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("net_amount").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("net_amount"),
        F.datediff("shipped_date", "order_date").alias("days_to_ship"),
        (F.col("shipped_date") > F.col("required_date")).alias("shipped_late"),
        F.year("order_date").alias("order_year"),
    )


ORDER_FACT_COLUMNS = [
    "order_id", "customer_key", "store_key", "staff_key", "order_date_key", "required_date_key", "shipped_date_key",
    "status_name", "line_count", "units", "net_amount", "days_to_ship", "shipped_late",
]


def build_order_fact(spark: SparkSession, location: str) -> DataFrame:
    """Order fact at header grain with date-role keys, status, line totals and shipping timeliness."""
    return order_fact(Source(spark, location)).select(*ORDER_FACT_COLUMNS)


BUILD_ORDER_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(quantity * list_price * (1 - coalesce(discount, 0))) AS net
      FROM l GROUP BY 1)
SELECT h.order_id,
       CASE WHEN s.customer_id IS NOT NULL THEN h.customer_id ELSE -1 END AS customer_key,
       CAST(CASE WHEN st.store_id IS NOT NULL THEN h.store_id ELSE -1 END AS INT) AS store_key,
       CAST(CASE WHEN sm.staff_id IS NOT NULL THEN h.staff_id ELSE -1 END AS INT) AS staff_key,
       CAST(coalesce(strftime(h.order_date, '%Y%m%d'), '-1') AS INT) AS order_date_key,
       CAST(coalesce(strftime(h.required_date, '%Y%m%d'), '-1') AS INT) AS required_date_key,
       CAST(coalesce(strftime(h.shipped_date, '%Y%m%d'), '-1') AS INT) AS shipped_date_key,
       CASE h.order_status WHEN 1 THEN 'Pending' WHEN 2 THEN 'Processing' WHEN 3 THEN 'Rejected'
            WHEN 4 THEN 'Completed' ELSE 'Unknown' END AS status_name,
       CAST(coalesce(v.n, 0) AS BIGINT) AS line_count, CAST(coalesce(v.u, 0) AS BIGINT) AS units,
       CAST(coalesce(v.net, 0) AS DECIMAL(38,4)) AS net_amount,
       CAST(h.shipped_date - h.order_date AS INT) AS days_to_ship, h.shipped_date > h.required_date AS shipped_late
FROM order_headers h LEFT JOIN v ON h.order_id = v.order_id
LEFT JOIN shoppers s ON h.customer_id = s.customer_id
LEFT JOIN stores st ON h.store_id = st.store_id
LEFT JOIN staff_members sm ON h.staff_id = sm.staff_id
"""


def stock_fact(src: Source) -> DataFrame:
    counts = src["stock_counts"].dropDuplicates(["count_id"])
    counts = reference_key(counts, "store_id", src["stores"], "store_id", "store_key")
    counts = reference_key(counts, "product_id", src["products"], "product_id", "product_key")
    counts = reference_key(counts, "staff_id", src["staff_members"], "staff_id", "staff_key")
    return counts.select(
        "count_id",
        "store_key",
        "product_key",
        "staff_key",
        date_key("counted_at").alias("count_date_key"),
        "counted_at",
        "quantity",
        (F.col("quantity").isNotNull() & (F.col("quantity") >= 0)).alias("is_valid"),
    )


def build_stock_fact(spark: SparkSession, location: str) -> DataFrame:
    """Stock count fact: one row per distinct count with keys, date key and a validity flag."""
    return stock_fact(Source(spark, location))


BUILD_STOCK_FACT_SQL = """
WITH c AS (SELECT DISTINCT * FROM stock_counts)
SELECT c.count_id,
       CAST(CASE WHEN st.store_id IS NOT NULL THEN c.store_id ELSE -1 END AS INT) AS store_key,
       CASE WHEN p.product_id IS NOT NULL THEN c.product_id ELSE -1 END AS product_key,
       CAST(CASE WHEN sm.staff_id IS NOT NULL THEN c.staff_id ELSE -1 END AS INT) AS staff_key,
       CAST(coalesce(strftime(c.counted_at, '%Y%m%d'), '-1') AS INT) AS count_date_key,
       c.counted_at, c.quantity, coalesce(c.quantity >= 0, false) AS is_valid
FROM c LEFT JOIN stores st ON c.store_id = st.store_id
LEFT JOIN products p ON c.product_id = p.product_id
LEFT JOIN staff_members sm ON c.staff_id = sm.staff_id
"""


# Full load -----------------------------------------------------------------

DIMENSIONS = ("dim_store", "dim_staff", "dim_product", "dim_customer")
CALENDARS = tuple(f"cal_{r}" for r in DATE_ROLES)
FACTS = ("fact_sales", "fact_order", "fact_stock")
WAREHOUSE_TABLES = DIMENSIONS + CALENDARS + FACTS


# Published schema of every warehouse table; loads fail rather than drift from it.
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "dim_store": "store_key int, store_id int, store_name string, city string, state string, opened_on date, "
                 "staff_count bigint, active_staff_count bigint",
    "dim_staff": "staff_id int, full_name string, store_id int, manager_id int, active boolean, level int, "
                 "manager_chain array<int>, head_id int",
    "dim_product": "product_key bigint, product_id bigint, product_name string, brand_name string, "
                   "category_name string, model_year smallint, list_price decimal(10,2)",
    "dim_customer": "customer_key bigint, customer_id bigint, full_name string, city string, state string, "
                    "is_walk_in boolean, first_order_date date, last_order_date date, order_count bigint",
    "cal_order_date": CALENDAR_SCHEMA,
    "cal_required_date": CALENDAR_SCHEMA,
    "cal_shipped_date": CALENDAR_SCHEMA,
    "fact_sales": "order_id bigint, item_id int, customer_key bigint, store_key int, staff_key int, "
                  "product_key bigint, order_date_key int, shipped_date_key int, order_status tinyint, quantity int, "
                  "list_price decimal(10,2), discount_rate decimal(4,2), gross_amount decimal(18,2), "
                  "net_amount decimal(18,4), order_year int",
    "fact_order": "order_id bigint, customer_key bigint, store_key int, staff_key int, order_date_key int, "
                  "required_date_key int, shipped_date_key int, status_name string, line_count bigint, units bigint, "
                  "net_amount decimal(38,4), days_to_ship int, shipped_late boolean, order_year int",
    "fact_stock": "count_id bigint, store_key int, product_key bigint, staff_key int, count_date_key int, "
                  "counted_at timestamp_ntz, quantity int, is_valid boolean, count_year int",
}


def star_schema(src: Source) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """Every warehouse table as (DataFrame, partition columns), dimensions and calendars first."""
    staff = with_unknown_member(staff_dimension(src), {"staff_id": UNKNOWN_KEY, "full_name": "Unknown"})
    headers = src["order_headers"]
    tables: dict[str, tuple[DataFrame, tuple[str, ...]]] = {
        "dim_store": (store_dimension(src), ()),
        "dim_staff": (staff, ()),
        "dim_product": (product_dimension(src), ()),
        "dim_customer": (customer_dimension(src), ()),
    }
    for role in DATE_ROLES:
        tables[f"cal_{role}"] = (build_calendar(headers.select(role), role, role), ())
    tables["fact_sales"] = (sales_fact(src), ("order_year",))
    tables["fact_order"] = (order_fact(src), ("order_year",))
    tables["fact_stock"] = (stock_fact(src).withColumn("count_year", F.year("counted_at")), ("count_year",))
    return {name: (conform_to(df, WAREHOUSE_SCHEMAS[name]), parts) for name, (df, parts) in tables.items()}


def load_star_schema(src: Source, root: str) -> None:
    """Check the source schemas, then publish every table under ``root``.

    Dimensions and calendars are written and committed together before any
    fact, so a reader never sees a fact whose keys point at missing members;
    then the facts are written and committed together. Rerunning writes and
    commits new versions, and readers always take the newest committed one.
    """
    from starhouse.plans.profiling import require_source_schemas

    require_source_schemas(src.spark, src.location)
    tables = star_schema(src)
    first = {n: t for n, t in tables.items() if not n.startswith("fact_")}
    facts = {n: t for n, t in tables.items() if n.startswith("fact_")}
    publish_together(src.spark, root, first)
    publish_together(src.spark, root, facts, in_place=["fact_sales"])  # its tasks have many rows of each year


def published_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """table_name and row_count of each table published under ``root``, counted by re-reading it."""
    frames = [
        table.read(spark).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, table in published_tables(spark, root).items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Full, repeatable load of the star schema; returns the row count of each published table."""
    root = run_folder(spark, "warehouse")
    load_star_schema(Source(spark, location), root)
    return published_row_counts(spark, root)


LOAD_WAREHOUSE_SQL = """
SELECT 'dim_store' AS table_name, CAST(count(*) + 1 AS BIGINT) AS row_count FROM stores
UNION ALL SELECT 'dim_staff', count(*) + 1 FROM staff_members
UNION ALL SELECT 'dim_product', count(*) + 1 FROM products
UNION ALL SELECT 'dim_customer', count(*) + 1 FROM shoppers
UNION ALL SELECT 'cal_order_date', CAST(make_date(CAST(year(max(order_date)) AS INT), 12, 31)
        - make_date(CAST(year(min(order_date)) AS INT), 1, 1) + 2 AS BIGINT) FROM order_headers
UNION ALL SELECT 'cal_required_date', CAST(make_date(CAST(year(max(required_date)) AS INT), 12, 31)
        - make_date(CAST(year(min(required_date)) AS INT), 1, 1) + 2 AS BIGINT) FROM order_headers
UNION ALL SELECT 'cal_shipped_date', CAST(make_date(CAST(year(max(shipped_date)) AS INT), 12, 31)
        - make_date(CAST(year(min(shipped_date)) AS INT), 1, 1) + 2 AS BIGINT) FROM order_headers
UNION ALL SELECT 'fact_sales', count(*) FROM (SELECT DISTINCT order_id, item_id FROM order_lines)
UNION ALL SELECT 'fact_order', count(*) FROM order_headers
UNION ALL SELECT 'fact_stock', count(DISTINCT count_id) FROM stock_counts
"""


def revenue_from_published_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """The flagship answered from published analytical tables alone.

    The warehouse is loaded first; the model then reads only the published
    tables, choosing columns and filtering order years 2017-2024 as it loads,
    which prunes whole order-year partitions of the sales fact.
    """
    from starhouse.plans.model import load_model

    root = run_folder(spark, "warehouse")
    load_star_schema(Source(spark, location), root)
    model = load_model(spark, root, {
        "fact_sales": (["order_id", "store_key", "order_year", "net_amount"],
                       F.col("order_year").between(2017, 2024) & (F.col("store_key") != UNKNOWN_KEY)),
        "dim_store": (["store_key", "store_name"], None),
    })
    sales = model["fact_sales"]
    per_order = sales.groupBy("store_key", "order_year", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net")
    )
    out = per_order.groupBy("store_key", "order_year").agg(
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net").cast(TOTAL).alias("net_revenue"),
    )
    return out.join(model["dim_store"], "store_key", "left").select(
        F.col("store_key").alias("store_id"),
        F.col("order_year").cast("int").alias("order_year"),
        "store_name",
        "line_count",
        "order_count",
        "net_revenue",
        F.try_divide(F.col("net_revenue").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"),
    )


REVENUE_FROM_PUBLISHED_WAREHOUSE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT h.store_id, year(h.order_date) AS order_year, l.order_id,
             l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net
      FROM l JOIN order_headers h ON l.order_id = h.order_id JOIN stores s ON h.store_id = s.store_id
      WHERE year(h.order_date) BETWEEN 2017 AND 2024)
SELECT x.store_id, CAST(x.order_year AS INT) AS order_year, s.store_name,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT x.order_id) AS BIGINT) AS order_count,
       CAST(sum(x.net) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(x.net) AS DOUBLE) / count(DISTINCT x.order_id) AS avg_order_value
FROM x JOIN stores s ON x.store_id = s.store_id
GROUP BY 1, 2, 3
"""
