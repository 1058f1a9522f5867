"""Keeping a loaded warehouse current from change feeds and late headers.

Both jobs rewrite only what changes: facts by the order years that hold a changed
order, quarantined lines by moving them. Everything that belongs together appears in one
commit, which also records the batch, so a stopped run leaves no trace and a repeated
one does nothing.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL
from starhouse.operators.changes import latest_change, replace_by_key
from starhouse.plans.loading import (
    QUARANTINE_COLUMNS, apply_changes, beside_each_task, current_shoppers, load_with_quarantine, replaced_orders,
)
from starhouse.plans.warehouse import load_star_schema, sales_fact, star_schema
from starhouse.sources.catalog import Source
from starhouse.sources.store import (
    batches_done, commit, has_table, partition_name, read_published, write, write_batches, write_together,
)
from starhouse.sources.workspace import materialize, run_folder

# Current state of the source -----------------------------------------------------------

def latest_headers(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The header of each order as its change with the highest ``update_seq`` left it."""
    return latest_change(changes, "order_id", "update_seq", [c for c in columns if c != "order_id"]).select(*columns)


def current_source(src: Source) -> Source:
    """The source with both change feeds applied to its shoppers and order headers."""
    headers = src["order_headers"]
    shoppers = apply_changes(current_shoppers(src), src["shopper_updates"]).select(*src["shoppers"].columns)
    latest = latest_headers(src["header_updates"], headers.columns)
    return src.with_tables(shoppers=shoppers, order_headers=replace_by_key(headers, latest, ["order_id"]))


# Update of the whole warehouse ---------------------------------------------------------

def feed_state(src: Source) -> str:
    """Names how much of both feeds there is, late arrivals included."""
    names = []
    for table, seq in (("shopper_updates", "change_seq"), ("header_updates", "update_seq")):
        facts = src[table].agg(F.count_distinct(seq).alias("n"), F.max(seq).alias("last")).first()
        names.append(f"{table} {facts.n} up to {facts.last}")
    return ", ".join(names)


def update_star_schema(src: Source, root: str) -> bool:
    """Apply the change feeds to the warehouse loaded from ``src`` under ``root``.

    Afterwards every table equals a full load from the changed source. Facts are made anew
    for orders with a changed header and for those of shoppers who were added or deleted,
    and only the order years that these leave or enter are written. The dimension of
    customers and the calendars are small beside the facts and replaced. All tables change
    in one commit. Returns False, with nothing written, if the feeds hold nothing new.
    """
    spark, batch = src.spark, feed_state(src)
    if batch in batches_done(spark, root):
        return False
    now = current_source(src)
    now = now.with_tables(shoppers=materialize(now["shoppers"]), order_headers=materialize(now["order_headers"]))
    before, after = src["shoppers"].select("customer_id"), now["shoppers"].select("customer_id")
    came_or_went = before.join(after, "customer_id", "left_anti").unionByName(after.join(before, "customer_id", "left_anti"))
    headers = now["order_headers"]
    orders = materialize(
        src["header_updates"].select("order_id")
        .unionByName(headers.join(came_or_went, "customer_id", "left_semi").select("order_id"))
        .distinct()
    )
    ids = beside_each_task(orders)
    changed = now.with_tables(
        order_headers=materialize(headers.join(ids, "order_id", "left_semi")),
        order_lines=materialize(src["order_lines"].join(ids, "order_id", "left_semi")),
    )
    facts, tables = star_schema(changed), star_schema(now)
    writes = [replaced_orders(spark, root, name, orders, facts[name][0]) for name in ("fact_sales", "fact_order")]
    whole = {name: t for name, t in tables.items() if name == "dim_customer" or name.startswith("cal_")}
    commit(spark, root, [*writes, *write_together(root, whole)], batch)
    return True


UPDATED_SALES_COLUMNS = [
    "order_id", "item_id", "customer_key", "store_key", "staff_key", "product_key", "order_date_key",
    "shipped_date_key", "order_status", "net_amount",
]


def update_warehouse_from_changes(spark: SparkSession, location: str) -> DataFrame:
    """Load the star schema, bring it up to date with both change feeds, return the sales fact."""
    src, root = Source(spark, location), run_folder(spark, "warehouse_update")
    load_star_schema(src, root)
    update_star_schema(src, root)
    return read_published(spark, root, "fact_sales").select(*UPDATED_SALES_COLUMNS)


UPDATE_WAREHOUSE_FROM_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT DISTINCT * EXCLUDE (update_seq, received_on) FROM header_updates
      WHERE (order_id, update_seq) IN (SELECT (order_id, max(update_seq)) FROM header_updates GROUP BY order_id)),
h AS (SELECT * FROM u UNION ALL SELECT * FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM u)),
c AS (SELECT DISTINCT customer_id, op FROM shopper_updates
      WHERE (customer_id, change_seq) IN (SELECT (customer_id, max(change_seq)) FROM shopper_updates GROUP BY customer_id)),
s AS (SELECT customer_id FROM c WHERE op <> 'D'
      UNION SELECT customer_id FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM c))
SELECT l.order_id, l.item_id,
       CASE WHEN s.customer_id IS NOT NULL THEN h.customer_id ELSE -1 END AS customer_key,
       CAST(CASE WHEN st.store_id IS NOT NULL THEN h.store_id ELSE -1 END AS INT) AS store_key,
       CAST(CASE WHEN sm.staff_id IS NOT NULL THEN h.staff_id ELSE -1 END AS INT) AS staff_key,
       CASE WHEN p.product_id IS NOT NULL THEN l.product_id ELSE -1 END AS product_key,
       CAST(coalesce(strftime(h.order_date, '%Y%m%d'), '-1') AS INT) AS order_date_key,
       CAST(coalesce(strftime(h.shipped_date, '%Y%m%d'), '-1') AS INT) AS shipped_date_key, h.order_status,
       CAST(l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS DECIMAL(18,4)) AS net_amount
FROM l LEFT JOIN h ON l.order_id = h.order_id
LEFT JOIN s ON h.customer_id = s.customer_id
LEFT JOIN stores st ON h.store_id = st.store_id
LEFT JOIN staff_members sm ON h.staff_id = sm.staff_id
LEFT JOIN products p ON l.product_id = p.product_id
"""


# Lines that waited for their header ----------------------------------------------------

def readmit(src: Source, root: str, updates: DataFrame) -> None:
    """Move quarantined lines to the sales fact with the first header they get, day by day.

    ``updates`` holds headers with ``received_on``. Each day not loaded before is one batch: a
    commit that changes fact and quarantine and adds a row to the published table
    ``readmissions``, so each line is always in exactly one of the two tables, and a run that
    is repeated, also after a stop, does nothing more. Lines meet the headers of all
    these days at once and are filed by day, so a day's commit moves folders and no rows.
    """
    spark, done = src.spark, batches_done(src.spark, root)
    found = (r.received_on for r in updates.select("received_on").distinct().collect())  # one row per day
    days = sorted(day for day in found if day.isoformat() not in done)
    if not days:
        return
    first = F.struct((-F.unix_date("received_on")).alias("day"), F.col("update_seq").alias("seq"))
    columns = [c for c in src["order_headers"].columns if c != "order_id"]
    headers = materialize(latest_change(
        updates.where(F.col("received_on").isin(days)).withColumn("_first", first), "order_id", "_first", [*columns, "received_on"]
    ))
    arrivals = headers.select("order_id", "received_on")
    held = materialize(read_published(spark, root, "order_lines_quarantine").join(arrivals, "order_id", "left"))
    reports = write_batches(readmission_report(held, days).withColumn("batch", F.col("received_on").cast("string")), root, "readmissions")
    lines = held.where(F.col("received_on").isNotNull()).select(*src["order_lines"].columns)
    fact = sales_fact(src.with_tables(order_headers=headers, order_lines=lines), keep_orphans=False)
    batch = arrivals.select("order_id", F.col("received_on").cast("string").alias("batch"))
    moved = write_batches(fact.join(batch, "order_id"), root, "fact_sales", ("order_year",))
    waiting = write(held.select(*QUARANTINE_COLUMNS, "received_on"), root, "order_lines_quarantine", ("received_on",))
    waiting = replace(waiting, columns=held.select(*QUARANTINE_COLUMNS).schema.json())
    for day in days:
        name, leaves = day.isoformat(), partition_name(("received_on",), [day])
        writes = [reports[name], *([moved[name]] if name in moved else [])]
        if day == days[0]:
            writes.append(replace(waiting, partitions=tuple(p for p in waiting.partitions if p != leaves)))
        elif leaves in waiting.partitions:
            writes.append(replace(waiting, partitions=(), replaces=(leaves,)))
        commit(spark, root, writes, name)


def readmission_report(held: DataFrame, days: list[date]) -> DataFrame:
    """Per day, what of ``held`` leaves on it and what still waits after it; ``received_on`` is when a line leaves."""
    z = F.lit(0).cast("bigint")
    by_day = held.groupBy("received_on").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(TOTAL).alias("net")
    )
    nothing = held.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("received_on"), z.alias("orders"), z.alias("lines"), F.lit(0).cast(TOTAL).alias("net")
    )
    on = F.col("received_on") == F.col("day")
    later = F.col("received_on").isNull() | (F.col("received_on") > F.col("day"))

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    every = by_day.unionByName(nothing).withColumn("day", F.explode(F.array(*map(F.lit, days))))
    return every.groupBy("day").agg(
        total("orders", on).alias("readmitted_orders"), total("lines", on).alias("readmitted_lines"),
        total("net", on).cast(TOTAL).alias("readmitted_net"),
        total("lines", later).alias("waiting_lines"), total("net", later).cast(TOTAL).alias("waiting_net"),
    ).withColumnRenamed("day", "received_on")


def readmit_batch(src: Source, root: str, headers: DataFrame, batch: str) -> None:
    """Readmit the lines of ``headers``, received together on the day ``batch`` (yyyy-MM-dd)."""
    if "update_seq" not in headers.columns:
        headers = headers.withColumn("update_seq", F.lit(0))
    readmit(src, root, headers.withColumn("received_on", F.lit(batch).cast("date")))


def readmit_by_day(src: Source, root: str) -> None:
    """Quarantine lines without a header, then run each day's batch of headers, in order.

    Starts where an earlier run under ``root`` stopped.
    """
    if not has_table(src.spark, root, "order_lines_quarantine"):
        load_with_quarantine(src, root)
    readmit(src, root, src["header_updates"])


def readmit_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines that each daily batch of headers releases from quarantine, and those still waiting."""
    root = run_folder(spark, "readmission")
    readmit_by_day(Source(spark, location), root)
    return read_published(spark, root, "readmissions")


READMIT_QUARANTINED_LINES_SQL = """
WITH l AS (SELECT order_id, quantity * list_price * (1 - coalesce(discount, 0)) AS net
           FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id NOT IN (SELECT order_id FROM order_headers)),
f AS (SELECT order_id, min(received_on) AS day FROM header_updates GROUP BY 1),
w AS (SELECT l.*, f.day FROM l LEFT JOIN f ON l.order_id = f.order_id),
d AS (SELECT DISTINCT received_on FROM header_updates)
SELECT d.received_on, count(DISTINCT w.order_id) FILTER (w.day = d.received_on) AS readmitted_orders,
       count(w.order_id) FILTER (w.day = d.received_on) AS readmitted_lines,
       CAST(coalesce(sum(w.net) FILTER (w.day = d.received_on), 0) AS DECIMAL(38,4)) AS readmitted_net,
       count(w.order_id) FILTER (w.day IS NULL OR w.day > d.received_on) AS waiting_lines,
       CAST(coalesce(sum(w.net) FILTER (w.day IS NULL OR w.day > d.received_on), 0) AS DECIMAL(38,4)) AS waiting_net
FROM d LEFT JOIN w ON true GROUP BY 1
"""
