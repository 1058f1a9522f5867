"""Streaming loads that keep the warehouse current as source files arrive.

Every job reads new Parquet files of a source table as a stream, keeps its
progress in a checkpoint folder (so a stopped job resumes where it left off,
with no input lost or processed twice) and runs with ``availableNow``: it
works through everything that has arrived, in as many micro-batches as the
rate limit asks for, and stops. Re-delivered copies are dropped by stateful
de-duplication; late rows are never dropped, because no watermark discards
them. Results land either in an exactly-once file sink or in a published table
that each micro-batch adds its changes to (``merged.py``). Its commit names the
batch, so a batch that is replayed after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL, net_amount
from starhouse.operators.scalars import attach_scalars
from starhouse.plans.snapshots import verify_copy
from starhouse.sources.catalog import Source, declared_schema, table_glob
from starhouse.sources.store import last_commit
from starhouse.sources.workspace import materialize, run_folder
from starhouse.streaming.merged import MergedTable

SHOPPER_TEXT = ["first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code"]


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a source table under ``path`` (a folder or glob), read with its declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Sales fact ------------------------------------------------------------------

def sales_fact_stream(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines (copies dropped, also across batches) with their header's store and date."""
    return (
        lines.dropDuplicates(["order_id", "item_id"])
        .join(headers.select("order_id", "store_id", "order_date"), "order_id", "left")
        .select(
            "order_id", "item_id", "product_id", "quantity", "store_id", "order_date",
            net_amount().alias("net_amount"),
        )
    )


def run_sales_fact_load(lines: DataFrame, headers: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append new distinct lines to the fact at ``sink`` exactly once; returns the fact as published."""
    _run(sales_fact_stream(lines, headers).writeStream.format("parquet").outputMode("append").option("path", sink),
         checkpoint)
    return lines.sparkSession.read.parquet(sink)


def stream_sales_fact_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream order lines into the sales fact, exactly once, resumable after a stop."""
    root = run_folder(spark, "stream_sales_fact")
    lines = stream_table(spark, table_glob(location, "order_lines"), "order_lines")
    return run_sales_fact_load(lines, Source(spark, location)["order_headers"], f"{root}/fact", f"{root}/_progress")


# Daily store revenue ---------------------------------------------------------

def daily_revenue_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """What each distinct line adds to its store's day. An order is counted once, by its first line to arrive."""
    placed = lines.dropDuplicates(["order_id", "item_id"]).join(
        headers.select("order_id", "store_id", "order_date"), "order_id"
    )
    line_rows = placed.select(
        "store_id", "order_date", F.lit(1).cast("bigint").alias("line_count"), F.lit(0).cast("bigint").alias("order_count"),
        F.col("quantity").cast("bigint").alias("units"), net_amount().cast(TOTAL).alias("net_revenue"),
    )
    first_lines = placed.dropDuplicates(["order_id"]).select(
        "store_id", "order_date", F.lit(0).cast("bigint").alias("line_count"), F.lit(1).cast("bigint").alias("order_count"),
        F.lit(0).cast("bigint").alias("units"), F.lit(0).cast(TOTAL).alias("net_revenue"),
    )
    return line_rows.unionByName(first_lines)


def add_up_days(rows: DataFrame) -> DataFrame:
    """One row per store and day."""
    return rows.groupBy("store_id", "order_date").agg(
        *(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in ("line_count", "order_count", "units", "net_revenue"))
    )


def daily_revenue_table(root: str) -> MergedTable:
    return MergedTable(root, "daily_store_revenue", add_up_days)


def _add_batches(table: MergedTable):
    """Add each micro-batch, merged by itself first."""
    return lambda batch, batch_id: table.add(table.merge(batch), str(batch_id))


def run_daily_store_revenue(lines: DataFrame, headers: DataFrame, stores: DataFrame, root: str,
                            checkpoint: str) -> DataFrame:
    """Keep the daily table at ``root`` current; each micro-batch adds the days that it touches."""
    table = daily_revenue_table(root)
    _run(daily_revenue_rows(lines, headers).writeStream.foreachBatch(_add_batches(table)), checkpoint)
    names = stores.select("store_id", "store_name")
    return table.read(lines.sparkSession).join(names, "store_id", "left").select(
        "store_id", "order_date", "store_name", "line_count", "order_count", "units", "net_revenue"
    )


def stream_daily_store_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily net revenue per store, kept current while order lines stream in, late lines included."""
    src = Source(spark, location)
    root = run_folder(spark, "stream_daily_revenue")
    lines = stream_table(spark, table_glob(src.location, "order_lines"), "order_lines")
    return run_daily_store_revenue(lines, src["order_headers"], src["stores"], root, f"{root}/_progress")


# Latest stock per store and product --------------------------------------------

def latest_counts(counts: DataFrame) -> DataFrame:
    """The valid count with the latest counted_at (then highest count_id) per store and product.

    A max over (counted_at, count_id, quantity) is order-free, so late uploads
    and repeated copies can never replace a newer count.
    """
    valid = counts.where(F.col("quantity").isNotNull() & (F.col("quantity") >= 0))
    latest = valid.groupBy("store_id", "product_id").agg(
        F.max(F.struct("counted_at", "count_id", "quantity")).alias("c")
    )
    return latest.select("store_id", "product_id", "c.quantity", "c.counted_at", "c.count_id")


def stock_table(root: str) -> MergedTable:
    return MergedTable(root, "stock_latest", latest_counts)


def run_stock_latest_state(counts: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep the latest-count table at ``root`` current; each micro-batch adds its own latest counts."""
    table = stock_table(root)
    _run(counts.writeStream.foreachBatch(_add_batches(table)), checkpoint)
    return table.read(counts.sparkSession)


def stream_stock_latest_state(spark: SparkSession, location: str) -> DataFrame:
    """Latest valid shelf count per store and product from streamed scanner uploads."""
    root = run_folder(spark, "stream_stock_latest")
    counts = stream_table(spark, table_glob(location, "stock_counts"), "stock_counts")
    return run_stock_latest_state(counts, root, f"{root}/_progress")


# Shopper change feed -----------------------------------------------------------

def newest_records(rows: DataFrame) -> DataFrame:
    """Per shopper the record with the highest ``last_change_seq``; one without any is the oldest.

    Deleted shoppers stay as rows marked ``deleted``, so that a change arriving late with a
    lower number never revives one.
    """
    values = ["last_change_seq", *SHOPPER_TEXT, "deleted"]
    newest = rows.groupBy("customer_id").agg(F.max(F.struct(*values)).alias("r"))
    return newest.select("customer_id", *(F.col(f"r.{c}").alias(c) for c in [*SHOPPER_TEXT, "last_change_seq", "deleted"]))


def shoppers_table(root: str) -> MergedTable:
    return MergedTable(root, "shoppers_state", newest_records)


def shoppers_now(table: MergedTable, spark: SparkSession, at: int | None = None) -> DataFrame:
    """The shoppers that readers see: without deleted ones."""
    return table.read(spark, at).where(~F.col("deleted")).select("customer_id", *SHOPPER_TEXT, "last_change_seq")


def run_shopper_changes_upsert(changes: DataFrame, shoppers: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Add each micro-batch of changes to the published shoppers at ``root``, which start as ``shoppers``."""
    spark, table = changes.sparkSession, shoppers_table(root)
    if not table.exists(spark):
        table.add(shoppers.select(
            "customer_id", *SHOPPER_TEXT, F.lit(None).cast("bigint").alias("last_change_seq"), F.lit(False).alias("deleted")
        ))
    rows = changes.select(
        "customer_id", *SHOPPER_TEXT, F.col("change_seq").alias("last_change_seq"), (F.col("op") == "D").alias("deleted")
    )
    _run(rows.writeStream.foreachBatch(_add_batches(table)), checkpoint)
    return shoppers_now(table, spark)


def stream_shopper_changes_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Apply the shopper change feed as a stream, keeping the current record of each shopper."""
    src = Source(spark, location)
    root = run_folder(spark, "stream_shoppers")
    changes = stream_table(spark, table_glob(src.location, "shopper_updates"), "shopper_updates")
    return run_shopper_changes_upsert(changes, src["shoppers"], root, f"{root}/_progress")


# Compaction ----------------------------------------------------------------------

def compacted(table: MergedTable, spark: SparkSession, name: str, changes: DataFrame, seen=MergedTable.read) -> DataFrame:
    """Compact a streamed table and compare what readers see before and after.

    ``changes`` has one row with the number of ``changes`` streamed in. ``seen`` reads the
    table as its readers do.
    """
    before, files = last_commit(spark, table.root), table.files(spark)
    table.compact(spark)
    proof = verify_copy({name: (seen(table, spark, at=before), seen(table, spark))})
    proof = materialize(attach_scalars(proof, changes))
    table.remove_old_files(spark)
    return proof.select(
        "table_name", "changes", F.col("source_rows").alias("rows_before"), F.col("copy_rows").alias("rows_after"), "matches",
        F.lit(files).cast("bigint").alias("files_before"), F.lit(table.files(spark)).cast("bigint").alias("files_after"),
    )


def compact_streamed_tables(spark: SparkSession, location: str) -> DataFrame:
    """Fill three tables by streams, then fold the changes that they added into compact tables."""
    src, root = Source(spark, location), run_folder(spark, "streamed_tables")

    def stream(table: str) -> DataFrame:
        return stream_table(spark, table_glob(src.location, table), table)

    run_shopper_changes_upsert(stream("shopper_updates"), src["shoppers"], root, f"{root}/_progress/shoppers")
    run_stock_latest_state(stream("stock_counts"), root, f"{root}/_progress/stock")
    run_daily_store_revenue(stream("order_lines"), src["order_headers"], src["stores"], root, f"{root}/_progress/revenue")
    counts = src["stock_counts"].where("quantity >= 0")
    lines = src["order_lines"].join(src["order_headers"].select("order_id"), "order_id", "left_semi")
    out = compacted(shoppers_table(root), spark, "shoppers", src["shopper_updates"].agg(F.count_distinct("change_seq").alias("changes")), shoppers_now)
    for table, name, changes in (
        (stock_table(root), "stock_latest", counts.agg(F.count_distinct("count_id").alias("changes"))),
        (daily_revenue_table(root), "daily_revenue", lines.agg(F.count_distinct("order_id", "item_id").alias("changes"))),
    ):
        out = out.unionByName(compacted(table, spark, name, changes))
    return out


COMPACT_STREAMED_TABLES_SQL = """
WITH s AS (SELECT (SELECT count(DISTINCT change_seq) FROM shopper_updates) AS n, count(*) AS r FROM (
    SELECT customer_id FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM shopper_updates)
    UNION ALL SELECT customer_id FROM shopper_updates GROUP BY 1 HAVING arg_max(op, change_seq) <> 'D')),
k AS (SELECT count(DISTINCT count_id) AS n, count(DISTINCT (store_id, product_id)) AS r FROM stock_counts WHERE quantity >= 0),
d AS (SELECT count(DISTINCT (order_id, item_id)) AS n, count(DISTINCT (store_id, order_date)) AS r FROM order_lines JOIN order_headers USING (order_id))
SELECT t AS table_name, n AS changes, r AS rows_before, r AS rows_after, true AS matches
FROM (SELECT 'shoppers' AS t, * FROM s UNION ALL SELECT 'stock_latest', * FROM k UNION ALL SELECT 'daily_revenue', * FROM d)
"""

STREAM_SALES_FACT_LOAD_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.item_id, l.product_id, l.quantity, h.store_id, h.order_date,
       CAST(l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS DECIMAL(18,4)) AS net_amount
FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id
"""

STREAM_DAILY_STORE_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT h.store_id, h.order_date, s.store_name, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS order_count, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS DECIMAL(38,4)) AS net_revenue
FROM l JOIN order_headers h ON l.order_id = h.order_id LEFT JOIN stores s ON h.store_id = s.store_id
GROUP BY 1, 2, 3
"""

STREAM_STOCK_LATEST_STATE_SQL = """
SELECT store_id, product_id, arg_max(quantity, (counted_at, count_id)) AS quantity, max(counted_at) AS counted_at,
       arg_max(count_id, (counted_at, count_id)) AS count_id
FROM stock_counts WHERE quantity >= 0 GROUP BY 1, 2
"""

STREAM_SHOPPER_CHANGES_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM shopper_updates),
l AS (SELECT c.* FROM c JOIN (SELECT customer_id, max(change_seq) AS m FROM c GROUP BY 1) x
      ON c.customer_id = x.customer_id AND c.change_seq = x.m)
SELECT customer_id, first_name, last_name, phone, email, street, city, state, zip_code,
       CAST(NULL AS BIGINT) AS last_change_seq
FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM l)
UNION ALL
SELECT customer_id, first_name, last_name, phone, email, street, city, state, zip_code, change_seq
FROM l WHERE op <> 'D'
"""
