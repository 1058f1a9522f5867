"""Streaming jobs: final results, and restarts from saved progress after a stop."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.sources.catalog import Source
from starhouse.sources.store import last_commit
from starhouse.streaming import jobs
from starhouse.streaming.merged import MergedTable
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "stream_sales_fact_load": (
        jobs.stream_sales_fact_load, jobs.STREAM_SALES_FACT_LOAD_SQL, ["order_id", "item_id"],
        "order_id bigint, item_id int, product_id bigint, quantity int, store_id int, order_date date, "
        "net_amount decimal(18,4)",
    ),
    "stream_daily_store_revenue": (
        jobs.stream_daily_store_revenue, jobs.STREAM_DAILY_STORE_REVENUE_SQL, ["store_id", "order_date"],
        "store_id int, order_date date, store_name string, line_count bigint, order_count bigint, units bigint, "
        "net_revenue decimal(38,4)",
    ),
    "stream_stock_latest_state": (
        jobs.stream_stock_latest_state, jobs.STREAM_STOCK_LATEST_STATE_SQL, ["store_id", "product_id"],
        "store_id int, product_id bigint, quantity int, counted_at timestamp_ntz, count_id bigint",
    ),
    "stream_shopper_changes_upsert": (
        jobs.stream_shopper_changes_upsert, jobs.STREAM_SHOPPER_CHANGES_UPSERT_SQL, ["customer_id"],
        "customer_id bigint, first_name string, last_name string, phone string, email string, street string, "
        "city string, state string, zip_code string, last_change_seq bigint",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files arriving in order, newest rows last (order made up for the test)."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*df.columns)))
    return [ordered.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _deliver(chunk, folder, name):
    chunk.coalesce(1).write.parquet(os.path.join(folder, name))


def test_sales_fact_survives_restart_and_redelivery(spark, tmp_path):
    src = Source(spark, data_dir("odd"))
    inbox = str(tmp_path / "inbox")
    chunks = _split(src["order_lines"], inbox, 3)
    _deliver(chunks[0], inbox, "a")
    _deliver(chunks[1], inbox, "b")
    sink, progress = str(tmp_path / "fact"), str(tmp_path / "progress")
    first = jobs.run_sales_fact_load(jobs.stream_table(spark, inbox + "/*", "order_lines", 1),
                                     src["order_headers"], sink, progress)
    assert first.count() > 0
    # Stop, then more files arrive: the rest, and copies of lines already loaded.
    _deliver(chunks[2], inbox, "c")
    _deliver(chunks[0].limit(50), inbox, "d")
    final = jobs.run_sales_fact_load(jobs.stream_table(spark, inbox + "/*", "order_lines", 1),
                                     src["order_headers"], sink, progress)
    assert_matches(final, data_dir("odd"), jobs.STREAM_SALES_FACT_LOAD_SQL, ["order_id", "item_id"])


def test_daily_revenue_counts_late_lines_after_restart(spark, tmp_path):
    src = Source(spark, data_dir("sf0.001"))
    inbox = str(tmp_path / "inbox")
    lines = src["order_lines"].join(src["order_headers"].select("order_id", "order_date"), "order_id", "left")
    # Late lines: the oldest orders arrive last.
    late = lines.where(F.year("order_date") <= 2018).drop("order_date")
    early = lines.where((F.year("order_date") > 2018) | F.col("order_date").isNull()).drop("order_date")
    _deliver(early, inbox, "a")
    root, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    run = lambda: jobs.run_daily_store_revenue(
        jobs.stream_table(spark, inbox + "/*", "order_lines", 1), src["order_headers"], src["stores"], root, progress)
    run()
    _deliver(late, inbox, "b")
    _deliver(early.limit(100), inbox, "c")
    final = run()
    assert_matches(final, data_dir("sf0.001"), jobs.STREAM_DAILY_STORE_REVENUE_SQL, ["store_id", "order_date"])


def test_stock_state_ignores_late_older_counts(spark, tmp_path):
    src = Source(spark, data_dir("odd"))
    inbox = str(tmp_path / "inbox")
    counts = src["stock_counts"]
    newest = counts.where(F.col("counted_at") >= "2021-01-01")
    oldest = counts.where(F.col("counted_at") < "2021-01-01")
    _deliver(newest, inbox, "a")
    root, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    run = lambda: jobs.run_stock_latest_state(jobs.stream_table(spark, inbox + "/*", "stock_counts", 1), root, progress)
    run()
    _deliver(oldest, inbox, "b")
    final = run()
    assert_matches(final, data_dir("odd"), jobs.STREAM_STOCK_LATEST_STATE_SQL, ["store_id", "product_id"])


def test_shopper_upsert_late_changes_and_restart(spark, tmp_path):
    src = Source(spark, data_dir("odd"))
    inbox = str(tmp_path / "inbox")
    feed = src["shopper_updates"]
    high = feed.where(F.col("change_seq") % 2 == 0)
    low = feed.where(F.col("change_seq") % 2 == 1)
    _deliver(high, inbox, "a")
    root, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    run = lambda: jobs.run_shopper_changes_upsert(
        jobs.stream_table(spark, inbox + "/*", "shopper_updates", 1), src["shoppers"], root, progress)
    run()
    # Interleaved, partly older changes arrive after a stop, plus redelivered copies.
    _deliver(low, inbox, "b")
    _deliver(high.limit(20), inbox, "c")
    final = run()
    assert_matches(final, data_dir("odd"), jobs.STREAM_SHOPPER_CHANGES_UPSERT_SQL, ["customer_id"])


def test_compacted_tables_match_and_streams_go_on(spark, tmp_path):
    df = jobs.compact_streamed_tables(spark, data_dir("odd"))
    assert_schema(df, "table_name string, changes bigint, rows_before bigint, rows_after bigint, matches boolean, "
                      "files_before bigint, files_after bigint")
    assert all(r.files_after <= r.files_before for r in df.collect())
    assert_matches(df.drop("files_before", "files_after"), data_dir("odd"), jobs.COMPACT_STREAMED_TABLES_SQL, ["table_name"])

    counts, inbox, root = Source(spark, data_dir("odd"))["stock_counts"], str(tmp_path / "inbox"), str(tmp_path / "out")
    run = lambda: jobs.run_stock_latest_state(
        jobs.stream_table(spark, inbox + "/*", "stock_counts", 1), root, str(tmp_path / "progress"))
    for k in range(3):
        _deliver(counts.where(F.col("count_id") % 3 == k), inbox, str(k))
        final, table = run(), jobs.stock_table(root)
        table.compact(spark)
        assert table.files(spark) == 1
        last = last_commit(spark, root)
        table.compact(spark)
        assert last_commit(spark, root) == last
    assert_matches(run(), data_dir("odd"), jobs.STREAM_STOCK_LATEST_STATE_SQL, ["store_id", "product_id"])


def test_a_replayed_batch_is_added_once_and_old_files_go(spark, tmp_path):
    table = MergedTable(str(tmp_path), "t", lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v")))
    for batch in ("0", "1", "1"):
        table.add(spark.createDataFrame([(1, 5), (2, 1)], "k int, v long"), batch)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 10), (2, 2)]
    table.compact(spark)
    table.remove_old_files(spark)
    assert len(os.listdir(tmp_path / "t")) == 1
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 10), (2, 2)]
