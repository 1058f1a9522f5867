"""Updates of a loaded warehouse against a full reload, and lines moving out of quarantine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starhouse.plans import updating
from starhouse.plans.warehouse import load_star_schema
from starhouse.sources.catalog import Source
from starhouse.sources.store import published_tables, read_published
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_updated_fact_matches_sql(spark, scale):
    df = updating.update_warehouse_from_changes(spark, data_dir(scale))
    assert_schema(df, "order_id bigint, item_id int, customer_key bigint, store_key int, staff_key int, product_key bigint, "
                      "order_date_key int, shipped_date_key int, order_status tinyint, net_amount decimal(18,4)")
    assert_matches(df, data_dir(scale), updating.UPDATE_WAREHOUSE_FROM_CHANGES_SQL, ["order_id", "item_id"])


def test_untouched_years_keep_their_files(spark, tmp_path):
    src, root = Source(spark, data_dir("odd")), str(tmp_path)
    load_star_schema(src, root)
    before = published_tables(spark, root)["fact_sales"]
    # Made-up change: one order of 2018 moves to 2020, and no shopper changes.
    order = src["order_headers"].where("year(order_date) = 2018").join(src["order_lines"], "order_id", "left_semi").limit(1)
    moved = order.withColumn("order_date", F.lit("2020-05-05").cast("date")).select(F.lit(1).cast("bigint").alias("update_seq"), F.current_date().alias("received_on"), "*")
    src = src.with_tables(header_updates=moved.cache(), shopper_updates=src["shopper_updates"].limit(0))
    assert updating.update_star_schema(src, root)
    after = published_tables(spark, root)["fact_sales"]
    changed = {f.split("/")[1] for f in set(before.folders) ^ set(after.folders)}
    assert changed == {"order_year=2018", "order_year=2020"}
    assert after.read(spark).count() == before.read(spark).count()


@pytest.mark.parametrize("scale", ["odd"])
def test_readmissions_match_sql_and_survive_a_stop(spark, scale, tmp_path, monkeypatch):
    src, root, commit, left = Source(spark, data_dir(scale)), str(tmp_path), updating.commit, [5]

    def stops(*args):
        left[0] -= 1
        if not left[0]:
            raise RuntimeError("stopped between write and commit")
        return commit(*args)

    every = src["order_lines"].dropDuplicates(["order_id", "item_id"]).count()
    with monkeypatch.context() as patch:
        patch.setattr(updating, "commit", stops)
        with pytest.raises(RuntimeError):
            updating.readmit_by_day(src, root)

    def both():
        fact, held = read_published(spark, root, "fact_sales"), read_published(spark, root, "order_lines_quarantine")
        assert fact.count() + held.count() == every
        assert fact.join(held, ["order_id", "item_id"], "left_semi").count() == 0
        return fact

    both()
    updating.readmit_by_day(src, root)
    fact = both()
    report = read_published(spark, root, "readmissions")
    assert_schema(report, "received_on date, readmitted_orders bigint, readmitted_lines bigint, readmitted_net decimal(38,4), "
                          "waiting_lines bigint, waiting_net decimal(38,4)")
    assert_matches(report, data_dir(scale), updating.READMIT_QUARANTINED_LINES_SQL, ["received_on"])
    assert fact.where("order_status is null or order_date_key = -1").count() == 0
    updating.readmit_batch(src, root, src["header_updates"], dt.date(2025, 1, 1).isoformat())
    assert read_published(spark, root, "readmissions").count() == report.count()


def test_each_day_moves_folders_and_leaves_waiting_lines_in_place(spark, tmp_path):
    src, root = Source(spark, data_dir("odd")), str(tmp_path)
    # Made-up orders: 1 has its header, 2 gets it on the first day, 3 on the second and again on the third, 4 never.
    header = src["order_headers"].limit(1).drop("order_id")
    lines = spark.createDataFrame([(o, i, 1, 1, 10, None) for o in (1, 2, 3, 4) for i in (1, 2)], "order_id long, item_id int, product_id long, quantity int, list_price int, discount int")
    lines = lines.select(*[F.col(f.name).cast(f.dataType) for f in src["order_lines"].schema])
    feed = spark.createDataFrame([(1, "2025-01-01", 2), (2, "2025-01-02", 3), (3, "2025-01-03", 3)], "update_seq long, day string, order_id long")
    feed = feed.select("update_seq", F.col("day").cast("date").alias("received_on"), "order_id")
    src = src.with_tables(
        order_headers=spark.range(1, 2).toDF("order_id").crossJoin(header).select(*src["order_headers"].columns).cache(),
        order_lines=lines, header_updates=feed.crossJoin(header).select(*src["header_updates"].columns).cache(),
    )
    updating.readmit_by_day(src, root)
    rows = sorted((r.received_on.day, *map(int, tuple(r)[1:])) for r in read_published(spark, root, "readmissions").collect())
    assert rows == [(1, 1, 2, 20, 4, 40), (2, 1, 2, 20, 2, 20), (3, 0, 0, 0, 2, 20)]
    held = [published_tables(spark, root, at)["order_lines_quarantine"] for at in (2, 3, 4)]
    assert [sorted({r.order_id for r in t.read(spark).collect()}) for t in held] == [[3, 4], [4], [4]]
    assert set(held[0].folders) > set(held[1].folders) == set(held[2].folders)
    assert [read_published(spark, root, "fact_sales", at).count() for at in (1, 2, 3, 4)] == [2, 4, 6, 6]
