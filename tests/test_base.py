"""How order lines are dealt out to tasks."""

from starhouse.plans import base
from starhouse.sources.catalog import Source
from tests.conftest import data_dir


def test_more_lines_make_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(base, "LINES_PER_TASK", 10, raising=False)
    lines = spark.range(5000).selectExpr(
        "id DIV 4 AS order_id", "CAST(id % 2 AS int) AS item_id", "1L AS product_id", "1 AS quantity",
        "10.00BD AS list_price", "CAST(NULL AS decimal(4,2)) AS discount",
    )
    src = Source(spark, data_dir("sf0.001")).with_tables(order_lines=lines)
    distinct = base.distinct_lines(src)
    assert distinct.rdd.getNumPartitions() == 500
    assert distinct.count() == 2500
