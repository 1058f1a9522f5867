"""Schema checks of every file, and deliveries that wait until they are mended."""

import shutil

import pytest
from pyspark.sql import functions as F

from starhouse.plans.deliveries import load_deliveries
from starhouse.plans.profiling import require_source_schemas, schema_report
from starhouse.sources import footers
from starhouse.sources.catalog import SOURCE_TABLES, SchemaDriftError, Source
from starhouse.sources.store import read_published
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def headers(spark):
    return Source(spark, data_dir("odd"))["order_headers"]


def test_a_column_missing_from_the_second_file_stops_the_load(spark, headers, tmp_path):
    for table in SOURCE_TABLES:
        if table != "order_headers":
            (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir('odd')}/{table}.parquet")
    folder = str(tmp_path / "order_headers.parquet")
    headers.coalesce(1).write.parquet(folder)
    require_source_schemas(spark, str(tmp_path))
    headers.drop("staff_id").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaDriftError):
        require_source_schemas(spark, str(tmp_path))
    with pytest.raises(SchemaDriftError):
        Source(spark, str(tmp_path))["order_headers"]
    report = {r.table_name: (r.stored_columns, r.missing, r.ok) for r in schema_report(spark, str(tmp_path)).collect()}
    assert report["order_headers"] == (9, 1, False) and report["stores"][2]


@pytest.mark.parametrize("direct", [True, False])
def test_refused_deliveries_load_once_mended(spark, headers, tmp_path, monkeypatch, direct):
    inbox, root = tmp_path / "inbox", str(tmp_path / "out")
    if not direct:  # as if only Spark could reach the files
        monkeypatch.setattr(footers, "_footers", lambda batches: (
            footers.pa.RecordBatch.from_pylist([{"path": p} for p in b.column(0).to_pylist()], schema=footers.pa.schema(
                [("path", "string"), ("names", footers.pa.list_(footers.pa.string())), ("types", footers.pa.list_(footers.pa.string())), ("row_count", "int64")]))
            for b in batches))

    def deliver(name, *parts):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(str(inbox / name))

    def load():
        return {r.delivery: tuple(r)[1:] for r in load_deliveries(spark, str(inbox), "order_headers", root).collect()}

    ten = headers.limit(10)
    deliver("a", ten.select(*reversed(ten.columns)), ten)
    deliver("b", ten, ten.withColumn("store_id", F.col("store_id").cast("long")).withColumnRenamed("staff_id", "Staff_id"))
    for _ in range(2):
        assert load() == {"a": ([], [], [], 20, 20), "b": (["staff_id"], ["Staff_id"], ["store_id"], 20, 0)}
        assert read_published(spark, root, "order_headers").count() == 20
    shutil.rmtree(inbox / "b")
    deliver("b", ten)
    assert load()["b"] == ([], [], [], 10, 10)
    assert read_published(spark, root, "order_headers").exceptAll(ten.unionAll(ten).unionAll(ten)).count() == 0
    assert read_published(spark, root, "order_headers_refused").count() == 0
