"""Loads of a source table that arrives in deliveries of several files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.catalog import declared_schema
from starhouse.sources.footers import file_paths, file_schemas
from starhouse.sources.store import batches_done, commit, has_table, publish, write
from starhouse.sources.workspace import materialize


def inspect_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """How the files of each delivery, a folder within ``folder``, differ from a table's declared schema.

    Returns ``delivery``, the names of ``missing_columns``, ``extra_columns`` and
    ``mistyped_columns`` of any of its files, ``delivered_rows`` and ``files``. Names are
    case-sensitive and the order of columns does not matter. Only file footers are read.
    """
    declared = declared_schema(table)
    names = F.array(*(F.lit(f.name) for f in declared))
    types = F.create_map(*(F.lit(x) for f in declared for x in (f.name, f.dataType.simpleString())))
    columns = F.arrays_zip("names", "types")
    mistyped = F.transform(F.filter(columns, lambda c: F.try_element_at(types, c["names"]) != c["types"]), lambda c: c["names"])
    files = file_schemas(file_paths(spark, folder)).select(
        F.element_at(F.split("path", "/"), -2).alias("delivery"), "path", "row_count",
        F.array_except(names, "names").alias("missing"), F.array_except("names", names).alias("extra"), mistyped.alias("mistyped"),
    )

    def any_of(c: str) -> F.Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(f"{c}_columns")

    return files.groupBy("delivery").agg(
        any_of("missing"), any_of("extra"), any_of("mistyped"),
        F.sum("row_count").alias("delivered_rows"), F.collect_list("path").alias("files"),
    )


def load_deliveries(spark: SparkSession, folder: str, table: str, root: str) -> DataFrame:
    """Append each delivery whose files all have the declared schema; the others wait to be mended.

    A delivery is loaded whole or not at all, and never twice. ``<table>_refused`` lists the
    deliveries that wait, with their files. Returns the inspection of all deliveries with
    ``loaded_rows``, which counts what earlier runs loaded too.
    """
    declared = declared_schema(table)
    found = materialize(inspect_deliveries(spark, folder, table))
    fits = (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0) & (F.size("mistyped_columns") == 0)
    if not has_table(spark, root, table):
        publish(spark.createDataFrame([], declared), root, table)
    done = batches_done(spark, root)
    for row in found.where(fits).orderBy("delivery").collect():  # one row for each delivery
        if row.delivery not in done:
            rows = spark.read.schema(declared).parquet(*row.files)
            commit(spark, root, [write(rows, root, table, replaces=())], batch=row.delivery)
    done = batches_done(spark, root)
    loaded = F.col("delivery").isin(*done) if done else F.lit(False)
    publish(found.where(~loaded), root, f"{table}_refused")
    return found.withColumn("loaded_rows", F.when(loaded, F.col("delivered_rows")).otherwise(0)).drop("files")
