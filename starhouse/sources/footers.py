"""The schema of every Parquet file of a table, read from the file footers by the executors.

A table's files need not agree: a later delivery may lack a column or store it with
another type. Spark itself looks at one footer, or merges all into one schema in which a
missing column no longer shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

_FOOTERS = "path string, names array<string>, types array<string>, row_count long"


def file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every Parquet file below ``folder``; lists files and reads none."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.load(folder).select("path")


def file_schemas(paths: DataFrame) -> DataFrame:
    """Column ``names`` and ``types`` and the ``row_count`` of each file in ``paths``."""
    spark = paths.sparkSession
    read = paths.select("path").mapInArrow(_footers, _FOOTERS).checkpoint(eager=True)
    unread = [r.path for r in read.where("names is null").select("path").collect()]
    if not unread:
        return read
    # A store that only Spark reaches: one small read for each file.
    with ThreadPoolExecutor(8) as pool:
        rows = list(pool.map(lambda path: _read_by_spark(spark, path), unread))
    return read.where("names is not null").unionByName(spark.createDataFrame(rows, _FOOTERS))


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "names", "types", "row_count"]
    kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
    for batch in batches:
        rows = []
        for path in batch.column(0).to_pylist():
            try:
                store, place = pyarrow.fs.FileSystem.from_uri(path)
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                rows.append((path, None, None, None))
                continue
            with pyarrow.parquet.ParquetFile(place, filesystem=store) as file:
                schema = file.schema_arrow
                types = [from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString() for f in schema]
                rows.append((path, schema.names, types, file.metadata.num_rows))
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _read_by_spark(spark: SparkSession, path: str) -> tuple:
    df = spark.read.parquet(path)
    return path, df.columns, [f.dataType.simpleString() for f in df.schema], df.count()


def distinct_schemas(df: DataFrame) -> list[StructType]:
    """Each schema that the files behind ``df``, a plain read of Parquet files, have."""
    files = df.inputFiles()
    if len(files) < 2:
        return [df.schema]
    paths = df.sparkSession.createDataFrame([(f,) for f in files], "path string")
    found = file_schemas(paths).select(F.arrays_zip("names", "types").alias("columns")).distinct().collect()
    return [StructType.fromDDL(", ".join(f"`{c.names}` {c.types}" for c in row.columns)) for row in found]
