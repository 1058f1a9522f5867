"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.workspace import run_folder

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read from there.

    Later steps then read the same rows whatever happens to the executors that
    computed them, and a plan that uses them twice does not compute them twice.
    """
    folder = run_folder(df.sparkSession, purpose)
    if (noted := _noted.get()) is not None:
        noted.append(folder)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Note in ``folders`` where ``saved`` writes, so that the tables can be removed when done with."""
    token = _noted.set(folders)
    try:
        yield
    finally:
        _noted.reset(token)


def remove_unread(spark: SparkSession, folders: list[str], docs: DataFrame) -> None:
    """Delete tables that ``saved`` wrote in this run, but for those that ``docs`` still reads."""
    read = docs.inputFiles()
    for folder in list(folders):
        tail = folder.rsplit("/", 2)[-2:]
        if not any("/".join(tail) in file for file in read):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            folders.remove(folder)


def table(spark, location: str, name: str) -> DataFrame:
    """One of the Parquet tables in the folder ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")
