"""Published tables: Parquet folders and a log of commits that says which of them count.

Plain Parquet has no transactions and a job must not overwrite the folder it
reads, so each write goes to a brand-new folder and becomes visible by one record
in the log of the tables' root. A record lists the partitions written and what
they replace: the whole table, the partitions named, or nothing (an append). A
commit of several tables is one file, so readers see all of it or nothing, and
partitions that a commit does not touch keep their files.

Commits are numbered by the log, not by a clock. A run stopped part way leaves
folders that no record names, so rerunning gives the same tables without
duplicates or losses. Commits may name the batch they load; a job that asks for the
batches done never loads one twice. One job at a time may write to a root.
Earlier folders stay in place for readers still using them and for reads of an
earlier state.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starhouse.sources.workspace import new_run_id

_LOG = "_commits"
_LOG_SCHEMA = (
    "number long, batch string, table_name string, folder string, partition_by array<string>, "
    "partitions array<string>, replaces array<string>, columns string"
)
#: The column that Spark sees in the names of the folders written.
_VERSION = "table_version"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Written:
    """A write that no reader sees before it is committed.

    ``partitions`` are the folders written below ``folder`` ('' for all of it).
    ``replaces`` names the partitions that it stands for from now on; None means the
    whole table, and no partition an append.
    """

    table_name: str
    folder: str
    partition_by: tuple[str, ...]
    partitions: tuple[str, ...]
    replaces: tuple[str, ...] | None
    columns: str

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """The rows written, before they are committed."""
        folders = tuple(f"{self.folder}/{p}".rstrip("/") for p in self.partitions)
        return PublishedTable(_home(root, self.table_name), self.partition_by, folders, _schema(self.columns)).read(spark)


def partition_name(columns: tuple[str, ...], values) -> str:
    """The folder of one partition, as in ``order_year=2024``; for whole numbers, dates and null."""
    return "/".join(f"{c}={_NO_VALUE if v is None else v}" for c, v in zip(columns, values, strict=True))


def write(
    df: DataFrame, root: str, table: str, partition_by: tuple[str, ...] = (), replaces: tuple[str, ...] | None = None,
    gather: bool = True,
) -> Written:
    """Write ``df`` to a new folder of ``table``, to be committed later.

    ``gather`` brings the rows of a partition together, so that few files are written, which
    shuffles all rows. Without it each task writes a file for every partition that it has rows
    of: right for rows read from a table with that partitioning, and for tasks with many rows.
    """
    folder = f"{_VERSION}={new_run_id()}"
    path = f"{_home(root, table)}/{folder}"
    if partition_by:
        # Rows of one partition come together, so that few files are written; large ones are split.
        rows = df.hint("rebalance", *partition_by) if gather else df
        rows.write.partitionBy(*partition_by).parquet(path)
        files = df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()
        partitions = sorted({unquote(f).split(f"/{folder}/", 1)[1].rpartition("/")[0] for f in files})
    else:
        df.write.parquet(path)
        partitions = [""]
    return Written(table, folder, tuple(partition_by), tuple(partitions), replaces, df.schema.json())


def write_batches(df: DataFrame, root: str, table: str, partition_by: tuple[str, ...] = ()) -> dict[str, Written]:
    """Write the rows of several batches at once, each to be committed on its own as an append.

    The column ``batch`` names the batch of a row, in letters, digits and dashes, and is not
    stored. Returns the write of each batch that has rows.
    """
    spark, home, run = df.sparkSession, _home(root, table), new_run_id()
    stored = df.drop("batch")
    rows = df.withColumn(_VERSION, F.concat(F.lit(f"{run}-"), "batch")).drop("batch")
    parts = (_VERSION, *partition_by)
    # Versions lie side by side in the table's folder; this one adds its own and touches no other.
    rows.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(home)
    pattern = f"{home}/{_VERSION}={run}-*"
    try:
        files = spark.read.schema(stored.schema).option("basePath", home).parquet(pattern).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    found: dict[str, set[str]] = {}
    for file in files:
        version, _, inside = unquote(file).split(f"/{_VERSION}={run}-", 1)[1].partition("/")
        found.setdefault(version, set()).add(inside.rpartition("/")[0])
    return {
        name: Written(table, f"{_VERSION}={run}-{name}", tuple(partition_by), tuple(sorted(inside)), (), stored.schema.json())
        for name, inside in found.items()
    }


def commit(spark: SparkSession, root: str, writes: list[Written], batch: str | None = None) -> int:
    """Make writes visible together; returns the commit's number."""
    number = 1 + last_commit(spark, root)
    rows = [
        (number, batch, w.table_name, w.folder, list(w.partition_by), list(w.partitions), None if w.replaces is None else list(w.replaces), w.columns)
        for w in writes
    ]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{_LOG}")
    return number


def write_together(
    root: str, tables: dict[str, tuple[DataFrame, tuple[str, ...]]], parallel: int = 8, in_place: Collection[str] = ()
) -> list[Written]:
    """Write several whole tables at once, to be committed later.

    Rows of the tables named by ``in_place`` are written by the tasks that have them (see ``write``).

    The writes are independent Spark jobs submitted from a few driver
    threads, so small tables do not wait for each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write, df, root, name, parts, gather=name not in in_place) for name, (df, parts) in tables.items()]
        return [f.result() for f in futures]


def publish(df: DataFrame, root: str, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace all of ``table`` under ``root`` by ``df``."""
    commit(df.sparkSession, root, [write(df, root, table, partition_by)])


def publish_together(
    spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, tuple[str, ...]]], parallel: int = 8,
    in_place: Collection[str] = (),
) -> None:
    """Replace several tables at once; nothing becomes visible until every write has succeeded."""
    commit(spark, root, write_together(root, tables, parallel, in_place))


def _home(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _schema(columns: str) -> StructType:
    return StructType.fromJson(json.loads(columns))


def _log(spark: SparkSession, root: str) -> list[Row]:
    """All records: one for each table in each commit, oldest first."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).json(f"{root.rstrip('/')}/{_LOG}").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(rows, key=lambda r: r.number)


def last_commit(spark: SparkSession, root: str) -> int:
    """The number of the newest commit under ``root``, 0 if there is none."""
    return max((r.number for r in _log(spark, root)), default=0)


def batches_done(spark: SparkSession, root: str) -> set[str]:
    """Names of the batches that commits under ``root`` have loaded."""
    return {r.batch for r in _log(spark, root) if r.batch is not None}


@dataclass(frozen=True)
class PublishedTable:
    """What readers see of one table: its folders, partition columns and schema."""

    home: str
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        names = self.schema.fieldNames()
        if not self.folders:
            return spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField(_VERSION, StringType())])
        paths = [f"{self.home}/{folder}" for folder in self.folders]
        return spark.read.schema(schema).option("basePath", self.home).parquet(*paths).select(*names)


def published_tables(spark: SparkSession, root: str, at: int | None = None) -> dict[str, PublishedTable]:
    """Every table under ``root``, as of commit number ``at`` or now."""
    found: dict[str, PublishedTable] = {}
    folders: dict[str, dict[str, list[str]]] = {}
    for record in _log(spark, root):
        if at is not None and record.number > at:
            break
        name = record.table_name
        held = folders.setdefault(name, {})
        for partition in list(held) if record.replaces is None else record.replaces:
            held.pop(partition, None)
        for partition in record.partitions:
            held.setdefault(partition, []).append(f"{record.folder}/{partition}".rstrip("/"))
        found[name] = PublishedTable(_home(root, name), tuple(record.partition_by), (), _schema(record.columns))
    return {name: replace(t, folders=tuple(f for fs in folders[name].values() for f in fs)) for name, t in found.items()}


def read_published(spark: SparkSession, root: str, table: str, at: int | None = None) -> DataFrame:
    """A published table as readers see it, or saw it after commit number ``at``."""
    tables = published_tables(spark, root, at)
    if table not in tables:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return tables[table].read(spark)


def has_table(spark: SparkSession, root: str, table: str) -> bool:
    """Whether ``table`` has been committed under ``root``."""
    return table in published_tables(spark, root)


def remove(spark: SparkSession, root: str, writes: list[Written]) -> None:
    """Delete what this run wrote and readers no longer need; folders that still count are kept."""
    needed = {f"{t.home}/{f}".split(f"/{_VERSION}=")[1].split("/")[0] for t in published_tables(spark, root).values() for f in t.folders}
    for w in writes:
        if w.folder.removeprefix(f"{_VERSION}=") not in needed:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{_home(root, w.table_name)}/{w.folder}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def conform_to(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto a fixed target schema: exact column names, cast to the target types.

    A missing column fails at once; a value that does not fit its target type
    fails the write (ANSI casts), instead of landing as null.
    """
    target = StructType.fromDDL(ddl)
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the target schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
