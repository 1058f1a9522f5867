"""Published tables that streams add changes to, and that readers see merged.

A micro-batch appends its own rows and rewrites nothing, so what it writes depends on the
batch and not on the table. Readers merge the rows of each key as they read. Compaction
folds them into one row per key, in one commit, while streams may be stopped or started.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.store import Written, batches_done, commit, has_table, published_tables, read_published, remove, write


@dataclass(frozen=True)
class MergedTable:
    """``merge`` turns all rows of a table into one per key, whether or not they were merged before."""

    root: str
    name: str
    merge: Callable[[DataFrame], DataFrame]
    written: list[Written] = field(default_factory=list)

    def add(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows; a ``batch`` that was added before is not added again."""
        spark = rows.sparkSession
        if batch is None or f"{self.name} {batch}" not in batches_done(spark, self.root):
            self.written.append(write(rows, self.root, self.name, replaces=()))
            commit(spark, self.root, self.written[-1:], None if batch is None else f"{self.name} {batch}")

    def exists(self, spark: SparkSession) -> bool:
        return has_table(spark, self.root, self.name)

    def read(self, spark: SparkSession, at: int | None = None) -> DataFrame:
        """One row per key, as of commit number ``at`` or now."""
        return self.merge(read_published(spark, self.root, self.name, at))

    def files(self, spark: SparkSession) -> int:
        """How many data files a reader needs."""
        return len(read_published(spark, self.root, self.name).inputFiles())

    def compact(self, spark: SparkSession) -> None:
        """Replace the rows added since the last time by merged ones; a compact table stays as it is."""
        if len(published_tables(spark, self.root)[self.name].folders) > 1:
            merged = self.read(spark).coalesce(max(1, self.files(spark)))
            self.written.append(write(merged, self.root, self.name))
            commit(spark, self.root, self.written[-1:])

    def remove_old_files(self, spark: SparkSession) -> None:
        """Delete files that this run wrote and that no reader of the current table needs."""
        remove(spark, self.root, self.written)
