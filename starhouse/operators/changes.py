"""Applying changes to tables: whole-key replacement, latest-wins upserts and version history.

Plain Parquet has no MERGE; each operator returns the new table state as a
DataFrame built from anti-joins, unions and aggregates, which the caller
publishes as a new version. Applying the same changes twice gives the same
state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def replace_by_key(current: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Drop every current row whose key occurs in ``changes``, then add all of ``changes``.

    Replaces whole groups (say, every line of a changed order), never row by
    row, and adds keys that were new.
    """
    touched = changes.select(*key).distinct()
    return current.join(touched, key, "left_anti").unionByName(changes)


def latest_change(changes: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """Per key, the change with the highest sequence number: key, seq and ``columns`` of that change.

    A max over a struct led by the sequence number is an ordinary aggregate,
    combined map-side, so a key with very many changes costs one row per task.
    """
    latest = changes.groupBy(key).agg(F.max(F.struct(F.col(seq), *[F.col(c) for c in columns])).alias("_c"))
    return latest.select(key, *[F.col(f"_c.{c}").alias(c) for c in [seq] + columns])


def upsert_latest(
    current: DataFrame,
    changes: DataFrame,
    key: str,
    seq: str,
    values: list[str],
    is_delete: Column,
    applied_seq: str = "last_change_seq",
    tombstones: bool = False,
) -> DataFrame:
    """Apply the newest change per key to ``current``; late or repeated changes never win.

    ``current`` carries ``applied_seq`` (null where no change was applied).
    A change applies when its sequence number is above the applied one: a
    delete removes the row, anything else sets ``values`` (nulls included).
    Rows without changes are kept unchanged. With ``tombstones`` the table
    keeps deleted keys as rows flagged ``deleted`` (``current`` must carry that
    column), so a late, older change arriving in a later batch cannot bring a
    deleted row back.
    """
    latest = latest_change(changes.withColumn("_del", is_delete), key, seq, values + ["_del"])
    cur = current.withColumn("_here", F.lit(True))
    both = cur.alias("c").join(latest.alias("n"), key, "full")
    newer = F.col(f"n.{seq}").isNotNull() & (
        F.col(f"c.{applied_seq}").isNull() | (F.col(f"n.{seq}") > F.col(f"c.{applied_seq}"))
    )
    keep_current = F.col("c._here") & ~newer
    take_change = newer if tombstones else newer & ~F.col("n._del")
    other = [c for c in current.columns if c not in values and c not in (key, applied_seq, "deleted")]
    cols = [
        F.col(key),
        *[F.when(take_change, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in values],
        *[F.col(f"c.{c}").alias(c) for c in other],
        F.when(take_change, F.col(f"n.{seq}")).otherwise(F.col(f"c.{applied_seq}")).alias(applied_seq),
    ]
    if tombstones:
        cols.append(F.when(take_change, F.col("n._del")).otherwise(F.col("c.deleted")).alias("deleted"))
    return both.where(keep_current | take_change).select(*cols)


def version_history(
    events: DataFrame, key: str, order: list[str], at: str, opens: Column, chunk: Column | None = None
) -> DataFrame:
    """Dated versions from an ordered event stream per key (type 2 history).

    Every event closes the key's open version at the event's ``at``; events
    where ``opens`` is true then open a new version valid from ``at``.
    Returns the opening events with ``valid_from``, ``valid_to`` (null while
    open), ``is_current`` and ``version`` (1, 2, ... per key).

    ``chunk`` must not decrease along ``order`` within a key (for example a
    sequence number divided by a fixed width). Windows then run per
    (key, chunk), and one row per chunk carries the hand-over between chunks,
    so a key with a very large share of all events is spread over many tasks.
    """
    if chunk is None:
        chunk = F.lit(0)
    ev = events.withColumn("_chunk", chunk).withColumn("_opens", opens)
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    ev = ev.withColumn("_next_at", F.lead(at).over(inside)).withColumn(
        "_nth", F.sum(F.col("_opens").cast("int")).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    chunks = ev.groupBy(key, "_chunk").agg(
        F.min_by(at, F.struct(*order)).alias("_first_at"),
        F.sum(F.col("_opens").cast("int")).alias("_opened"),
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.select(
        key,
        "_chunk",
        F.lead("_first_at").over(across).alias("_handover_at"),
        F.coalesce(
            F.sum("_opened").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return (
        ev.where("_opens")
        .join(chunks, [key, "_chunk"])
        .withColumn("valid_from", F.col(at))
        .withColumn("valid_to", F.coalesce("_next_at", "_handover_at"))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("version", (F.col("_before") + F.col("_nth")).cast("int"))
        .drop("_chunk", "_opens", "_next_at", "_nth", "_handover_at", "_before")
    )


def row_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two states of a table, by its unique ``key``.

    Returns ``change`` ('inserted', 'updated' or 'deleted'), ``changed_columns`` (for updates,
    in table order) and the later row, of which deleted ones have only the key. Nulls equal
    nulls, and text is compared exactly.
    """
    values = [c for c in later.columns if c != key]

    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(key, F.struct(F.lit(1).alias("here"), *(F.col(c).alias(f"c{k}") for k, c in enumerate(values))).alias(side))

    old, new = F.col("_old"), F.col("_new")
    differs = F.array_compact(F.array(*(F.when(~old[f"c{k}"].eqNullSafe(new[f"c{k}"]), F.lit(c)) for k, c in enumerate(values))))
    updated = old.isNotNull() & new.isNotNull()
    both = packed(earlier, "_old").join(packed(later, "_new"), key, "full").where(~old.eqNullSafe(new))
    return both.select(
        F.when(old.isNull(), "inserted").when(new.isNull(), "deleted").otherwise("updated").alias("change"),
        F.when(updated, differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *(F.col(key) if c == key else new[f"c{values.index(c)}"].alias(c) for c in later.columns),
    )


def apply_row_changes(earlier: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The later state of a table from the earlier one and the output of ``row_changes``."""
    kept = earlier.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where("change <> 'deleted'").select(*earlier.columns))
