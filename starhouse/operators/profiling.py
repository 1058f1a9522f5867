"""Profiling operators over a set of named tables.

Every profile makes one aggregate pass per table: all columns' counts,
distinct counts, extremes and quality checks are computed together, and the
single result row is unpivoted into one row per column. Results are small
(one row per column or per candidate) and are themselves DataFrames, so
profiles can be joined to derive keys, lookups and roles without collecting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starhouse.functions.text import nfc, trim_space

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# A value that is only white space: ASCII white space or Unicode separators.
_BLANK = r"^[\s\p{Z}]*$"
_EDGE_SPACE = r"^[\s\p{Z}]|[\s\p{Z}]$"
_NON_ASCII = r"[^\x00-\x7F]"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _melt(one_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct in ``rows``."""
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def as_text(c: Column, dtype) -> Column:
    """A value written as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss, others as cast."""
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def approx_distinct(c: Column, data_type, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-null values, from a mergeable HyperLogLog sketch.

    The sketch takes ints, longs and text; other types are counted through a
    lossless conversion (small integers widened, the rest written as text).
    Small columns stay in the sketch's exact list mode.
    """
    name = data_type.simpleString()
    if name in ("smallint", "tinyint"):
        c = c.cast("int")
    elif name not in ("int", "bigint", "string"):
        c = c.cast("string")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0))


def distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-null values per column of every table, in one shuffle.

    Each row is unpivoted into (table, column, value) triples, the value
    written as text (lossless for distinctness within one column type), and
    the triples are counted once per distinct value. Unlike one
    ``count(DISTINCT)`` per column, which multiplies every row by the number
    of columns in a single wide aggregate, this is one narrow aggregation for
    all tables, combined map-side, so a hot value costs one row per task.
    """
    melted = [
        df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.col(f"`{c}`").cast("string").alias("value"),
                        )
                        for c in df.columns
                    ]
                )
            ).alias("t")
        ).select("t.*")
        for table, df in tables.items()
    ]
    values = _union(melted).where(F.col("value").isNotNull())
    return (
        values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def profile_columns(tables: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """One row per column: table_name, column_name, position, data_type, row_count,
    null_count, distinct_count, min_value, max_value.

    Counts and extremes come from one aggregate pass per table; exact distinct
    counts come from ``distinct_counts``. ``exact=False`` estimates distinct
    counts with a HyperLogLog sketch in the same pass instead and leaves the
    extremes out (null), so each table costs one cheap pass with no shuffle
    of values.
    """
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            if exact:
                aggs += [
                    F.count(c).alias(f"_n{i}"),
                    F.lit(None).cast("bigint").alias(f"_d{i}"),
                    as_text(F.min(c), f.dataType).alias(f"_lo{i}"),
                    as_text(F.max(c), f.dataType).alias(f"_hi{i}"),
                ]
            else:
                aggs += [
                    F.count(c).alias(f"_n{i}"),
                    approx_distinct(c, f.dataType).alias(f"_d{i}"),
                    F.lit(None).cast("string").alias(f"_lo{i}"),
                    F.lit(None).cast("string").alias(f"_hi{i}"),
                ]
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        frames.append(_melt(df.agg(*aggs), rows))
    profile = _union(frames)
    if not exact:
        return profile
    counted = distinct_counts(tables).withColumnRenamed("distinct_count", "_exact")
    return profile.join(counted, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "position", "data_type", "row_count", "null_count",
        F.coalesce("_exact", F.lit(0)).cast("bigint").alias("distinct_count"), "min_value", "max_value",
    )


def profile_missing(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: row_count, null_count, blank_count (white-space-only text), nan_count
    (floating columns) and missing_share."""
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            blank = F.count_if(c.rlike(_BLANK)) if isinstance(f.dataType, StringType) else F.lit(0)
            nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, (FloatType, DoubleType)) else F.lit(0)
            aggs += [F.count(c).alias(f"_n{i}"), blank.alias(f"_b{i}"), nan.alias(f"_x{i}")]
        rows = []
        for i, f in enumerate(df.schema.fields):
            nulls = F.col("_rows") - F.col(f"_n{i}")
            missing = nulls + F.col(f"_b{i}") + F.col(f"_x{i}")
            rows.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.col("_rows").alias("row_count"),
                    nulls.alias("null_count"),
                    F.col(f"_b{i}").cast("bigint").alias("blank_count"),
                    F.col(f"_x{i}").cast("bigint").alias("nan_count"),
                    F.try_divide(missing.cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
                )
            )
        frames.append(_melt(df.agg(*aggs), rows))
    return _union(frames)


def text_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, n): every distinct non-null value of every text column with its rows.

    One unpivot and one aggregation with map-side combining; later text
    measures work on distinct values, so per-value work (such as Unicode
    normalisation in Python) runs once per distinct value, not once per row.
    """
    frames = []
    for table, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not text_cols:
            continue
        frames.append(
            df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
                              for c in text_cols])
                ).alias("p")
            ).select(F.lit(table).alias("table_name"), "p.*")
        )
    values = _union(frames).where(F.col("value").isNotNull())
    return values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name) of every text column, from the schemas alone."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def profile_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column: values, min/max length in code points, padded, not_nfc, non_ascii
    and variant_values (distinct spellings that are the same after trim, NFC and lower-casing).

    Everything is derived from the distinct values and their row counts, so
    the NFC check runs once per distinct value. Columns with no values still
    get a row, with zero counts and null lengths.
    """
    distinct = text_value_counts(tables).withColumn("nfc", nfc(F.col("value")))
    v, n = F.col("value"), F.col("n")
    stats = distinct.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("values"),
        F.min(F.char_length(v)).alias("min_length"),
        F.max(F.char_length(v)).alias("max_length"),
        F.sum(F.when(v.rlike(_EDGE_SPACE), n).otherwise(0)).alias("padded"),
        F.sum(F.when(F.col("nfc") != v, n).otherwise(0)).alias("not_nfc"),
        F.sum(F.when(v.rlike(_NON_ASCII), n).otherwise(0)).alias("non_ascii"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    spellings = (
        distinct.select("table_name", "column_name", F.lower(trim_space("nfc")).alias("_norm"))
        .distinct()
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("_normalized"))
    )
    z = F.lit(0).cast("bigint")
    return (
        _text_columns(tables)
        .join(stats, ["table_name", "column_name"], "left")
        .join(spellings, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            F.coalesce(F.col("values").cast("bigint"), z).alias("values"),
            F.col("min_length").cast("int").alias("min_length"),
            F.col("max_length").cast("int").alias("max_length"),
            F.coalesce(F.col("padded").cast("bigint"), z).alias("padded"),
            F.coalesce(F.col("not_nfc").cast("bigint"), z).alias("not_nfc"),
            F.coalesce(F.col("non_ascii").cast("bigint"), z).alias("non_ascii"),
            F.coalesce((F.col("_distinct") - F.col("_normalized")).cast("bigint"), z).alias("variant_values"),
        )
    )


def value_frequencies(tables: dict[str, DataFrame], top: int = 5) -> DataFrame:
    """The ``top`` most frequent values of every text column, ranked by count, then value.

    Values are counted per (column, value) with map-side combining; the
    ranking then runs in two stages (within hash buckets of values, then per
    column over the survivors), so a column with millions of distinct values
    never sorts them all in one task.
    """
    from starhouse.operators.ranking import top_n

    counts = text_value_counts(tables).withColumnRenamed("n", "count")
    best = top_n(counts, top, [F.desc("count"), F.asc("value")], within=["table_name", "column_name"], salt="value")
    return best.select("table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value", "count")


def key_checks(tables: dict[str, DataFrame], candidates: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """Per (table, key columns) candidate: row_count, null_key_rows, duplicate_rows, is_key.

    duplicate_rows is the number of rows without a null key part minus the
    number of distinct keys among them, so exact repeated rows count.
    """
    frames = []
    for table, cols in candidates:
        df = tables[table]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        complete = ~any_null
        stats = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(any_null).alias("null_key_rows"),
            F.count_if(complete).alias("_complete"),
            F.count_distinct(*[F.col(c) for c in cols]).alias("_distinct"),
        )
        frames.append(stats.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_columns"),
            "row_count",
            "null_key_rows",
            (F.col("_complete") - F.col("_distinct")).alias("duplicate_rows"),
            ((F.col("null_key_rows") == 0) & (F.col("_complete") == F.col("_distinct"))).alias("is_key"),
        ))
    return _union(frames)


def containment(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child_rows, null_rows, matched_rows, orphan_rows, orphan_values, containment.

    The child is pre-aggregated to (value, rows) before it meets the parent's
    distinct keys, so a hot value costs one row in the join.
    """
    values = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    found = values.join(keys.withColumn("_found", F.lit(True)), "_v", "left")
    stats = found.agg(
        F.sum("_rows").alias("child_rows"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_rows"))).alias("null_rows"),
        F.sum(F.when(F.col("_found"), F.col("_rows"))).alias("matched_rows"),
        F.sum(F.when(F.col("_v").isNotNull() & F.col("_found").isNull(), F.col("_rows"))).alias("orphan_rows"),
        F.count_if(F.col("_v").isNotNull() & F.col("_found").isNull()).alias("orphan_values"),
    )
    z = F.lit(0).cast("bigint")
    out = stats.select(
        F.coalesce(F.col("child_rows").cast("bigint"), z).alias("child_rows"),
        F.coalesce(F.col("null_rows").cast("bigint"), z).alias("null_rows"),
        F.coalesce(F.col("matched_rows").cast("bigint"), z).alias("matched_rows"),
        F.coalesce(F.col("orphan_rows").cast("bigint"), z).alias("orphan_rows"),
        F.col("orphan_values").cast("bigint").alias("orphan_values"),
    )
    return out.withColumn(
        "containment",
        F.try_divide(F.col("matched_rows").cast("double"), (F.col("child_rows") - F.col("null_rows")).cast("double")),
    )


def foreign_key_candidates(
    tables: dict[str, DataFrame], extra_edges: list[tuple[str, str, str, str]] = ()
) -> list[tuple[str, str, str, str]]:
    """Candidate edges (child_table, child_column, parent_table, parent_column) by name.

    Every column sharing a name with another table's first column, plus any
    ``extra_edges`` named explicitly (such as a self-reference).
    """
    edges = []
    for parent, pdf in tables.items():
        key = pdf.columns[0]
        for child, cdf in tables.items():
            if child != parent and key in cdf.columns:
                edges.append((child, key, parent, key))
    return edges + list(extra_edges)


def _is_unique_key(df: DataFrame, col: str) -> DataFrame:
    """One row, one column: whether ``col`` has no null and no repeated value."""
    return df.agg(
        ((F.count(F.col(col)) == F.count(F.lit(1))) & (F.count_distinct(F.col(col)) == F.count(F.lit(1))))
        .alias("_is_key")
    )


def foreign_keys(tables: dict[str, DataFrame], extra_edges: list[tuple[str, str, str, str]] = ()) -> DataFrame:
    """Containment of every candidate edge whose parent's first column is a real key.

    Whether a parent qualifies is a scalar subquery per parent table, which
    Spark computes once and shares between the candidates of that parent.
    """
    frames = []
    for child, ccol, parent, pcol in foreign_key_candidates(tables, extra_edges):
        stats = containment(tables[child], ccol, tables[parent], pcol)
        parent_ok = _is_unique_key(tables[parent], tables[parent].columns[0]).scalar()
        frames.append(stats.where(parent_ok).select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"), "*",
        ))
    return _union(frames)


def cardinality(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """One row: left_max, right_max, cardinality, left_unmatched, right_unmatched (null keys ignored)."""
    lc = left.where(F.col(left_col).isNotNull()).groupBy(F.col(left_col).alias("_k")).agg(
        F.count(F.lit(1)).alias("_l")
    )
    rc = right.where(F.col(right_col).isNotNull()).groupBy(F.col(right_col).alias("_k")).agg(
        F.count(F.lit(1)).alias("_r")
    )
    both = lc.join(rc, "_k", "full").agg(
        F.max("_l").alias("left_max"),
        F.max("_r").alias("right_max"),
        F.count_if(F.col("_r").isNull()).alias("left_unmatched"),
        F.count_if(F.col("_l").isNull()).alias("right_unmatched"),
    )
    kind = (
        F.when((F.col("left_max") == 1) & (F.col("right_max") == 1), "1:1")
        .when(F.col("left_max") == 1, "1:N")
        .when(F.col("right_max") == 1, "N:1")
        .otherwise("N:M")
    )
    return both.select(
        F.col("left_max").cast("bigint").alias("left_max"),
        F.col("right_max").cast("bigint").alias("right_max"),
        kind.alias("cardinality"),
        F.col("left_unmatched").cast("bigint").alias("left_unmatched"),
        F.col("right_unmatched").cast("bigint").alias("right_unmatched"),
    )


def lookup_usage(
    lookup_name: str,
    lookup: DataFrame,
    code_col: str,
    label_col: str,
    users: list[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Rows using each dictionary entry, per (user table, user column).

    Keeps unused entries (row_count 0), codes used but not defined, and null
    codes when used. Users are pre-aggregated per code before the full outer
    join with the dictionary.
    """
    entries = lookup.select(F.col(code_col).alias("code"), F.col(label_col).alias("label"), F.lit(True).alias("_def"))
    frames = []
    for user_table, df, user_col in users:
        used = df.groupBy(F.col(user_col).alias("code")).agg(F.count(F.lit(1)).alias("_rows"))
        both = entries.join(used, "code", "full")
        frames.append(both.select(
            F.lit(lookup_name).alias("lookup_table"),
            "code",
            "label",
            F.lit(user_table).alias("user_table"),
            F.lit(user_col).alias("user_column"),
            F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("_def", F.lit(False)).alias("defined"),
        ))
    return _union(frames)
