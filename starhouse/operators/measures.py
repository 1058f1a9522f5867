"""Measure patterns over already aggregated results: filtered sums, shares, period-to-date
totals and prior-period comparisons.

They run on data reduced to one row per member and period, so their windows
hold at most one row per period of one member; the heavy aggregation has
happened before, with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.amounts import ratio


def filtered_sum(value: str | Column, condition: Column) -> Column:
    """Sum of ``value`` over the rows meeting ``condition``; null when none does.

    The filter lives inside the aggregate, so it narrows this measure only and
    leaves the others in the same query untouched.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, v))


def distinct_by_level(df: DataFrame, levels: list[str], column: str, names: list[str]) -> DataFrame:
    """Distinct values of ``column`` in each group of ``levels`` and in all groups above it.

    ``levels`` go from coarse to fine and are never null; ``names`` are the counts' names in
    the same order. One row per finest group with a count for each level: distinct counts
    cannot be summed, so each is taken anew, all from one table without repeats. What is left
    then is as small as the report, and the coarser counts are read off it by a window.
    """
    values = df.select(*levels, column).where(F.col(column).isNotNull()).distinct()
    depth = sum((1 - F.grouping(c).cast("int") for c in levels), F.lit(0))
    counts = values.rollup(*levels).agg(F.count_distinct(column).alias("_n"), depth.alias("_depth")).where("_depth > 0")
    for k, name in enumerate(names, 1):
        group = Window.partitionBy(*levels[:k])
        counts = counts.withColumn(name, F.max(F.when(F.col("_depth") == k, F.col("_n"))).over(group))
    return counts.where(F.col("_depth") == len(levels)).select(*levels, *names)


def share_of_total(df: DataFrame, measure: str, within: list[str], total_col: str, share_col: str) -> DataFrame:
    """Add the measure's total over ``within`` groups and each row's share of it (null for a zero total).

    Only for additive measures; a distinct count must be recomputed at the
    coarser grain instead.
    """
    total = F.sum(measure).over(Window.partitionBy(*within))
    out = df.withColumn(total_col, total.cast(df.schema[measure].dataType))
    return out.withColumn(share_col, ratio(measure, total_col))


def period_to_date(df: DataFrame, measure: str, reset_by: list[str], order: list[str], out: str) -> DataFrame:
    """Running total of an additive measure that restarts for each ``reset_by`` group (say, store and year).

    Fill empty periods from a calendar first; a period with no rows would
    otherwise be skipped. The total is null while every value so far is null.
    """
    w = Window.partitionBy(*reset_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w).cast(df.schema[measure].dataType))


def prior_period(
    df: DataFrame,
    measure: str,
    order: list[str],
    offset: int,
    by: list[str] = (),
    prior_col: str = "prior",
    change_col: str = "change",
    growth_col: str = "growth_rate",
) -> DataFrame:
    """The measure ``offset`` periods earlier, the change and the growth rate.

    Periods must be gap-free (filled from a calendar) so that ``lag(offset)``
    lands on the same month or quarter of the earlier year.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    kind = df.schema[measure].dataType
    out = df.withColumn(prior_col, F.lag(measure, offset).over(w).cast(kind))
    out = out.withColumn(change_col, (F.col(measure) - F.col(prior_col)).cast(kind))
    return out.withColumn(growth_col, ratio(change_col, prior_col))
