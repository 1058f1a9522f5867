"""Drill-down and cross-tab reports over a semantic model, for any levels and measures.

Subtotals of distinct counts and ratios cannot be added up from the rows below them. So
rows of one id are sorted by the levels, and one row is marked for each group that the id
occurs in. The marks can be added up like sums, so no row is repeated for each subtotal.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL
from starhouse.operators.calendars import build_calendar
from starhouse.plans.base import distinct_lines, line_tasks, product_names
from starhouse.plans.model import Measure, Relationship, SemanticModel
from starhouse.sources.catalog import Source

UNKNOWN = "Unknown"


def sales_model(src: Source) -> SemanticModel:
    """The source's sales as a model: lines with their header's values, products, stores and days."""
    headers = src["order_headers"].drop("modified_at")
    days = build_calendar(headers.select("order_date"), "order_date", "order_date").where("date is not null")
    tables = {
        "sales": distinct_lines(src).join(headers, "order_id"),
        "product": product_names(src),
        "store": src["stores"].select("store_id", "store_name", "city", "state"),
        "calendar": days.withColumn("quarter_name", F.concat(F.lit("Q"), "quarter")),
    }
    relationships = (
        Relationship("product", "sales", "product_id", "product", "product_id"),
        Relationship("store", "sales", "store_id", "store", "store_id"),
        Relationship("order_date", "sales", "order_date", "calendar", "date"),
        Relationship("shipped_date", "sales", "shipped_date", "calendar", "date", active=False),
    )
    measures = (
        Measure("net_revenue", "sales", lambda: F.sum("net_amount").cast(TOTAL)),
        Measure("units", "sales", lambda: F.sum("quantity").cast("bigint")),
        Measure("lines", "sales", lambda: F.count(F.lit(1))),
        Measure("orders", "sales", lambda: F.count_distinct("order_id"), additive=False, distinct="order_id"),
        Measure("customers", "sales", lambda: F.count_distinct("customer_id"), additive=False, distinct="customer_id"),
        Measure("avg_order_value", "sales", lambda: F.try_divide(F.sum("net_amount").cast("double"), F.count_distinct("order_id")),
                additive=False, ratio=("net_revenue", "orders")),
    )
    return SemanticModel(tables, relationships, {m.name: m for m in measures}, line_tasks(src))


def _marked(rows: DataFrame, column: str, levels: list[str], groups: list[list[str]]) -> DataFrame:
    """Add ``_column_0``... for ``groups`` of levels: 1 on one row of each value in each group, else 0."""
    marks = {}
    for k, group in enumerate(groups):
        order = Window.partitionBy(column).orderBy(*group, *(c for c in levels if c not in group))
        here = F.struct(F.lit(True), *group)
        marks[f"_{column}_{k}"] = (F.col(column).isNotNull() & ~here.eqNullSafe(F.lag(here).over(order))).cast("bigint")
    return rows.withColumns(marks)


def _regrouped(model: SemanticModel, levels: list[str], measures: list[str], use: tuple[str, ...], grouping: str) -> DataFrame:
    """Measures for every group of ``levels`` and the groups above, by ``rollup`` or ``cube``.

    Levels come as text in ``level_1``, ``level_2`` and so on, with ``total_1``... true where a
    level is summed up.
    """
    parts = list(dict.fromkeys(p for m in measures for p in (model.measures[m].ratio or (m,))))
    facts = {model.measures[m].fact for m in parts}
    if len(facts) != 1:
        raise ValueError(f"measures of one fact table are needed, not of {sorted(facts)}")
    fact = facts.pop()
    df, names = model.tables[fact], []
    for k, level in enumerate(levels, 1):
        table, column = level.split(".", 1)
        if table != fact and f"_{table}" not in names:
            way = model.path(fact, table, use)  # refuses what the fact cannot reach
            wanted = {x.split(".", 1)[1] for x in levels if x.startswith(f"{table}.")}
            members = model.tables[table].select(F.col(way.dimension_key).alias(f"_{table}"), *(F.col(c).alias(f"_{table}_{c}") for c in sorted(wanted)))
            df = df.join(members, df[way.fact_key] == F.col(f"_{table}"), "left")
            names.append(f"_{table}")
        value = F.col(column if table == fact else f"_{table}_{column}")
        df = df.withColumn(f"level_{k}", F.coalesce(value.cast("string"), F.lit(UNKNOWN)))
    levels = [f"level_{k}" for k in range(1, len(levels) + 1)]
    counted = {m: model.measures[m].distinct for m in parts if model.measures[m].distinct}
    summed = [m for m in parts if m not in counted]
    if odd := [m for m in summed if not model.measures[m].additive]:
        raise ValueError(f"subtotals of {odd} cannot be taken")
    # In the model's order: ids of single sales come before those that very many rows may share.
    ids = list(dict.fromkeys(m.distinct for m in model.measures.values() if m.distinct in counted.values()))
    sizes = range(len(levels) + 1)
    groups = [levels[:n] for n in sizes] if grouping == "rollup" else [list(g) for n in sizes for g in combinations(levels, n)]
    if ids and model.fact_tasks:
        df = df.repartition(model.fact_tasks, ids[0])
    # At least one aggregate, so that the groups are combined before they are shuffled.
    reduced = df.groupBy(*levels, *ids).agg(F.count(F.lit(1)).alias("_rows"), *(model.measures[m].aggregate().alias(m) for m in summed))
    types = {m: reduced.schema[m].dataType for m in summed}
    for k, column in enumerate(ids, 1):
        marked = _marked(reduced, column, levels, groups)
        sums = [c for c in marked.columns if c not in levels and c not in ids]
        reduced = marked.groupBy(*levels, *ids[k:]).agg(*(F.sum(c).alias(c) for c in sums))

    def count(column: str):
        """The marks for the group that a row of the report stands for."""
        shown = F.array(*(F.grouping(c) == 0 for c in levels))
        return F.coalesce(*(F.when(shown == F.array(*(F.lit(c in g) for c in levels)), F.sum(f"_{column}_{k}")) for k, g in enumerate(groups)))

    out = getattr(reduced, grouping)(*levels).agg(
        *(F.sum(m).cast(types[m]).alias(m) for m in summed),
        *(count(c).alias(m) for m, c in counted.items()),
        *(F.grouping(c).cast("boolean").alias(c.replace("level", "total")) for c in levels),
    )
    for m in measures:
        if model.measures[m].ratio:
            above, below = model.measures[m].ratio
            out = out.withColumn(m, F.try_divide(F.col(above).cast("double"), F.col(below).cast("double")))
    return out


def drilldown(model: SemanticModel, levels: list[str], measures: list[str], use: tuple[str, ...] = ()) -> DataFrame:
    """Measures for each level ("table.column") within the levels before it, down from the total.

    Returns ``depth`` (levels kept, 0 for the total), ``member_1``... as text, null below the
    depth, and the measures. Rows without a member count under 'Unknown'. A level that the
    measures' fact table has no relationship to is refused. ``use`` names relationships to
    take instead of the active ones.
    """
    if not levels:
        raise ValueError("a drill-down needs at least one level")
    out = _regrouped(model, levels, measures, use, "rollup")
    numbers = range(1, len(levels) + 1)
    depth = sum(((~F.col(f"total_{k}")).cast("int") for k in numbers), F.lit(0))
    # Without any row there is no total either.
    return out.select(depth.alias("depth"), *(F.col(f"level_{k}").alias(f"member_{k}") for k in numbers), *measures)


def crosstab(model: SemanticModel, row: str, column: str, values: list, measure: str, use: tuple[str, ...] = ()) -> DataFrame:
    """One measure by the members of ``row`` down and the ``values`` of ``column`` across.

    Returns ``member`` (null for the row of totals), ``value_1``... in the order of ``values``,
    null where a cell has no rows, and ``total`` over all of the row, other values included.
    """
    cells = _regrouped(model, [row, column], [measure], use, "cube")
    shown = [F.max(F.when(~F.col("total_2") & (F.col("level_2") == str(v)), F.col(measure))).alias(f"value_{k}") for k, v in enumerate(values, 1)]
    total = F.max(F.when(F.col("total_2"), F.col(measure))).alias("total")
    return cells.groupBy("total_1", F.col("level_1").alias("member")).agg(*shown, total).drop("total_1")


def drilldown_any_levels(spark: SparkSession, location: str) -> DataFrame:
    """Customers, orders and revenue by category and brand, and by year and quarter."""
    model = sales_model(Source(spark, location))
    reports = {"product": ["product.category_name", "product.brand_name"], "time": ["calendar.year", "calendar.quarter_name"]}
    out = None
    for name, levels in reports.items():
        report = drilldown(model, levels, ["customers", "orders", "net_revenue"]).select(F.lit(name).alias("report"), "*")
        out = report if out is None else out.unionByName(report)
    return out


_SALES_SQL = """
l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT l.order_id, h.customer_id, l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net,
             coalesce(c.category_name, 'Unknown') AS category_name, coalesce(b.brand_name, 'Unknown') AS brand_name,
             CAST(year(h.order_date) AS VARCHAR) AS y, quarter(h.order_date) AS q
      FROM l JOIN order_headers h ON l.order_id = h.order_id LEFT JOIN products p ON l.product_id = p.product_id
      LEFT JOIN categories c ON p.category_id = c.category_id LEFT JOIN brands b ON p.brand_id = b.brand_id)"""

DRILLDOWN_ANY_LEVELS_SQL = f"""
WITH {_SALES_SQL},
r AS (SELECT 'product' AS report, category_name AS a, brand_name AS b, * FROM f
      UNION ALL SELECT 'time', y, 'Q' || q, * FROM f)
SELECT report, CAST(2 - grouping(a) - grouping(b) AS INT) AS depth, a AS member_1, b AS member_2,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(net) AS DECIMAL(38,4)) AS net_revenue
FROM r GROUP BY GROUPING SETS ((report, a, b), (report, a), (report))
"""


def crosstab_any_measure(spark: SparkSession, location: str) -> DataFrame:
    """Customers and average order value by category down and quarter of the year across."""
    model, out = sales_model(Source(spark, location)), None
    for measure in ("customers", "avg_order_value"):
        table = crosstab(model, "product.category_name", "calendar.quarter", [1, 2, 3, 4], measure)
        table = table.select(
            F.lit(measure).alias("measure"), F.col("member").alias("category_name"),
            *(F.col(f"value_{k}").cast("double").alias(f"q{k}") for k in range(1, 5)), F.col("total").cast("double").alias("total"),
        )
        out = table if out is None else out.unionByName(table)
    return out


def _cells_sql(measure: str, value: str) -> str:
    cells = ", ".join(f"{value.replace('FILTERED', f'FILTER (q = {k})')} AS q{k}" for k in range(1, 5))
    return f"SELECT '{measure}' AS measure, category_name, {cells}, {value.replace('FILTERED', '')} AS total FROM f GROUP BY GROUPING SETS ((category_name), ())"


CROSSTAB_ANY_MEASURE_SQL = f"""
WITH {_SALES_SQL}
{_cells_sql("customers", "CASE WHEN count(*) FILTERED > 0 THEN CAST(count(DISTINCT customer_id) FILTERED AS DOUBLE) END")}
UNION ALL
{_cells_sql("avg_order_value", "CAST(sum(net) FILTERED AS DOUBLE) / nullif(count(DISTINCT order_id) FILTERED, 0)")}
"""
