"""The semantic model over the published star schema.

Relationships link fact key columns to dimension and calendar keys; for each
(fact, dimension) pair at most one relationship is active, and a query may
switch to an inactive one (say, the ship date instead of the order date).
Measures are named aggregates bound to one fact. A query groups each fact's
measures on its own and joins the small results on the grouping columns, so
facts at different grains never multiply each other's rows. Filters flow from
dimensions to facts only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL
from starhouse.operators.scalars import attach_scalars
from starhouse.sources.store import published_tables


def load_model(
    spark: SparkSession, root: str, spec: dict[str, tuple[list[str] | None, Column | None]]
) -> dict[str, DataFrame]:
    """Read published tables, applying each table's column choice and row filter as it loads.

    Column choices and filters are part of the scan, so Parquet reads only
    those columns, skips row groups by statistics and prunes partitions.
    """
    published = published_tables(spark, root)
    tables = {}
    for table, (columns, where) in spec.items():
        if table not in published:
            raise FileNotFoundError(f"no committed version of {table} under {root}")
        df = published[table].read(spark)
        if where is not None:
            df = df.where(where)
        if columns:
            df = df.select(*columns)
        tables[table] = df
    return tables


@dataclass(frozen=True)
class Relationship:
    name: str
    fact: str
    fact_key: str
    dimension: str
    dimension_key: str
    active: bool = True


@dataclass(frozen=True)
class Measure:
    name: str
    fact: str
    aggregate: Callable[[], Column]
    additive: bool = True
    #: The column whose distinct values are counted, for measures that do so.
    distinct: str | None = None
    #: The measures that are divided, for ratios.
    ratio: tuple[str, str] | None = None


@dataclass(frozen=True)
class SemanticModel:
    tables: dict[str, DataFrame]
    relationships: tuple[Relationship, ...]
    measures: dict[str, Measure] = field(default_factory=dict)
    #: Partitions for a shuffle of whole facts; 0 leaves the number to Spark.
    fact_tasks: int = 0

    def path(self, fact: str, dimension: str, use: tuple[str, ...] = ()) -> Relationship:
        """The relationship a query takes from ``fact`` to ``dimension``."""
        chosen = [r for r in self.relationships if r.fact == fact and r.dimension == dimension and r.name in use]
        if not chosen:
            chosen = [r for r in self.relationships if r.fact == fact and r.dimension == dimension and r.active]
        if len(chosen) != 1:
            raise ValueError(f"{len(chosen)} usable relationships from {fact} to {dimension}")
        return chosen[0]


# The retail chain's relationships: every fact key to its dimension; the order
# date is the active date role, the shipped and required dates are inactive.
RELATIONSHIPS = (
    Relationship("sales_store", "fact_sales", "store_key", "dim_store", "store_key"),
    Relationship("sales_staff", "fact_sales", "staff_key", "dim_staff", "staff_id"),
    Relationship("sales_product", "fact_sales", "product_key", "dim_product", "product_key"),
    Relationship("sales_customer", "fact_sales", "customer_key", "dim_customer", "customer_key"),
    Relationship("sales_order_date", "fact_sales", "order_date_key", "calendar", "date_key"),
    Relationship("sales_ship_date", "fact_sales", "shipped_date_key", "calendar", "date_key", active=False),
    Relationship("order_store", "fact_order", "store_key", "dim_store", "store_key"),
    Relationship("order_customer", "fact_order", "customer_key", "dim_customer", "customer_key"),
    Relationship("order_order_date", "fact_order", "order_date_key", "calendar", "date_key"),
    Relationship("order_required_date", "fact_order", "required_date_key", "calendar", "date_key", active=False),
    Relationship("order_ship_date", "fact_order", "shipped_date_key", "calendar", "date_key", active=False),
    Relationship("stock_store", "fact_stock", "store_key", "dim_store", "store_key"),
    Relationship("stock_product", "fact_stock", "product_key", "dim_product", "product_key"),
    Relationship("stock_count_date", "fact_stock", "count_date_key", "calendar", "date_key"),
)

MEASURES = {
    m.name: m
    for m in (
        Measure("net_revenue", "fact_sales", lambda: F.sum("net_amount").cast(TOTAL)),
        Measure("gross_revenue", "fact_sales", lambda: F.sum("gross_amount").cast("decimal(38,2)")),
        Measure("line_count", "fact_sales", lambda: F.count(F.lit(1))),
        Measure("units_sold", "fact_sales", lambda: F.sum("quantity").cast("bigint")),
        Measure("order_count", "fact_sales", lambda: F.count_distinct("order_id"), additive=False, distinct="order_id"),
        Measure("avg_order_value", "fact_sales",
                lambda: F.try_divide(F.sum("net_amount").cast("double"), F.count_distinct("order_id").cast("double")),
                additive=False, ratio=("net_revenue", "order_count")),
        Measure("completed_revenue", "fact_sales",
                lambda: F.sum(F.when(F.col("order_status") == 4, F.col("net_amount"))).cast(TOTAL)),
        Measure("rejected_revenue", "fact_sales",
                lambda: F.sum(F.when(F.col("order_status") == 3, F.col("net_amount"))).cast(TOTAL)),
        Measure("orders_placed", "fact_order", lambda: F.count(F.lit(1))),
        Measure("late_orders", "fact_order", lambda: F.count_if(F.col("shipped_late"))),
        Measure("counts_taken", "fact_stock", lambda: F.count_if(F.col("is_valid"))),
        Measure("units_counted", "fact_stock", lambda: F.sum(F.when(F.col("is_valid"), F.col("quantity"))).cast("bigint")),
    )
}


def retail_model(spark: SparkSession, root: str) -> SemanticModel:
    """The model over a published warehouse; one shared calendar serves every date role."""
    published = published_tables(spark, root)
    tables = {
        name: published[name].read(spark)
        for name in ("fact_sales", "fact_order", "fact_stock", "dim_store", "dim_staff", "dim_product",
                     "dim_customer")
    }
    # One calendar for every date role: the union of the role calendars' days,
    # so a ship or due date beyond the last order year still finds its day.
    roles = [published[f"cal_{r}"].read(spark).drop("role") for r in ("order_date", "required_date",
                                                                           "shipped_date")]
    tables["calendar"] = roles[0].unionByName(roles[1]).unionByName(roles[2]).distinct()
    return SemanticModel(tables, RELATIONSHIPS, MEASURES)


def evaluate(
    model: SemanticModel,
    measures: list[str],
    by: list[str] = (),
    where: dict[str, Column] | None = None,
    use: tuple[str, ...] = (),
) -> DataFrame:
    """Measures at the grain ``by`` ("table.column" names), filtered per dimension, via chosen paths.

    ``where`` maps a dimension (or fact) name to a condition on its columns.
    Each fact joins only the dimensions the query needs, is filtered, and is
    aggregated on its own; results of different facts are then joined on the
    grouping columns with null-safe equality. A grouping column keeps its name,
    or is called ``table_column`` where two tables share it.
    """
    where = where or {}
    by_cols = list(dict.fromkeys(tuple(b.split(".", 1)) for b in by))
    plain = [col for _, col in by_cols]
    names = {(t, c): c if plain.count(c) == 1 else f"{t}_{c}" for t, c in by_cols}
    out_names = list(names.values())
    results = []
    for fact in dict.fromkeys(model.measures[m].fact for m in measures):
        df = model.tables[fact]
        if fact in where:
            df = df.where(where[fact])
        needed = dict.fromkeys([t for t, _ in by_cols if t != fact] + [t for t in where if t != fact])
        for dim in needed:
            rel = model.path(fact, dim, use)
            d = model.tables[dim]
            if dim in where:
                d = d.where(where[dim])
            cols = [F.col(c).alias(f"_by_{t}_{c}") for t, c in names if t == dim]
            d = d.select(F.col(rel.dimension_key).alias(f"_k_{dim}"), *cols)
            how = "inner" if dim in where else "left"
            df = df.join(d, df[rel.fact_key] == d[f"_k_{dim}"], how).drop(f"_k_{dim}")
        aggs = [model.measures[m].aggregate().alias(m) for m in measures if model.measures[m].fact == fact]
        keys = [F.col(c if t == fact else f"_by_{t}_{c}").alias(name) for (t, c), name in names.items()]
        results.append(df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs))
    out = results[0]
    for r in results[1:]:
        if out_names:
            a, b = out.alias("_a"), r.alias("_b")
            cond = [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in out_names]
            keep = [F.coalesce(F.col(f"_a.{c}"), F.col(f"_b.{c}")).alias(c) for c in out_names]
            rest = [F.col(f"_a.{c}") for c in out.columns if c not in out_names]
            rest += [F.col(f"_b.{c}") for c in r.columns if c not in out_names]
            out = a.join(b, cond, "full").select(*keep, *rest)
        else:
            out = attach_scalars(out, r)
    return out.select(*out_names, *measures)


def evaluate_measures_any_grain(spark: SparkSession, location: str) -> DataFrame:
    """Measures of two facts at a chosen grain: sales and stock by store state and year.

    Loads the warehouse, then evaluates net revenue, orders, average order
    value and completed revenue from the sales fact through the inactive
    ship-date relationship, beside stock counts from the stock fact, both
    grouped by the conformed store state and calendar year, for stores opened
    before 2020.
    """
    from starhouse.plans.warehouse import load_star_schema
    from starhouse.sources.catalog import Source
    from starhouse.sources.workspace import run_folder

    root = run_folder(spark, "warehouse")
    load_star_schema(Source(spark, location), root)
    model = retail_model(spark, root)
    return evaluate(
        model,
        ["net_revenue", "order_count", "avg_order_value", "completed_revenue", "counts_taken", "units_counted"],
        by=["dim_store.state", "calendar.year"],
        where={"dim_store": F.col("opened_on") < "2020-01-01"},
        use=("sales_ship_date",),
    )


EVALUATE_MEASURES_ANY_GRAIN_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT l.order_id, l.quantity * l.list_price * (1 - coalesce(l.discount, 0)) AS net, h.order_status,
             h.store_id, h.shipped_date
      FROM l LEFT JOIN order_headers h ON l.order_id = h.order_id),
s AS (SELECT st.state, year(f.shipped_date) AS year, sum(f.net) AS net_revenue,
             count(DISTINCT f.order_id) AS order_count, sum(f.net) FILTER (WHERE f.order_status = 4) AS completed
      FROM f JOIN stores st ON f.store_id = st.store_id WHERE st.opened_on < DATE '2020-01-01' GROUP BY 1, 2),
c AS (SELECT st.state, year(c.counted_at) AS year, count(*) FILTER (WHERE c.quantity >= 0) AS counts_taken,
             sum(c.quantity) FILTER (WHERE c.quantity >= 0) AS units_counted
      FROM (SELECT DISTINCT * FROM stock_counts) c JOIN stores st ON c.store_id = st.store_id
      WHERE st.opened_on < DATE '2020-01-01' GROUP BY 1, 2)
SELECT coalesce(s.state, c.state) AS state, CAST(coalesce(s.year, c.year) AS INT) AS year,
       CAST(s.net_revenue AS DECIMAL(38,4)) AS net_revenue, CAST(s.order_count AS BIGINT) AS order_count,
       CAST(s.net_revenue AS DOUBLE) / s.order_count AS avg_order_value,
       CAST(s.completed AS DECIMAL(38,4)) AS completed_revenue,
       CAST(c.counts_taken AS BIGINT) AS counts_taken, CAST(c.units_counted AS BIGINT) AS units_counted
FROM s FULL JOIN c ON s.state IS NOT DISTINCT FROM c.state AND s.year IS NOT DISTINCT FROM c.year
"""
