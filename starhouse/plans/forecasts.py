"""Forecasts learned from past orders: store revenue by month, and customers who order again.

Both models are small tables of rates and levels, fitted with grouped aggregates, saved as
published tables and applied by a join with the saved copy. Orders from the first
forecast day on take no part in learning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.amounts import TOTAL
from starhouse.operators.scalars import attach_scalars
from starhouse.plans.base import order_rollup
from starhouse.sources.catalog import Source
from starhouse.sources.store import publish, read_published
from starhouse.sources.workspace import materialize, run_folder

WALK_IN_CUSTOMER = 1

# Store revenue --------------------------------------------------------------------------

#: Months of sales that a store's share of the chain is taken from.
SHARE_MONTHS = 24


def fit_store_revenue(monthly: DataFrame, year: int) -> DataFrame:
    """Expected revenue of each store and month of ``year``, learned from earlier months alone.

    ``monthly`` has ``store_id, month`` (its first day) and ``revenue``. The chain's total
    follows the line through its yearly totals. A store gets its share by its average month
    since it opened, within the last two years, and a month its average share of a year.
    Single stores sell too little for seasons of their own.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    past = monthly.where(F.col("month") < start).withColumn("y", F.year("month")).withColumn("m", F.month("month"))
    years = past.groupBy("y").agg(F.sum("revenue").cast("double").alias("total"))
    trend = F.regr_intercept("total", "y") + year * F.regr_slope("total", "y")
    chain = years.agg(F.greatest(F.coalesce(trend, F.max_by("total", "y")), F.lit(0.0)).alias("expected"))
    # Stores that opened during a year would make its later months look strong.
    first = past.groupBy("store_id").agg(F.min("month").alias("first"))
    settled = past.join(first, "store_id").where(F.col("first") <= F.make_date("y", F.lit(1), F.lit(1)))
    sold = settled.groupBy("y", "m").agg(F.sum("revenue").cast("double").alias("r"))
    totals = sold.groupBy("y").agg(F.sum("r").alias("total")).where("total > 0")
    seasons = sold.join(totals, "y").groupBy("m").agg(F.sum(F.col("r") / F.col("total")).alias("season"))
    opened = F.greatest(F.min("month"), F.add_months(start, -SHARE_MONTHS))
    recent = F.sum(F.when(F.col("month") >= F.add_months(start, -SHARE_MONTHS), F.col("revenue"))).cast("double")
    stores = past.groupBy("store_id").agg((F.coalesce(recent, F.lit(0.0)) / F.months_between(start, opened)).alias("level"))
    sums = attach_scalars(stores.agg(F.sum("level").alias("levels")), seasons.agg(F.sum("season").alias("seasons")))
    grid = stores.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(seasons, "m", "left")
    season = F.when(F.col("seasons").isNull(), 1 / 12).otherwise(F.coalesce("season", F.lit(0.0)) / F.col("seasons"))
    share = F.try_divide(F.col("level"), F.col("levels")) * season
    return attach_scalars(attach_scalars(grid, sums), chain).select(
        "store_id", F.make_date(F.lit(year), F.col("m"), F.lit(1)).alias("month"),
        F.coalesce(F.col("expected") * share, F.lit(0.0)).alias("forecast_revenue"),
    )


def forecast_store_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Monthly net revenue of each store in 2024 as forecast, as it was, and as it was in 2023."""
    src, root = Source(spark, location), run_folder(spark, "revenue_forecast")
    headers = src["order_headers"].select("order_id", "store_id", F.trunc("order_date", "month").alias("month"))
    monthly = order_rollup(src).join(headers, "order_id").groupBy("store_id", "month").agg(F.sum("net_amount").cast(TOTAL).alias("revenue"))
    monthly = materialize(monthly)
    publish(fit_store_revenue(monthly, 2024), root, "store_revenue_model")
    out = read_published(spark, root, "store_revenue_model")
    for name, months in (("actual_revenue", 0), ("last_year_revenue", 12)):
        known = monthly.select("store_id", F.add_months("month", months).alias("month"), F.col("revenue").alias(name))
        out = out.join(known, ["store_id", "month"], "left").withColumn(name, F.coalesce(name, F.lit(0).cast(TOTAL)))
    return out.select("store_id", "month", "forecast_revenue", "actual_revenue", "last_year_revenue")


# Returning customers --------------------------------------------------------------------

#: A rate counts as if so many customers with the average rate had been seen besides.
PRIOR_CUSTOMERS = 20


def order_habits(orders: DataFrame, day: str) -> DataFrame:
    """Each customer's orders before ``day``: how many, and how long ago the last was, in doubling steps."""
    past = orders.where(F.col("order_date") < day).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("order_date").alias("last"))
    quiet = F.datediff(F.lit(day).cast("date"), "last") / 30.0
    return past.select(
        "customer_id", F.least(F.col("n"), F.lit(50)).cast("int").alias("orders"), F.floor(F.log2(quiet + 1) * 2).cast("int").alias("quiet")
    )


def returned_between(orders: DataFrame, start: str, end: str) -> DataFrame:
    return orders.where(F.col("order_date").between(start, end)).select("customer_id").distinct().withColumn("returned", F.lit(True))


def fit_return_rates(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Share of customers who ordered from ``start`` to ``end``, by their habits before.

    Rates of few customers are drawn towards that of all with the same time since the last
    order, and those towards the average. Rows with null ``orders`` hold the former.
    """
    seen = order_habits(orders, start).join(returned_between(orders, start, end), "customer_id", "left")
    cells = seen.groupBy("quiet", "orders").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("k"))
    cells = materialize(cells)
    average = cells.agg(F.coalesce(F.try_divide(F.sum("k"), F.sum("n")), F.lit(0.0)).alias("average"))
    drawn = (F.col("k") + PRIOR_CUSTOMERS * F.col("prior")) / (F.col("n") + PRIOR_CUSTOMERS)
    rows = attach_scalars(cells.groupBy("quiet").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), average)
    rows = rows.withColumn("prior", F.col("average")).select("quiet", drawn.alias("prior"))
    fine = cells.join(rows, "quiet").select("quiet", "orders", drawn.alias("rate"))
    coarse = rows.select("quiet", F.lit(None).cast("int").alias("orders"), F.col("prior").alias("rate"))
    return fine.unionByName(coarse).unionByName(average.select(F.lit(None).cast("int").alias("quiet"), F.lit(None).cast("int").alias("orders"), F.col("average").alias("rate")))


def predict_returning_customers(spark: SparkSession, location: str) -> DataFrame:
    """Each customer's chance to order in the second half of 2024, and whether they did.

    The rates are those of the second half of 2023 by habits at its start.
    """
    src, root = Source(spark, location), run_folder(spark, "returning_customers")
    orders = src["order_headers"].select("customer_id", "order_date").where((F.col("customer_id") != WALK_IN_CUSTOMER))
    known = orders.where(F.col("order_date") < "2024-07-01")
    publish(fit_return_rates(known, "2023-07-01", "2023-12-31"), root, "return_rates")
    rates = read_published(spark, root, "return_rates")
    fine = rates.where("orders is not null")
    coarse = rates.where("orders is null and quiet is not null").select("quiet", F.col("rate").alias("coarse"))
    average = rates.where("quiet is null").agg(F.max("rate").alias("average"))
    asked = order_habits(known, "2024-07-01").join(fine, ["quiet", "orders"], "left").join(coarse, "quiet", "left")
    happened = returned_between(orders, "2024-07-01", "2024-12-31")
    return attach_scalars(asked, average).join(happened, "customer_id", "left").select(
        "customer_id", F.coalesce("rate", "coarse", "average").alias("return_probability"),
        F.coalesce("returned", F.lit(False)).alias("returned"),
    )
