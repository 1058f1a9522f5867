"""Forecasts: against simpler guesses, and untouched by later orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import forecasts
from tests.conftest import data_dir
from tests.oracle import assert_schema, duck

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_store_revenue_beats_last_year(spark, scale):
    df = forecasts.forecast_store_revenue(spark, data_dir(scale))
    assert_schema(df, "store_id int, month date, forecast_revenue double, actual_revenue decimal(38,4), last_year_revenue decimal(38,4)")
    rows = df.collect()
    stores, actual = duck(data_dir(scale)).sql("""
        WITH l AS (SELECT DISTINCT * FROM order_lines)
        SELECT count(DISTINCT store_id) FILTER (order_date < DATE '2024-01-01'),
               sum(quantity * list_price * (1 - coalesce(discount, 0))) FILTER (year(order_date) = 2024 AND store_id IN
                   (SELECT store_id FROM l JOIN order_headers USING (order_id) WHERE order_date < DATE '2024-01-01'))
        FROM l JOIN order_headers USING (order_id)""").fetchall()[0]
    assert len(rows) == len({(r.store_id, r.month) for r in rows}) == 12 * stores
    assert sum(r.actual_revenue for r in rows) == actual
    assert all(r.forecast_revenue >= 0 for r in rows)
    own = sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in rows)
    assert own < sum(abs(r.last_year_revenue - r.actual_revenue) for r in rows)
    assert 0.75 < sum(r.forecast_revenue for r in rows) / float(actual) < 1.25


def test_later_months_change_no_forecast(spark):
    # Made-up sales: store 2 opened late, and December sells twice as much.
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(48)]
    rows = [(s, m, 100.0 * s * (2 if m.month == 12 else 1)) for s, since in ((1, 0), (2, 30)) for m in months[since:]]
    past = spark.createDataFrame(rows, "store_id int, month date, revenue double")
    later = past.unionByName(spark.createDataFrame([(1, dt.date(2024, 2, 1), 1e9), (3, dt.date(2024, 3, 1), 5.0)], past.schema))
    want = sorted(map(tuple, forecasts.fit_store_revenue(past, 2024).collect()))
    assert want == sorted(map(tuple, forecasts.fit_store_revenue(later, 2024).collect())) and len(want) == 24
    one, two = ({m.month: f for s, m, f in want if s == store} for store in (1, 2))
    assert one[12] == pytest.approx(2 * one[1], rel=0.05) and 1.5 < two[3] / one[3] < 2.5
    assert forecasts.fit_store_revenue(past.limit(0), 2024).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_returning_customers_beat_the_average(spark, scale):
    df = forecasts.predict_returning_customers(spark, data_dir(scale))
    assert_schema(df, "customer_id bigint, return_probability double, returned boolean")
    rows = df.collect()
    n, k = duck(data_dir(scale)).sql("""
        SELECT count(DISTINCT customer_id) FILTER (order_date < DATE '2024-07-01'),
               count(DISTINCT customer_id) FILTER (order_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' AND customer_id IN
                     (SELECT customer_id FROM order_headers WHERE order_date < DATE '2024-07-01'))
        FROM order_headers WHERE customer_id <> 1""").fetchall()[0]
    assert (len(rows), sum(r.returned for r in rows)) == (n, k)
    assert all(0 <= r.return_probability <= 1 for r in rows)
    if n >= 1000:
        assert sum((r.return_probability - r.returned) ** 2 for r in rows) < n * (k / n) * (1 - k / n)
        assert 0.7 < sum(r.return_probability for r in rows) / k < 1.3


def test_rates_follow_habits(spark):
    # Made-up customers: the first 100 order every month, the others ordered once, long ago.
    orders = spark.range(200).selectExpr("id AS customer_id", "explode(sequence(date'2022-01-05', if(id < 100, date'2023-12-05', date'2022-01-05'), interval 1 month)) AS order_date")
    rates = {(r.quiet, r.orders): r.rate for r in forecasts.fit_return_rates(orders, "2023-07-01", "2023-12-31").collect()}
    habits = {r.customer_id: (r.quiet, r.orders) for r in forecasts.order_habits(orders, "2023-07-01").collect()}
    assert rates[habits[5]] > 0.9 and rates[habits[150]] < 0.1 and rates[None, None] == 0.5
    assert orders.where(F.col("order_date") < "2022-02-01").count() == 200
