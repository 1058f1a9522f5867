"""Drill-downs, cross-tabs and shares: subtotals of distinct counts and ratios."""

import pytest

from starhouse.plans import customers, explore
from starhouse.plans.explore import crosstab, drilldown, sales_model
from starhouse.sources.catalog import Source
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "drilldown_any_levels": (
        explore.drilldown_any_levels, explore.DRILLDOWN_ANY_LEVELS_SQL, ["report", "depth", "member_1", "member_2"],
        "report string, depth int, member_1 string, member_2 string, customers bigint, orders bigint, net_revenue decimal(38,4)",
    ),
    "crosstab_any_measure": (
        explore.crosstab_any_measure, explore.CROSSTAB_ANY_MEASURE_SQL, ["measure", "category_name"],
        "measure string, category_name string, q1 double, q2 double, q3 double, q4 double, total double",
    ),
    "store_share_of_distinct_customers": (
        customers.store_share_of_distinct_customers, customers.STORE_SHARE_OF_DISTINCT_CUSTOMERS_SQL, ["store_id", "order_year"],
        "store_id int, order_year int, state string, customers bigint, state_customers bigint, chain_customers bigint, "
        "share_of_state double, share_of_chain double",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0


@pytest.fixture(scope="module")
def model(spark):
    """Made-up sales: customer 7 buys in both stores and both categories, order 2 has two lines."""
    src = Source(spark, data_dir("sf0.001"))
    lines = [(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 1, 2), (4, 1, 9)]
    heads = [(1, 7, "2020-01-05", 1), (2, 7, "2020-05-05", 2), (3, 8, "2021-05-05", 2), (4, None, "2021-05-06", 3)]
    line = "order_id long, item_id int, product_id long"
    head = "order_id long, customer_id long, order_date string, store_id int"
    return sales_model(src.with_tables(
        order_lines=spark.createDataFrame(lines, line).selectExpr("*", "1 AS quantity", "10.00BD AS list_price", "CAST(NULL AS decimal(4,2)) AS discount"),
        order_headers=spark.createDataFrame(heads, head).selectExpr(
            "order_id", "customer_id", "CAST(4 AS tinyint) AS order_status", "date(order_date) AS order_date", "CAST(NULL AS date) AS required_date",
            "date(order_date) AS shipped_date", "store_id", "1 AS staff_id", "CAST(NULL AS timestamp_ntz) AS modified_at"),
        products=spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "product_id long, brand_id int, category_id int"),
        categories=spark.createDataFrame([(1, "A"), (2, "B")], "category_id int, category_name string"),
        brands=spark.createDataFrame([(1, "X")], "brand_id int, brand_name string"),
    ))


def test_totals_count_each_customer_once(model):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in drilldown(model, ["product.category_name"], ["customers", "orders", "avg_order_value"]).collect()}
    assert got == {(1, "A"): (1, 2, 10.0), (1, "B"): (2, 2, 10.0), (1, "Unknown"): (0, 1, 10.0), (0, None): (2, 4, 12.5)}
    rows = {r.member: tuple(r)[1:] for r in crosstab(model, "product.category_name", "calendar.year", [2020], "customers").collect()}
    assert rows == {"A": (1, 1), "B": (1, 2), "Unknown": (None, 0), None: (1, 2)}


def test_any_levels_of_the_model(model):
    got = drilldown(model, ["store.state", "sales.order_status", "calendar.year"], ["units"], use=("shipped_date",))
    assert got.columns == ["depth", "member_1", "member_2", "member_3", "units"]
    assert {r.units for r in got.where("depth = 0").collect()} == {5}


def test_unreachable_levels_are_refused(model):
    for levels in (["staff.full_name"], ["store.no_such_column"], []):
        with pytest.raises(Exception):
            drilldown(model, levels, ["units"]).collect()


def test_shares_of_a_customer_of_two_stores(spark):
    from starhouse.operators.measures import distinct_by_level

    rows = spark.createDataFrame([("n", 1, 7), ("n", 2, 7), ("n", 2, 7), ("n", 2, 8), ("s", 3, 7), ("s", 4, None)], "state string, store int, customer int")
    got = sorted(map(tuple, distinct_by_level(rows, ["state", "store"], "customer", ["all", "own"]).collect()))
    assert got == [("n", 1, 2, 1), ("n", 2, 2, 2), ("s", 3, 1, 1)]


def test_only_combined_rows_are_repeated_for_subtotals(model, capsys):
    drilldown(model, ["product.category_name", "product.brand_name"], ["customers", "orders", "net_revenue"]).explain()
    assert capsys.readouterr().out.count("Expand ") == 1
