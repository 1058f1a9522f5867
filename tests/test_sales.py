import pytest

from starhouse.plans import sales
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "net_revenue_by_store_year": (
        sales.net_revenue_by_store_year,
        sales.NET_REVENUE_BY_STORE_YEAR_SQL,
        ["store_id", "order_year"],
        "store_id int, order_year int, store_name string, line_count bigint, order_count bigint, "
        "net_revenue decimal(38,4), avg_order_value double",
    ),
    "revenue_by_ship_month": (
        sales.revenue_by_ship_month,
        sales.REVENUE_BY_SHIP_MONTH_SQL,
        ["ship_year", "ship_month"],
        "ship_year int, ship_month int, line_count bigint, net_revenue decimal(38,4)",
    ),
    "revenue_by_customer_vs_store_state": (
        sales.revenue_by_customer_vs_store_state,
        sales.REVENUE_BY_CUSTOMER_VS_STORE_STATE_SQL,
        ["state"],
        "state string, revenue_by_customer_state decimal(38,4), revenue_by_store_state decimal(38,4)",
    ),
    "store_month_sales_and_stock": (
        sales.store_month_sales_and_stock,
        sales.STORE_MONTH_SALES_AND_STOCK_SQL,
        ["store_id", "year", "month"],
        "store_id int, year int, month int, net_revenue decimal(38,4), units_sold bigint, "
        "counts_taken bigint, units_counted bigint",
    ),
    "rejected_revenue_beside_net": (
        sales.rejected_revenue_beside_net,
        sales.REJECTED_REVENUE_BESIDE_NET_SQL,
        ["store_id", "order_year"],
        "store_id int, order_year int, net_revenue decimal(38,4), completed_revenue decimal(38,4), "
        "rejected_revenue decimal(38,4), rejected_share double",
    ),
    "brand_share_within_category": (
        sales.brand_share_within_category,
        sales.BRAND_SHARE_WITHIN_CATEGORY_SQL,
        ["category_name", "brand_name"],
        "category_name string, brand_name string, net_revenue decimal(38,4), "
        "category_revenue decimal(38,4), share_of_category double",
    ),
    "revenue_year_to_date": (
        sales.revenue_year_to_date,
        sales.REVENUE_YEAR_TO_DATE_SQL,
        ["store_id", "year", "month"],
        "store_id int, year int, month int, month_revenue decimal(38,4), ytd_revenue decimal(38,4)",
    ),
    "revenue_year_over_year": (
        sales.revenue_year_over_year,
        sales.REVENUE_YEAR_OVER_YEAR_SQL,
        ["year", "month"],
        "year int, month int, revenue decimal(38,4), prior_year_revenue decimal(38,4), "
        "change decimal(38,4), growth_rate double",
    ),
    "daily_revenue_moving_average": (
        sales.daily_revenue_moving_average,
        sales.DAILY_REVENUE_MOVING_AVERAGE_SQL,
        ["store_id", "date"],
        "store_id int, date date, revenue decimal(38,4), avg_28d double",
    ),
    "discount_effect_by_category": (
        sales.discount_effect_by_category,
        sales.DISCOUNT_EFFECT_BY_CATEGORY_SQL,
        ["category_name", "order_year"],
        "category_name string, order_year int, line_count bigint, discounted_lines bigint, "
        "gross_revenue decimal(38,2), net_revenue decimal(38,4), discount_amount decimal(38,4), "
        "discount_rate double",
    ),
    "late_shipment_rate_by_store_month": (
        sales.late_shipment_rate_by_store_month,
        sales.LATE_SHIPMENT_RATE_BY_STORE_MONTH_SQL,
        ["store_id", "year", "month"],
        "store_id int, year int, month int, shipped_orders bigint, late_orders bigint, late_rate double",
    ),
    "store_sales_since_opening": (
        sales.store_sales_since_opening,
        sales.STORE_SALES_SINCE_OPENING_SQL,
        ["store_id", "months_since_opening"],
        "store_id int, store_name string, months_since_opening int, order_count bigint, net_revenue decimal(38,4)",
    ),
    "order_backlog_month_end": (
        sales.order_backlog_month_end,
        sales.ORDER_BACKLOG_MONTH_END_SQL,
        ["store_id", "month_end"],
        "store_id int, month_end date, open_orders bigint, open_value decimal(38,4)",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_presented_report(spark, scale):
    df = sales.presented_store_year_report(spark, data_dir(scale))
    assert "store_id" not in df.columns
    assert df.schema["Net revenue"].metadata == {"display_format": "#,##0.00"}
    assert assert_matches(df, data_dir(scale), sales.PRESENTED_STORE_YEAR_REPORT_SQL, ["Year", "Store", "Lines"]) > 0
