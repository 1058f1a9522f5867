import pytest

from starhouse.plans import warehouse
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "build_store_dimension": (
        warehouse.build_store_dimension, warehouse.BUILD_STORE_DIMENSION_SQL, ["store_key"],
        "store_key int, store_id int, store_name string, city string, state string, opened_on date, "
        "staff_count bigint, active_staff_count bigint",
    ),
    "build_staff_dimension": (
        warehouse.build_staff_dimension, warehouse.BUILD_STAFF_DIMENSION_SQL, ["staff_id"],
        "staff_id int, full_name string, store_id int, manager_id int, active boolean, level int, "
        "manager_chain array<int>, head_id int",
    ),
    "build_product_dimension": (
        warehouse.build_product_dimension, warehouse.BUILD_PRODUCT_DIMENSION_SQL, ["product_key"],
        "product_key bigint, product_id bigint, product_name string, brand_name string, category_name string, "
        "model_year smallint, list_price decimal(10,2)",
    ),
    "build_customer_dimension": (
        warehouse.build_customer_dimension, warehouse.BUILD_CUSTOMER_DIMENSION_SQL, ["customer_key"],
        "customer_key bigint, customer_id bigint, full_name string, city string, state string, is_walk_in boolean, "
        "first_order_date date, last_order_date date, order_count bigint",
    ),
    "build_calendars": (
        warehouse.build_calendars, warehouse.BUILD_CALENDARS_SQL, ["role", "date_key"],
        "role string, date_key int, date date, year int, quarter int, month int, month_name string, day int, "
        "iso_year int, iso_week int, iso_weekday int, is_weekend boolean",
    ),
    "build_sales_fact": (
        warehouse.build_sales_fact, warehouse.BUILD_SALES_FACT_SQL, ["order_id", "item_id"],
        "order_id bigint, item_id int, customer_key bigint, store_key int, staff_key int, product_key bigint, "
        "order_date_key int, shipped_date_key int, order_status tinyint, quantity int, list_price decimal(10,2), "
        "discount_rate decimal(4,2), gross_amount decimal(18,2), net_amount decimal(18,4)",
    ),
    "build_order_fact": (
        warehouse.build_order_fact, warehouse.BUILD_ORDER_FACT_SQL, ["order_id"],
        "order_id bigint, customer_key bigint, store_key int, staff_key int, order_date_key int, "
        "required_date_key int, shipped_date_key int, status_name string, line_count bigint, units bigint, "
        "net_amount decimal(38,4), days_to_ship int, shipped_late boolean",
    ),
    "build_stock_fact": (
        warehouse.build_stock_fact, warehouse.BUILD_STOCK_FACT_SQL, ["count_id"],
        "count_id bigint, store_key int, product_key bigint, staff_key int, count_date_key int, "
        "counted_at timestamp_ntz, quantity int, is_valid boolean",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0
