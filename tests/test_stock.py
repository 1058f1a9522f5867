import pytest

from starhouse.plans import stock
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "stock_closing_balance_monthly": (
        stock.stock_closing_balance_monthly,
        stock.STOCK_CLOSING_BALANCE_MONTHLY_SQL,
        ["store_id", "month_end"],
        "store_id int, month_end date, products_counted bigint, closing_units bigint",
    ),
    "stock_cover_days": (
        stock.stock_cover_days,
        stock.STOCK_COVER_DAYS_SQL,
        ["store_id", "product_id"],
        "store_id int, product_id bigint, on_hand int, units_sold_90d bigint, cover_days double",
    ),
    "product_never_sold": (
        stock.product_never_sold,
        stock.PRODUCT_NEVER_SOLD_SQL,
        ["product_id"],
        "product_id bigint, product_name string, category_name string, on_hand bigint",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert_matches(df, data_dir(scale), sql, key)
