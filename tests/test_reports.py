import pytest

from starhouse.plans import reports
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "revenue_rollup_state_city_store": (
        reports.revenue_rollup_state_city_store,
        reports.REVENUE_ROLLUP_STATE_CITY_STORE_SQL,
        ["state", "city", "store_name", "level"],
        "state string, city string, store_name string, level int, line_count bigint, "
        "order_count bigint, net_revenue decimal(38,4)",
    ),
    "revenue_matrix_category_by_year": (
        reports.revenue_matrix_category_by_year,
        reports.REVENUE_MATRIX_CATEGORY_BY_YEAR_SQL,
        ["category_name"],
        "category_name string, " + ", ".join(f"y{y} decimal(38,4)" for y in range(2017, 2025)),
    ),
    "top_products_per_store": (
        reports.top_products_per_store,
        reports.TOP_PRODUCTS_PER_STORE_SQL,
        ["store_id", "rank"],
        "store_id int, rank int, product_id bigint, product_name string, net_revenue decimal(38,4), units bigint",
    ),
    "top_staff_by_revenue": (
        reports.top_staff_by_revenue,
        reports.TOP_STAFF_BY_REVENUE_SQL,
        ["rank"],
        "rank int, staff_id int, full_name string, store_id int, net_revenue decimal(38,4), order_count bigint",
    ),
    "abc_product_classification": (
        reports.abc_product_classification,
        reports.ABC_PRODUCT_CLASSIFICATION_SQL,
        ["product_id"],
        "product_id bigint, net_revenue decimal(38,4), rank int, cumulative_share double, abc_class string",
    ),
    "staff_revenue_hierarchy_rollup": (
        reports.staff_revenue_hierarchy_rollup,
        reports.STAFF_REVENUE_HIERARCHY_ROLLUP_SQL,
        ["staff_id"],
        "staff_id int, own_revenue decimal(38,4), team_size bigint, team_revenue decimal(38,4)",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0
