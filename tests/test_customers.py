import pytest

from starhouse.plans import customers
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema

SCALES = ["sf0.001", "odd"]

CASES = {
    "merge_duplicate_shoppers": (
        customers.merge_duplicate_shoppers,
        customers.MERGE_DUPLICATE_SHOPPERS_SQL,
        ["customer_id"],
        "customer_id bigint, member_count bigint, first_name string, last_name string, email string, phone string, "
        "street string, city string, state string, zip_code string, created_at timestamp_ntz, order_count bigint, "
        "first_order_date date, last_order_date date",
    ),
    "customer_rfm_scores": (
        customers.customer_rfm_scores,
        customers.CUSTOMER_RFM_SCORES_SQL,
        ["customer_id"],
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(38,4), r_score int, "
        "f_score int, m_score int, rfm string",
    ),
    "customer_cohort_retention": (
        customers.customer_cohort_retention,
        customers.CUSTOMER_COHORT_RETENTION_SQL,
        ["cohort_month", "months_since"],
        "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention double",
    ),
    "new_vs_returning_customers_by_month": (
        customers.new_vs_returning_customers_by_month,
        customers.NEW_VS_RETURNING_CUSTOMERS_BY_MONTH_SQL,
        ["year", "month"],
        "year int, month int, new_customers bigint, returning_customers bigint, new_revenue decimal(38,4), "
        "returning_revenue decimal(38,4)",
    ),
    "repeat_purchase_interval": (
        customers.repeat_purchase_interval,
        customers.REPEAT_PURCHASE_INTERVAL_SQL,
        ["customer_id"],
        "customer_id bigint, orders bigint, avg_gap_days double, max_gap_days int, last_gap_days int",
    ),
    "running_distinct_customers": (
        customers.running_distinct_customers,
        customers.RUNNING_DISTINCT_CUSTOMERS_SQL,
        ["year", "month"],
        "year int, month int, active_customers bigint, new_customers bigint, cumulative_customers bigint",
    ),
    "store_customer_overlap": (
        customers.store_customer_overlap,
        customers.STORE_CUSTOMER_OVERLAP_SQL,
        ["store_a", "store_b"],
        "store_a int, store_b int, shared_customers bigint, customers_a bigint, customers_b bigint, jaccard double",
    ),
    "basket_product_pairs": (
        customers.basket_product_pairs,
        customers.BASKET_PRODUCT_PAIRS_SQL,
        ["product_a", "product_b"],
        "product_a bigint, product_b bigint, pair_orders bigint, orders_a bigint, orders_b bigint, "
        "support double, confidence_a_b double, confidence_b_a double, lift double",
    ),
    "duplicate_shopper_clusters": (
        customers.duplicate_shopper_clusters,
        customers.DUPLICATE_SHOPPER_CLUSTERS_SQL,
        ["customer_id"],
        "customer_id bigint, cluster_id bigint, cluster_size bigint",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0
