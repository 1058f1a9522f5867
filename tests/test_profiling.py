import math

import pytest

from starhouse.plans import approximate, profiling
from starhouse.sources.catalog import SchemaDriftError, Source
from tests.conftest import data_dir
from tests.oracle import assert_matches, assert_schema, duck, rows_of_spark

SCALES = ["sf0.001", "odd"]

CASES = {
    "profile_columns_exact": (
        profiling.profile_columns_exact, profiling.PROFILE_COLUMNS_EXACT_SQL, ["table_name", "column_name"],
        "table_name string, column_name string, position int, data_type string, row_count bigint, "
        "null_count bigint, distinct_count bigint, min_value string, max_value string",
    ),
    "profile_missing_values": (
        profiling.profile_missing_values, profiling.PROFILE_MISSING_VALUES_SQL, ["table_name", "column_name"],
        "table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
        "nan_count bigint, missing_share double",
    ),
    "profile_text_columns": (
        profiling.profile_text_columns, profiling.PROFILE_TEXT_COLUMNS_SQL, ["table_name", "column_name"],
        "table_name string, column_name string, values bigint, min_length int, max_length int, padded bigint, "
        "not_nfc bigint, non_ascii bigint, variant_values bigint",
    ),
    "value_frequency_profile": (
        profiling.value_frequency_profile, profiling.VALUE_FREQUENCY_PROFILE_SQL,
        ["table_name", "column_name", "rank"],
        "table_name string, column_name string, rank int, value string, count bigint",
    ),
    "check_key_candidates": (
        profiling.check_key_candidates, profiling.CHECK_KEY_CANDIDATES_SQL, ["table_name", "key_columns"],
        "table_name string, key_columns string, row_count bigint, null_key_rows bigint, duplicate_rows bigint, "
        "is_key boolean",
    ),
    "discover_foreign_keys": (
        profiling.discover_foreign_keys, profiling.DISCOVER_FOREIGN_KEYS_SQL,
        ["child_table", "child_column", "parent_table", "parent_column"],
        "child_table string, child_column string, parent_table string, parent_column string, child_rows bigint, "
        "null_rows bigint, matched_rows bigint, orphan_rows bigint, orphan_values bigint, containment double",
    ),
    "lookup_usage": (
        profiling.lookup_usage, profiling.LOOKUP_USAGE_SQL, ["lookup_table", "user_table", "user_column", "code"],
        "lookup_table string, code int, label string, user_table string, user_column string, row_count bigint, "
        "defined boolean",
    ),
    "relationship_cardinality": (
        profiling.relationship_cardinality, profiling.RELATIONSHIP_CARDINALITY_SQL,
        ["left_table", "left_column", "right_table", "right_column"],
        "left_table string, left_column string, right_table string, right_column string, left_max bigint, "
        "right_max bigint, cardinality string, left_unmatched bigint, right_unmatched bigint",
    ),
    "detect_lookup_tables": (
        profiling.detect_lookup_tables, profiling.DETECT_LOOKUP_TABLES_SQL, ["table_name", "column_name"],
        "table_name string, column_name string, kind string, distinct_values bigint",
    ),
    "classify_column_roles": (
        profiling.classify_column_roles, profiling.CLASSIFY_COLUMN_ROLES_SQL, ["table_name", "column_name"],
        "table_name string, column_name string, role string",
    ),
    "check_source_schemas": (
        profiling.check_source_schemas, profiling.CHECK_SOURCE_SCHEMAS_SQL, ["table_name"],
        "table_name string, declared_columns int, stored_columns int, missing int, extra int, "
        "type_mismatches int, ok boolean",
    ),
    "scan_order_headers": (
        profiling.scan_order_headers, profiling.SCAN_ORDER_HEADERS_SQL, ["order_id"],
        "order_id bigint, customer_id bigint, order_status tinyint, order_date date, store_id int",
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql, key, ddl = CASES[name]
    df = fn(spark, data_dir(scale))
    assert_schema(df, ddl)
    assert assert_matches(df, data_dir(scale), sql, key) > 0


def test_foreign_keys_are_the_documented_edges(spark):
    got = {tuple(r) for r in profiling.discover_foreign_keys(spark, data_dir("sf0.001"))
           .select("child_table", "child_column", "parent_table", "parent_column").collect()}
    assert got == set(profiling.DOCUMENTED_EDGES)


def test_scan_pushes_filter_and_prunes_columns(spark):
    plan = profiling.scan_order_headers(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan
    assert "modified_at" not in plan


def test_schema_check_passes_and_detects_drift(spark, tmp_path):
    report = {r.table_name: r for r in profiling.check_source_schemas(spark, data_dir("sf0.001")).collect()}
    assert len(report) == 10 and all(r.ok for r in report.values())
    # A drifted copy of one table: a column dropped and another retyped.
    src = Source(spark, data_dir("sf0.001"))
    drifted = src["brands"].selectExpr("CAST(brand_id AS bigint) AS brand_id")
    drifted.write.parquet(str(tmp_path / "brands.parquet"))
    out = profiling.schema_report(spark, str(tmp_path), {"brands": "brand_id int, brand_name string"}).first()
    assert (out.missing, out.extra, out.type_mismatches, out.ok) == (1, 0, 1, False)
    with pytest.raises(SchemaDriftError):
        Source(spark, str(tmp_path))["brands"]


def _exact_distinct(location):
    con = duck(location)
    out = {}
    for r in con.sql(profiling.PROFILE_COLUMNS_EXACT_SQL).fetchall():
        out[(r[0], r[1])] = (r[4], r[5], r[6])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_profile_columns_approx_within_error(spark, scale):
    df = approximate.profile_columns_approx(spark, data_dir(scale))
    assert_schema(df, "table_name string, column_name string, row_count bigint, null_count bigint, "
                      "approx_distinct bigint")
    exact = _exact_distinct(data_dir(scale))
    _, rows = rows_of_spark(df)
    assert len(rows) == len(exact)
    for r in rows:
        rc, nc, dc = exact[(r["table_name"], r["column_name"])]
        assert (r["row_count"], r["null_count"]) == (rc, nc)
        assert abs(r["approx_distinct"] - dc) <= max(0.05 * dc, 2)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_customers_within_error(spark, scale):
    df = approximate.approx_distinct_customers_by_store_month(spark, data_dir(scale))
    assert_schema(df, "store_id int, order_year int, order_month int, orders bigint, approx_customers bigint")
    exact = {
        (r[0], r[1], r[2]): (r[3], r[4])
        for r in duck(data_dir(scale)).sql(
            "SELECT store_id, year(order_date), month(order_date), count(*), count(DISTINCT customer_id) "
            "FROM order_headers GROUP BY 1, 2, 3").fetchall()
    }
    _, rows = rows_of_spark(df)
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[(r["store_id"], r["order_year"], r["order_month"])]
        assert r["orders"] == n
        assert abs(r["approx_customers"] - d) <= max(0.05 * d, 2)


def _check_percentile(values: list, p: float, got) -> None:
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} does not occur"
    assert min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("scale", SCALES)
def test_days_to_ship_percentiles(spark, scale):
    df = approximate.days_to_ship_percentiles(spark, data_dir(scale))
    assert_schema(df, "store_id int, shipped_orders bigint, p50_days int, p90_days int, p99_days int")
    exact = dict(duck(data_dir(scale)).sql(
        "SELECT store_id, list(shipped_date - order_date ORDER BY shipped_date - order_date) FROM order_headers "
        "WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL GROUP BY 1").fetchall())
    _, rows = rows_of_spark(df)
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r["store_id"]]
        assert r["shipped_orders"] == len(values)
        for p, c in [(0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")]:
            _check_percentile(values, p, r[c])


@pytest.mark.parametrize("scale", SCALES)
def test_order_value_percentiles(spark, scale):
    df = approximate.order_value_percentiles_by_year(spark, data_dir(scale))
    assert_schema(df, "order_year int, orders bigint, p25_value decimal(38,4), p50_value decimal(38,4), "
                      "p75_value decimal(38,4), p95_value decimal(38,4)")
    exact = dict(duck(data_dir(scale)).sql(
        "WITH l AS (SELECT DISTINCT * FROM order_lines), v AS (SELECT l.order_id, year(h.order_date) AS y, "
        "CAST(sum(l.quantity * l.list_price * (1 - coalesce(l.discount, 0))) AS DECIMAL(38,4)) AS val "
        "FROM l JOIN order_headers h ON l.order_id = h.order_id GROUP BY 1, 2) "
        "SELECT y, list(val ORDER BY val) FROM v GROUP BY 1").fetchall())
    _, rows = rows_of_spark(df)
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r["order_year"]]
        assert r["orders"] == len(values)
        for p, c in [(0.25, "p25_value"), (0.5, "p50_value"), (0.75, "p75_value"), (0.95, "p95_value")]:
            _check_percentile(values, p, r[c])
