"""Getting to know the source: schemas, keys, references, missing values, text quality,
dictionaries and suggested modelling roles, for all ten source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import profiling as prof
from starhouse.sources.workspace import materialize
from starhouse.sources.catalog import (
    DECLARED_SCHEMAS,
    SOURCE_TABLES,
    SchemaDriftError,
    declared_columns,
    Source,
    compare_files,
    declared_schema,
    table_path,
)

# The management link of staff members, a self-reference not found by name.
MANAGER_EDGE = ("staff_members", "manager_id", "staff_members", "staff_id")

# Key candidates tested beyond each table's first column.
EXTRA_KEY_CANDIDATES: list[tuple[str, tuple[str, ...]]] = [
    ("order_lines", ("order_id", "item_id")),
    ("stock_counts", ("store_id", "product_id", "counted_at")),
    ("shopper_updates", ("customer_id", "changed_at")),
    ("shoppers", ("email",)),
]

# Dictionaries and the columns that use them.
LOOKUP_USERS: list[tuple[str, str, str, list[tuple[str, str]]]] = [
    ("brands", "brand_id", "brand_name", [("products", "brand_id")]),
    ("categories", "category_id", "category_name", [("products", "category_id")]),
    ("stores", "store_id", "store_name",
     [("staff_members", "store_id"), ("order_headers", "store_id"), ("stock_counts", "store_id")]),
]

LOOKUP_MAX_ROWS = 50


def _tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    src = Source(spark, location)
    return {t: src[t] for t in SOURCE_TABLES}


def scan_order_headers(spark: SparkSession, location: str) -> DataFrame:
    """Order headers of 2024, read with the declared schema checked first; the source is never written.

    The date filter and the projection reach the Parquet scan (pushed filters
    and a pruned read schema), so only 2024 row groups and five columns are read.
    """
    headers = Source(spark, location)["order_headers"]
    return headers.where(F.col("order_date").between("2024-01-01", "2024-12-31")).select(
        "order_id", "customer_id", "order_status", "order_date", "store_id"
    )


SCAN_ORDER_HEADERS_SQL = """
SELECT order_id, customer_id, order_status, order_date, store_id FROM order_headers
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def schema_report(spark: SparkSession, location: str, declared: dict[str, str] | None = None) -> DataFrame:
    """Per table: declared and stored column counts, missing, extra, type mismatches, ok.

    Only Parquet footers are read. The report is a handful of rows of metadata.
    """
    declared = declared or {table: DECLARED_SCHEMAS[table] for table in SOURCE_TABLES}
    rows = []
    for table, ddl in declared.items():
        from pyspark.sql.types import StructType

        cmp = compare_files(spark.read.parquet(table_path(location, table)), table, StructType.fromDDL(ddl))
        rows.append((table, cmp.declared_columns, cmp.stored_columns, len(cmp.missing), len(cmp.extra),
                     len(cmp.type_mismatches), cmp.ok))
    return spark.createDataFrame(
        rows,
        "table_name string, declared_columns int, stored_columns int, missing int, extra int, "
        "type_mismatches int, ok boolean",
    )


def check_source_schemas(spark: SparkSession, location: str) -> DataFrame:
    """Compare each source table's stored schema with its declared schema; reads no rows."""
    return schema_report(spark, location)


def require_source_schemas(spark: SparkSession, location: str) -> None:
    """Stop a load when any source table drifted from its declared schema."""
    bad = []
    for table in SOURCE_TABLES:
        cmp = compare_files(spark.read.parquet(table_path(location, table)), table, declared_schema(table))
        if not cmp.ok:
            bad.append(f"{table}: missing {cmp.missing}, extra {cmp.extra}, mismatched {cmp.type_mismatches}")
    if bad:
        raise SchemaDriftError("; ".join(bad))


def profile_columns_exact(spark: SparkSession, location: str) -> DataFrame:
    """Type, row, null and exact distinct counts and value range of every source column."""
    return prof.profile_columns(_tables(spark, location), exact=True)


def profile_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Nulls, blank text and not-a-number values per column of every source table."""
    return prof.profile_missing(_tables(spark, location))


def profile_text_columns(spark: SparkSession, location: str) -> DataFrame:
    """Lengths, padding, Unicode form, non-ASCII use and spelling variants per text column."""
    return prof.profile_text(_tables(spark, location))


def value_frequency_profile(spark: SparkSession, location: str) -> DataFrame:
    """The five most frequent values of every text column."""
    return prof.value_frequencies(_tables(spark, location), top=5)


def check_key_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Nulls and repeats of each table's first column and of the composite key candidates."""
    tables = _tables(spark, location)
    candidates = [(t, (df.columns[0],)) for t, df in tables.items()] + EXTRA_KEY_CANDIDATES
    return prof.key_checks(tables, candidates)


def discover_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Foreign keys found by name and containment, with orphan counts: the diagram's edge list."""
    return prof.foreign_keys(_tables(spark, location), [MANAGER_EDGE])


def lookup_usage(spark: SparkSession, location: str) -> DataFrame:
    """How many rows use each dictionary entry, per referencing column, unused and undefined codes kept."""
    src = Source(spark, location)
    frames = [
        prof.lookup_usage(name, src[name], code, label, [(t, src[t], c) for t, c in users])
        for name, code, label, users in LOOKUP_USERS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def detect_lookup_tables(spark: SparkSession, location: str) -> DataFrame:
    """Suggested dictionary tables and inline dictionary columns, from the exact column profile."""
    profile = materialize(prof.profile_columns(_tables(spark, location), exact=True))
    cols = profile.select(
        "table_name", "column_name", "position", "data_type", "row_count", "null_count", "distinct_count"
    )
    unique_text = (F.col("data_type") == "string") & (F.col("distinct_count") == F.col("row_count") - F.col("null_count"))
    disallowed = F.col("data_type").startswith("decimal") | F.col("data_type").isin(
        "float", "double", "date", "timestamp", "timestamp_ntz"
    )
    per_table = cols.groupBy("table_name").agg(
        F.max("row_count").alias("rows"),
        F.max(F.when((F.col("position") == 1) & (F.col("distinct_count") == F.col("row_count"))
                     & (F.col("null_count") == 0), True)).alias("first_unique"),
        F.min(F.when(unique_text, F.col("position"))).alias("label_position"),
        F.count_if(disallowed).alias("disallowed"),
    )
    is_lookup = (
        (F.col("rows") <= LOOKUP_MAX_ROWS) & F.coalesce("first_unique", F.lit(False))
        & F.col("label_position").isNotNull() & (F.col("disallowed") == 0)
    )
    tables = per_table.withColumn("is_lookup", is_lookup)
    lookups = (
        tables.where("is_lookup")
        .select("table_name", F.col("label_position").alias("position"), "rows")
        .join(cols.select("table_name", "position", "column_name"), ["table_name", "position"])
        .select("table_name", "column_name", F.lit("lookup_table").alias("kind"),
                F.col("rows").cast("bigint").alias("distinct_values"))
    )
    inline = cols.join(tables.where(~F.col("is_lookup")).select("table_name"), "table_name", "left_semi").where(
        (F.col("data_type") == "string") & F.col("distinct_count").between(1, LOOKUP_MAX_ROWS)
        & (F.col("distinct_count") * 2 <= F.col("row_count"))
    ).select("table_name", "column_name", F.lit("inline").alias("kind"),
             F.col("distinct_count").alias("distinct_values"))
    return lookups.unionByName(inline)


def classify_column_roles(spark: SparkSession, location: str) -> DataFrame:
    """A suggested role per column: key, foreign_key, date, measure, dimension or attribute."""
    tables = _tables(spark, location)
    profile = materialize(prof.profile_columns(tables, exact=True))
    edges = prof.foreign_keys(tables, [MANAGER_EDGE]).where(F.col("containment") >= 0.9).select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        F.lit(True).alias("_fk"),
    ).distinct()
    t = F.col("data_type")
    integer = t.isin(*prof.INTEGER_TYPES)
    role = (
        F.when((F.col("position") == 1) & (F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count")),
               "key")
        .when(F.coalesce("_fk", F.lit(False)), "foreign_key")
        .when(t.isin("date", "timestamp", "timestamp_ntz"), "date")
        .when(t.startswith("decimal") | t.isin("float", "double") | (integer & (F.col("distinct_count") > 50)),
              "measure")
        .when(F.col("distinct_count") <= 50, "dimension")
        .otherwise("attribute")
    )
    return profile.join(edges, ["table_name", "column_name"], "left").select("table_name", "column_name",
                                                                             role.alias("role"))


# The thirteen foreign-key edges (child left, parent right) and one shared attribute.
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("staff_members", "store_id", "stores", "store_id"),
    ("order_headers", "store_id", "stores", "store_id"),
    ("stock_counts", "store_id", "stores", "store_id"),
    ("order_headers", "staff_id", "staff_members", "staff_id"),
    ("stock_counts", "staff_id", "staff_members", "staff_id"),
    ("staff_members", "manager_id", "staff_members", "staff_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("stock_counts", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("shopper_updates", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("shoppers", "state", "stores", "state"),
]


def relationship_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """1:1, 1:N, N:1 or N:M for each relationship as the data shows it, with unmatched keys."""
    src = Source(spark, location)
    frames = []
    for lt, lc, rt, rc in RELATIONSHIPS:
        stats = prof.cardinality(src[lt], lc, src[rt], rc)
        frames.append(stats.select(
            F.lit(lt).alias("left_table"), F.lit(lc).alias("left_column"),
            F.lit(rt).alias("right_table"), F.lit(rc).alias("right_column"), "*",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB statements that state the profiles independently, generated from the declared schemas (one
# block per table and column), so it follows the declarations by rule.

def _sql_text(expr: str, data_type: str) -> str:
    if data_type == "date":
        return f"strftime({expr}, '%Y-%m-%d')"
    if data_type.startswith("timestamp"):
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({expr} AS VARCHAR)"


def _profile_columns_sql() -> str:
    blocks = []
    for table in SOURCE_TABLES:
        for pos, (name, dtype) in enumerate(declared_columns(table), start=1):
            blocks.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, {pos} AS position, "
                f"'{dtype}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) - count(\"{name}\") AS BIGINT) AS null_count, "
                f"CAST(count(DISTINCT \"{name}\") AS BIGINT) AS distinct_count, "
                f"{_sql_text(f'min(\"{name}\")', dtype)} AS min_value, "
                f"{_sql_text(f'max(\"{name}\")', dtype)} AS max_value FROM {table}"
            )
    return "\nUNION ALL\n".join(blocks)


def _profile_missing_sql() -> str:
    blocks = []
    for table in SOURCE_TABLES:
        for name, dtype in declared_columns(table):
            blank = (
                f"count(*) FILTER (WHERE regexp_full_match(\"{name}\", '[\\s\\p{{Z}}]*'))"
                if dtype == "string" else "0"
            )
            nan = f"count(*) FILTER (WHERE isnan(\"{name}\"))" if dtype in ("float", "double") else "0"
            blocks.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) - count(\"{name}\") AS BIGINT) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
                f"CAST({nan} AS BIGINT) AS nan_count, "
                f"CAST(count(*) - count(\"{name}\") + {blank} + {nan} AS DOUBLE) / nullif(count(*), 0) AS missing_share "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(blocks)


_TRIM = "regexp_replace({v}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _profile_text_sql() -> str:
    blocks = []
    for table in SOURCE_TABLES:
        for name, dtype in declared_columns(table):
            if dtype != "string":
                continue
            v = f'"{name}"'
            norm = "lower(" + _TRIM.format(v=f"nfc_normalize({v})") + ")"
            blocks.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count({v}) AS BIGINT) AS \"values\", "
                f"CAST(min(length({v})) AS INT) AS min_length, CAST(max(length({v})) AS INT) AS max_length, "
                f"CAST(count(*) FILTER (WHERE regexp_matches({v}, '^[\\s\\p{{Z}}]|[\\s\\p{{Z}}]$')) AS BIGINT) AS padded, "
                f"CAST(count(*) FILTER (WHERE nfc_normalize({v}) <> {v}) AS BIGINT) AS not_nfc, "
                f"CAST(count(*) FILTER (WHERE regexp_matches({v}, '[^\\x00-\\x7F]')) AS BIGINT) AS non_ascii, "
                f"CAST(count(DISTINCT {v}) - count(DISTINCT {norm}) AS BIGINT) AS variant_values FROM {table}"
            )
    return "\nUNION ALL\n".join(blocks)


def _value_frequency_sql() -> str:
    blocks = []
    for table in SOURCE_TABLES:
        for name, dtype in declared_columns(table):
            if dtype != "string":
                continue
            blocks.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, \"{name}\" AS value, count(*) AS c "
                f"FROM {table} WHERE \"{name}\" IS NOT NULL GROUP BY 3"
            )
    return (
        "WITH v AS (\n" + "\nUNION ALL\n".join(blocks) + "\n), r AS (SELECT *, row_number() OVER "
        "(PARTITION BY table_name, column_name ORDER BY c DESC, value) AS rk FROM v)\n"
        "SELECT table_name, column_name, CAST(rk AS INT) AS rank, value, CAST(c AS BIGINT) AS count FROM r WHERE rk <= 5"
    )


def _key_candidates_sql() -> str:
    blocks = []
    candidates = [(t, (declared_columns(t)[0][0],)) for t in SOURCE_TABLES] + EXTRA_KEY_CANDIDATES
    for table, cols in candidates:
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        tup = ", ".join(cols)
        blocks.append(
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_key_rows, "
            f"CAST(count(*) FILTER (WHERE NOT ({any_null})) - (SELECT count(*) FROM (SELECT DISTINCT {tup} FROM {table} "
            f"WHERE NOT ({any_null}))) AS BIGINT) AS duplicate_rows FROM {table}"
        )
    return (
        "WITH k AS (\n" + "\nUNION ALL\n".join(blocks) + "\n)\n"
        "SELECT *, null_key_rows = 0 AND duplicate_rows = 0 AS is_key FROM k"
    )


def _edge_sql(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table, "
        f"'{pcol}' AS parent_column, CAST(count(*) AS BIGINT) AS child_rows, "
        f"CAST(count(*) FILTER (WHERE c.{ccol} IS NULL) AS BIGINT) AS null_rows, "
        f"CAST(count(*) FILTER (WHERE c.{ccol} IN (SELECT {pcol} FROM {parent})) AS BIGINT) AS matched_rows, "
        f"CAST(count(*) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent})) AS BIGINT) "
        f"AS orphan_rows, CAST(count(DISTINCT c.{ccol}) FILTER (WHERE c.{ccol} NOT IN (SELECT {pcol} FROM {parent})) "
        f"AS BIGINT) AS orphan_values, "
        f"CAST(count(*) FILTER (WHERE c.{ccol} IN (SELECT {pcol} FROM {parent})) AS DOUBLE) "
        f"/ nullif(count(c.{ccol}), 0) AS containment FROM {child} c"
    )


# The edges the source is documented with: every reference plus the manager link.
DOCUMENTED_EDGES = [r for r in RELATIONSHIPS if r[1] != "state"]


def _foreign_keys_sql() -> str:
    return "\nUNION ALL\n".join(_edge_sql(*e) for e in DOCUMENTED_EDGES)


def _lookup_usage_sql() -> str:
    blocks = []
    for name, code, label, users in LOOKUP_USERS:
        for table, col in users:
            blocks.append(
                f"SELECT '{name}' AS lookup_table, coalesce(d.{code}, u.code) AS code, d.{label} AS label, "
                f"'{table}' AS user_table, '{col}' AS user_column, CAST(coalesce(u.n, 0) AS BIGINT) AS row_count, "
                f"d.{code} IS NOT NULL AS defined "
                f"FROM {name} d FULL JOIN (SELECT {col} AS code, count(*) AS n FROM {table} GROUP BY 1) u "
                f"ON d.{code} = u.code"
            )
    return "\nUNION ALL\n".join(blocks)


def _cardinality_sql() -> str:
    blocks = []
    for lt, lc, rt, rc in RELATIONSHIPS:
        blocks.append(
            f"SELECT '{lt}' AS left_table, '{lc}' AS left_column, '{rt}' AS right_table, '{rc}' AS right_column, "
            f"CAST(max(l.n) AS BIGINT) AS left_max, CAST(max(r.n) AS BIGINT) AS right_max, "
            f"CAST(count(*) FILTER (WHERE r.k IS NULL) AS BIGINT) AS left_unmatched, "
            f"CAST(count(*) FILTER (WHERE l.k IS NULL) AS BIGINT) AS right_unmatched "
            f"FROM (SELECT {lc} AS k, count(*) AS n FROM {lt} WHERE {lc} IS NOT NULL GROUP BY 1) l "
            f"FULL JOIN (SELECT {rc} AS k, count(*) AS n FROM {rt} WHERE {rc} IS NOT NULL GROUP BY 1) r ON l.k = r.k"
        )
    return (
        "WITH c AS (\n" + "\nUNION ALL\n".join(blocks) + "\n)\n"
        "SELECT left_table, left_column, right_table, right_column, left_max, right_max, "
        "CASE WHEN left_max = 1 AND right_max = 1 THEN '1:1' WHEN left_max = 1 THEN '1:N' "
        "WHEN right_max = 1 THEN 'N:1' ELSE 'N:M' END AS cardinality, left_unmatched, right_unmatched FROM c"
    )


def _detect_lookups_sql() -> str:
    return (
        "WITH p AS (" + _profile_columns_sql() + "),\n"
        "t AS (SELECT table_name, max(row_count) AS n,\n"
        "  bool_or(position = 1 AND distinct_count = row_count AND null_count = 0) AS first_unique,\n"
        "  min(position) FILTER (WHERE data_type = 'string' AND distinct_count = row_count - null_count) AS label_pos,\n"
        "  count(*) FILTER (WHERE data_type LIKE 'decimal%' OR data_type IN ('float', 'double', 'date', "
        "'timestamp', 'timestamp_ntz')) AS bad\n"
        "  FROM p GROUP BY 1),\n"
        f"l AS (SELECT *, n <= {LOOKUP_MAX_ROWS} AND first_unique AND label_pos IS NOT NULL AND bad = 0 AS is_lookup FROM t)\n"
        "SELECT l.table_name, p.column_name, 'lookup_table' AS kind, CAST(l.n AS BIGINT) AS distinct_values\n"
        "FROM l JOIN p ON l.table_name = p.table_name AND l.label_pos = p.position WHERE l.is_lookup\n"
        "UNION ALL\n"
        "SELECT p.table_name, p.column_name, 'inline', p.distinct_count FROM p JOIN l ON p.table_name = l.table_name\n"
        f"WHERE NOT l.is_lookup AND p.data_type = 'string' AND p.distinct_count BETWEEN 1 AND {LOOKUP_MAX_ROWS}\n"
        "  AND p.distinct_count * 2 <= p.row_count"
    )


def _classify_sql() -> str:
    return (
        "WITH p AS (" + _profile_columns_sql() + "),\n"
        "f AS (SELECT DISTINCT child_table, child_column FROM (" + _foreign_keys_sql() + ") WHERE containment >= 0.9)\n"
        "SELECT p.table_name, p.column_name, CASE\n"
        "  WHEN p.position = 1 AND p.null_count = 0 AND p.distinct_count = p.row_count THEN 'key'\n"
        "  WHEN f.child_table IS NOT NULL THEN 'foreign_key'\n"
        "  WHEN p.data_type IN ('date', 'timestamp', 'timestamp_ntz') THEN 'date'\n"
        "  WHEN p.data_type LIKE 'decimal%' OR p.data_type IN ('float', 'double')\n"
        "    OR (p.data_type IN ('tinyint', 'smallint', 'int', 'bigint') AND p.distinct_count > 50) THEN 'measure'\n"
        "  WHEN p.distinct_count <= 50 THEN 'dimension' ELSE 'attribute' END AS role\n"
        "FROM p LEFT JOIN f ON p.table_name = f.child_table AND p.column_name = f.child_column"
    )


PROFILE_COLUMNS_EXACT_SQL = _profile_columns_sql()
PROFILE_MISSING_VALUES_SQL = _profile_missing_sql()
PROFILE_TEXT_COLUMNS_SQL = _profile_text_sql()
VALUE_FREQUENCY_PROFILE_SQL = _value_frequency_sql()
CHECK_KEY_CANDIDATES_SQL = _key_candidates_sql()
DISCOVER_FOREIGN_KEYS_SQL = _foreign_keys_sql()
LOOKUP_USAGE_SQL = _lookup_usage_sql()
RELATIONSHIP_CARDINALITY_SQL = _cardinality_sql()
DETECT_LOOKUP_TABLES_SQL = _detect_lookups_sql()
CLASSIFY_COLUMN_ROLES_SQL = _classify_sql()


def _schema_check_sql() -> str:
    declared = ",\n".join(
        f"('{t}', '{name}', '{dtype}')" for t in SOURCE_TABLES for name, dtype in declared_columns(t)
    )
    tables = ", ".join(f"'{t}'" for t in SOURCE_TABLES)
    return (
        "WITH d(table_name, column_name, data_type) AS (VALUES\n" + declared + "),\n"
        "s AS (SELECT table_name, column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'\n"
        "  WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string'\n"
        "  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'\n"
        "  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' ELSE lower(replace(data_type, ' ', '')) END AS data_type\n"
        f"  FROM information_schema.columns WHERE table_name IN ({tables})),\n"
        "j AS (SELECT coalesce(d.table_name, s.table_name) AS table_name, d.column_name AS dc, s.column_name AS sc,\n"
        "  d.data_type AS dt, s.data_type AS st FROM d FULL JOIN s\n"
        "  ON d.table_name = s.table_name AND d.column_name = s.column_name)\n"
        "SELECT table_name, CAST(count(dc) AS INT) AS declared_columns, CAST(count(sc) AS INT) AS stored_columns,\n"
        "  CAST(count(*) FILTER (WHERE sc IS NULL) AS INT) AS missing, CAST(count(*) FILTER (WHERE dc IS NULL) AS INT) AS extra,\n"
        "  CAST(count(*) FILTER (WHERE dc IS NOT NULL AND sc IS NOT NULL AND dt <> st) AS INT) AS type_mismatches,\n"
        "  count(*) FILTER (WHERE sc IS NULL OR dc IS NULL OR dt <> st) = 0 AS ok\n"
        "FROM j GROUP BY table_name"
    )


CHECK_SOURCE_SCHEMAS_SQL = _schema_check_sql()
