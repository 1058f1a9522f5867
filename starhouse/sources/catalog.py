"""The source database: its tables and feeds, their declared schemas and keys.

The source is read-only. Each table is one Parquet dataset named
``<location>/<table>.parquet``. A read first compares the schema of each file (taken
from the Parquet footers, no rows read) with the declared one and stops on any
drift, so a changed extract never flows silently into the warehouse.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.sources.footers import distinct_schemas

# Declared schema of each source table, as documented for the extracts.
DECLARED_SCHEMAS: dict[str, str] = {
    "categories": "category_id int, category_name string",
    "brands": "brand_id int, brand_name string",
    "stores": (
        "store_id int, store_name string, phone string, email string, street string, "
        "city string, state string, zip_code string, opened_on date"
    ),
    "staff_members": (
        "staff_id int, first_name string, last_name string, email string, phone string, "
        "active boolean, store_id int, manager_id int"
    ),
    "products": (
        "product_id bigint, product_name string, brand_id int, category_id int, "
        "model_year smallint, list_price decimal(10,2)"
    ),
    "shoppers": (
        "customer_id bigint, first_name string, last_name string, phone string, email string, "
        "street string, city string, state string, zip_code string, created_at timestamp_ntz"
    ),
    "order_headers": (
        "order_id bigint, customer_id bigint, order_status tinyint, order_date date, "
        "required_date date, shipped_date date, store_id int, staff_id int, "
        "modified_at timestamp_ntz"
    ),
    "order_lines": (
        "order_id bigint, item_id int, product_id bigint, quantity int, "
        "list_price decimal(10,2), discount decimal(4,2)"
    ),
    "stock_counts": (
        "count_id bigint, store_id int, product_id bigint, counted_at timestamp_ntz, "
        "quantity int, staff_id int"
    ),
    "shopper_updates": (
        "change_seq bigint, customer_id bigint, op string, changed_at timestamp_ntz, "
        "first_name string, last_name string, phone string, email string, street string, "
        "city string, state string, zip_code string"
    ),
    "header_updates": (
        "update_seq bigint, received_on date, order_id bigint, customer_id bigint, order_status tinyint, "
        "order_date date, required_date date, shipped_date date, store_id int, staff_id int, "
        "modified_at timestamp_ntz"
    ),
}

# Tables of the full extract; the feed of changed headers comes on its own, in daily batches.
SOURCE_TABLES: tuple[str, ...] = tuple(t for t in DECLARED_SCHEMAS if t != "header_updates")


class SchemaDriftError(ValueError):
    """A stored table does not match its declared schema."""


def declared_columns(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a declared schema, parsed without a Spark session."""
    parts = re.split(r",\s*(?![^()]*\))", DECLARED_SCHEMAS[table])
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[table])


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def table_glob(location: str, table: str) -> str:
    """A glob naming exactly one table's Parquet file or folder, for streaming sources.

    A file stream source needs a pattern rather than a single file path; the
    braces match that one name and nothing else.
    """
    return f"{location.rstrip('/')}/{{{table}.parquet}}"


@dataclass(frozen=True)
class SchemaComparison:
    table_name: str
    declared_columns: int
    stored_columns: int
    missing: tuple[str, ...]
    extra: tuple[str, ...]
    type_mismatches: tuple[str, ...]

    @property
    def ok(self) -> bool:
        return not (self.missing or self.extra or self.type_mismatches)


def compare_schemas(table: str, stored: StructType, declared: StructType) -> SchemaComparison:
    """Compare columns by exact name; order does not matter."""
    stored_types = {f.name: f.dataType.simpleString() for f in stored.fields}
    declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
    return SchemaComparison(
        table_name=table,
        declared_columns=len(declared_types),
        stored_columns=len(stored_types),
        missing=tuple(n for n in declared_types if n not in stored_types),
        extra=tuple(n for n in stored_types if n not in declared_types),
        type_mismatches=tuple(
            n for n in declared_types if n in stored_types and stored_types[n] != declared_types[n]
        ),
    )


def compare_files(df: DataFrame, table: str, declared: StructType) -> SchemaComparison:
    """The declared schema against that of every file behind ``df``; reads no rows.

    A column is missing, extra or mistyped if it is so in any file.
    """
    stored = distinct_schemas(df)
    found = [compare_schemas(table, schema, declared) for schema in stored]

    def any_of(what: str) -> tuple[str, ...]:
        return tuple(dict.fromkeys(name for c in found for name in getattr(c, what)))

    return SchemaComparison(
        table, len(declared), len({f.name for schema in stored for f in schema}),
        any_of("missing"), any_of("extra"), any_of("type_mismatches"),
    )


def read_table(
    spark: SparkSession, location: str, table: str, declared: StructType | None = None
) -> DataFrame:
    """Read a source table after checking its stored schema against the declared one.

    Raises SchemaDriftError when a declared column is missing or typed
    differently. Extra stored columns are dropped by the projection onto the
    declared columns, so downstream plans never see them. Nothing is written.
    """
    declared = declared if declared is not None else declared_schema(table)
    df = spark.read.parquet(table_path(location, table))
    cmp = compare_files(df, table, declared)
    if cmp.missing or cmp.type_mismatches:
        raise SchemaDriftError(
            f"{table}: missing {list(cmp.missing)}, type mismatches {list(cmp.type_mismatches)}"
        )
    return df.select(*declared.fieldNames())


class Source:
    """The read-only source database at one location, table by table.

    Each table is read once per instance and checked against its declared
    schema; plans built from the same Source share the same scans.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._row_counts: dict[str, int] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self.location, table)
        return self._tables[table]

    def with_tables(self, **tables: DataFrame) -> Source:
        """The same source with some tables replaced, so that any plan can run on changed rows or a part."""
        other = Source(self.spark, self.location)
        other._tables = {**self._tables, **tables}
        other._row_counts = {name: n for name, n in self._row_counts.items() if name not in tables}
        return other

    def row_count(self, table: str) -> int:
        """Rows of a table, counted once; Parquet files hold the number, so their rows are not read."""
        if table not in self._row_counts:
            self._row_counts[table] = self[table].count()
        return self._row_counts[table]

    def path(self, table: str) -> str:
        return table_path(self.location, table)
