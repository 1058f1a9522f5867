"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(location, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[dict]]:
    table = df.toArrow()
    return table.column_names, [{k: _norm(v) for k, v in r.items()} for r in table.to_pylist()]


def rows_of_duck(location: str, sql: str) -> tuple[list[str], list[dict]]:
    table = duck(location).sql(sql).to_arrow_table()
    return table.column_names, [{k: _norm(v) for k, v in r.items()} for r in table.to_pylist()]


def _sort_key(row: dict, key: list[str]):
    return tuple((row[k] is None, str(row[k]) if row[k] is not None else "") for k in key)


def assert_matches(df, location: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Assert equal column names and equal rows keyed by ``key``; returns the row count."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(location, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    s_rows.sort(key=lambda r: _sort_key(r, key))
    d_rows.sort(key=lambda r: _sort_key(r, key))
    for s, d in zip(s_rows, d_rows):
        for c in s_cols:
            assert _same(s[c], d[c], rel), f"{c} differs at {[s[k] for k in key]}: {s[c]!r} vs {d[c]!r}"
    return len(s_rows)


def assert_schema(df, ddl: str) -> None:
    """Assert that the result's columns and types equal a DDL string."""
    from pyspark.sql.types import StructType

    want = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, f"schema {got} != {want}"
