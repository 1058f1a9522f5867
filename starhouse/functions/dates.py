"""Date keys and period helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column, unknown: int | None = UNKNOWN_KEY) -> Column:
    """yyyyMMdd as an int; the unknown key when the date is missing."""
    d = F.to_date(_col(c))
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return key if unknown is None else F.coalesce(key, F.lit(unknown))


def month_index(c: str | Column) -> Column:
    """Months since year 0: consecutive months differ by one."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1
