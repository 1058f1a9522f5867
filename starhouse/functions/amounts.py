"""Money arithmetic, exact in decimal.

A line's gross amount is quantity × unit price; its net amount takes off the
discount share, where a missing discount means none. Sums are widened to
decimal(38,4) so that totals at any scale stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
LINE_AMOUNT = "decimal(18,4)"
TOTAL = "decimal(38,4)"
TOTAL_2 = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_rate(discount: str | Column = "discount") -> Column:
    """The discount share with a missing value read as no discount."""
    return F.coalesce(_col(discount), F.lit(0).cast("decimal(4,2)"))


def gross_amount(quantity: str | Column = "quantity", price: str | Column = "list_price") -> Column:
    return (_col(quantity).cast("decimal(10,0)") * _col(price)).cast(MONEY)


def net_amount(
    quantity: str | Column = "quantity",
    price: str | Column = "list_price",
    discount: str | Column = "discount",
) -> Column:
    """quantity × price × (1 − discount), null discount as 0, exact to 4 places."""
    return (gross_amount(quantity, price) * (F.lit(1) - discount_rate(discount))).cast(LINE_AMOUNT)


def total(c: str | Column) -> Column:
    """Exact sum of an amount column as decimal(38,4)."""
    return F.sum(_col(c)).cast(TOTAL)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
