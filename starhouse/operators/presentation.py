"""Presenting a result: display names, hidden keys and number and date formats.

Formats travel as column metadata (``display_format``) so a reporting tool
can apply them, or are applied as text when a ready-to-print dataset is
wanted. Keys and the raw columns behind measures are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Display:
    """How one column is shown: its name, and a number of decimals or a date pattern."""

    name: str
    decimals: int | None = None
    date_pattern: str | None = None


def present(df: DataFrame, display: dict[str, Display], hide: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Rename, hide and format ``df``'s columns; columns without a display entry keep their name."""
    cols = []
    for c in df.columns:
        if c in hide:
            continue
        d = display.get(c)
        if d is None:
            cols.append(F.col(c))
            continue
        fmt = None
        value = F.col(c)
        if d.decimals is not None:
            fmt = f"#,##0.{'0' * d.decimals}" if d.decimals else "#,##0"
            if as_text:
                value = F.format_number(value.cast("double"), d.decimals)
        elif d.date_pattern is not None:
            fmt = d.date_pattern
            if as_text:
                value = F.date_format(value, d.date_pattern)
        meta = {"display_format": fmt} if fmt else {}
        cols.append(value.alias(d.name, metadata=meta))
    return df.select(*cols)
