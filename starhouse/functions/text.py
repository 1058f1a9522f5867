"""Text normalisation: trimming, Unicode NFC, case folding.

Spark has no built-in Unicode normaliser, so NFC runs as a vectorised pandas
UDF over Arrow batches; it is the only Python on these paths and is applied
only to the columns that need it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space stripped at both ends of text: ASCII space, tab, line feed,
# vertical tab, form feed, carriage return, plus any Unicode space separator.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove white space (not only blanks) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_text(c: str | Column) -> Column:
    """Trimmed and NFC-normalised."""
    return nfc(trim_space(c))


def match_key(c: str | Column) -> Column:
    """Comparison form of text: trimmed, NFC, lower case; null when empty."""
    t = F.lower(nfc(trim_space(c)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
