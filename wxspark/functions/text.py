"""Text helpers: secret redaction, name tidying and exact number formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: An ``appid`` query parameter and its value, which runs to the next '&',
#: white space, quote or parenthesis, or the end of the text.
APPID_PATTERN = r"(appid=)[^&\s'\"()]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact_appid(text: Column | str) -> Column:
    """Replace the value of every ``appid`` parameter with ``***``."""
    return F.regexp_replace(_col(text), APPID_PATTERN, "$1***")


def collapse_spaces(text: Column | str) -> Column:
    """Trim surrounding white space and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(_col(text), r"\s+", " "))


@F.pandas_udf(T.StringType())
def _shortest_decimal_udf(values: pd.Series) -> pd.Series:
    # Defined self-contained so Python workers need nothing but pandas.
    from decimal import Decimal

    def plain(x):
        if x is None or x != x:
            return None
        if x == 0:
            return "0"
        # repr() is the shortest text that reads back as the same double.
        text = format(Decimal(repr(float(x))), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text

    return values.map(plain)


def shortest_decimal(value: Column | str) -> Column:
    """Shortest plain decimal text (no exponent) that reads back as the double."""
    return _shortest_decimal_udf(_col(value))
