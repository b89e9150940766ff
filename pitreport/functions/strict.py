"""Strict conversions that fail loudly whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_int(text: Column, what: str, type_name: str = "int") -> Column:
    """Convert text to an integer type; raise if non-NULL text is not an integer."""
    value = text.try_cast(type_name)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), text, F.lit("'")))).otherwise(value)
