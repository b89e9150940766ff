"""Period-over-period operators: previous value, change and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.functions.money import MONEY, to_cents


def previous_period(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's value of each column within ``keys`` under ``order_by``.

    "Previous" is the previous row, not the previous period: a missing year
    is not skipped.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select("*", *[F.lag(F.col(c), 1).over(w).alias(prefix + c) for c in cols])


def period_change(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], cols: Sequence[str], prefix: str = "chg_") -> DataFrame:
    """Change of each column against the previous row, both rounded to cents first."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select(
        "*",
        *[(to_cents(F.col(c)) - to_cents(F.lag(F.col(c), 1).over(w))).cast(MONEY).alias(prefix + c) for c in cols],
    )


def period_bounds(df: DataFrame, keys: Sequence[str], period: Column) -> DataFrame:
    """First and last period per key."""
    return df.groupBy(*keys).agg(F.min(period).alias("min_year"), F.max(period).alias("max_year"))


def missing_periods(df: DataFrame, keys: Sequence[str], period: Column, out: str = "dates") -> DataFrame:
    """Integer periods between each key's first and last that have no row.

    Bounds per key, one generated row per period in range, then an anti join
    against the periods present: an aggregate, a generator and a join, all
    partitioned by key.
    """
    present = df.select(*keys, period.alias(out)).where(F.col(out).isNotNull()).distinct()
    bounds = present.groupBy(*keys).agg(F.min(out).alias("__lo"), F.max(out).alias("__hi"))
    every = bounds.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias(out))
    return every.join(present, list(keys) + [out], "left_anti")
