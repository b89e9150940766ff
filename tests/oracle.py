"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from pitreport.plans.reference_sql import SOURCE_TABLES


def duck_connect(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


def _canon(v):
    """A comparable form: exact numbers by value, doubles to 9 significant digits."""
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)):
        d = Decimal(v)
        return ("num", d.normalize() if d != 0 else Decimal(0))
    if isinstance(v, float):
        return ("float", "nan") if math.isnan(v) else ("float", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_canon(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_canon(v) for v in r) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"spark {len(spark_rows)} rows, reference {len(duck_rows)} rows\n"
        f"only in spark ({sum(only_a.values())}): {list(only_a)[:limit]}\n"
        f"only in reference ({sum(only_b.values())}): {list(only_b)[:limit]}"
    )
