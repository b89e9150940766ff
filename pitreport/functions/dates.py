"""Date windows and ``yyyyMMdd`` date keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(moment: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock moment.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def in_date_window(ts: Column, after: dt.date, through: dt.date) -> Column:
    """Calendar day of ``ts`` in ``(after, through]``.

    Written as bounds on the timestamp itself so the predicate reaches the
    Parquet scan: day > after  <=>  ts >= after + 1 day at midnight.
    """
    lo = dt.datetime.combine(after + dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(through + dt.timedelta(days=1), dt.time())
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def parse_date_key(key: Column) -> Column:
    """Integer date key ``yyyyMMdd`` as a date; NULL when not a real date."""
    text = key.cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    # The parser accepts some short or padded forms; require the exact round trip.
    return F.when(text.rlike(r"^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == text), parsed)


def format_yyyymmdd(value: Column) -> Column:
    """Date or timestamp as eight-digit text (``MM`` is month; ``mm`` would be minutes)."""
    return F.date_format(value, "yyyyMMdd")


def date_key_issue(key: Column, year: Column) -> Column:
    """First problem of a fiscal date key: 'null', 'invalid', 'year_mismatch', or NULL."""
    text = key.cast("string")
    return (
        F.when(key.isNull(), F.lit("null"))
        .when(parse_date_key(key).isNull(), F.lit("invalid"))
        .when(F.substring(text, 1, 4).cast("int") != year, F.lit("year_mismatch"))
    )
