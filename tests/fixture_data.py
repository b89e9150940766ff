"""A hand-made miniature of the four sources with known report results.

All ids, names and amounts are made up for the tests.  Each row exercises
one rule: as-of boundaries on both sides of the rating's load time, a
version picked by load time rather than id, reloaded and repeated lines,
unit codes, zero and missing denominators, and contexts without a version.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from pitreport.sources.read import Sources
from pitreport.sources.schemas import BALANCES, ENTITIES, MEASURES, RATINGS, STATEMENTS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


RATING_ROWS = [
    # scenario, entity, context, approved, loaded, deleted
    (1, "101", "501:1#101;2#0:#1:1;2:1;3:1;4:1", "2022-02-28 10:00:00", "2022-03-01 00:00:00", False),
    (2, "101", "501:1#101;1#0:#1:1", "2021-06-01 00:00:00", "2021-06-02 00:00:00", False),
    (3, "101", "501:1#101;3#0:#1:1", "2022-08-06 00:00:00", "2022-08-07 00:00:00", False),
    (4, "102", "502:1#102;1#0:#7:1;x;7:1", "2022-08-05 23:59:59", "2022-08-06 00:00:00", False),
    (5, "103", "503:1#103;1#0:#1:1", "2021-01-05 23:59:59", "2021-01-06 00:00:00", False),
    (6, "104", "0:0#0;0#0:#0:0;0:0", "2022-01-01 00:00:00", "2022-01-02 00:00:00", False),
    (7, "105", "505:1#105#0:#1:1;2:1", "2022-01-01 00:00:00", "2022-01-02 00:00:00", False),
    (8, "106", "506:1#106;1#0:#1:1", "2022-01-01 00:00:00", "2022-01-02 00:00:00", True),
]

ENTITY_ROWS = [
    ("101", 1, "C-OLD", "T1"),
    ("101", 2, "C-101", "T2"),
    ("101", 2, "C-101", "T2"),  # exact repeat: changes nothing
    ("101", 3, "C-NEW", "T3"),
    ("102", 1, None, "T4"),
    ("105", 1, "C-105", "T5"),
]

# pkid, entity, financial, statement, year, months, loaded, ebitda, cash, capital, premium
STATEMENT_ROWS = [
    ("a", "101", "501", "1", 2017, 12, "2022-01-01", "999", "9", "9", "9"),
    ("a", "101", "501", "1", 2017, 12, "2022-03-01", "200", "50", "1000", "100"),
    ("a", "101", "501", "1", 2017, 12, "2022-03-02", "777", "7", "7", "7"),
    ("b", "101", "501", "2", 2018, 6, "2022-01-01", "10", "10", "1200", "100"),
    ("c", "101", "501", "3", 2019, 12, "2022-01-01", "0", "20", "1500", "150"),
    ("d", "101", "501", "4", 2020, 12, "2022-01-01", "80", None, "1500", None),
    ("e", "102", "502", "7", 2020, 12, "2022-01-01", None, "5", "10", "0"),
    ("f", "105", "505", "1", 2020, 12, "2021-12-01", "1", "1", "1", "1"),
]

# financial, statement, version, loaded, account, unit code, amount text
BALANCE_ROWS = [
    ("501", "1", 9, "2022-01-01", "1520", "0", "999"),
    ("501", "1", 2, "2022-02-01", "1520", "1", "2"),
    ("501", "1", 2, "2022-02-02", "1520", "1", "2"),
    ("501", "1", 2, "2022-02-01", "1521", "2", "0.014"),
    ("501", "1", 2, "2022-02-01", "1522", "3", "5"),
    ("501", "1", 2, "2022-02-01", "1640", "0", "300"),
    ("501", "1", 2, "2022-02-01", "1650", "0", "40"),
    ("501", "1", 2, "2022-02-01", "2100", "0", "100.50"),
    ("501", "1", 2, "2022-02-01", "2400", "0", "100.50"),
    ("501", "1", 2, "2022-02-01", "3400", "0", "16"),
    ("501", "1", 3, "2022-03-01", "1520", "0", "888"),
    ("501", "3", 1, "2022-01-01", "2100", "0", "70"),
    ("501", "3", 1, "2022-01-01", "2680", "0", "11"),
    ("501", "3", 1, "2022-01-01", "2680", "0", "12"),
    ("501", "3", 1, "2022-01-01", "5950", "0", "7"),
    ("501", "4", 1, "2022-01-01", "2100", "0", "60"),
    ("501", "4", 2, "2022-02-01", "9999", "0", "1"),
    ("502", "7", 1, "2022-01-01", "3400", "0", "4"),
]


def _dec(x):
    return None if x is None else Decimal(x)


def fixture_sources(spark: SparkSession) -> Sources:
    ratings = spark.createDataFrame(
        [(s, e, c, ts(a), ts(a), ts(l), d, True, True, "FA_FIN") for s, e, c, a, l, d in RATING_ROWS], RATINGS
    )
    balances = spark.createDataFrame(
        [(f, st, v, ts(l), acc, code, amt) for f, st, v, l, acc, code, amt in BALANCE_ROWS], BALANCES
    )
    stmts = []
    for pk, e, f, st, y, m, l, ebitda, cash, cap, prem in STATEMENT_ROWS:
        measures = {name: None for name in MEASURES}
        measures.update(ebitda=_dec(ebitda), cashandequivalents=_dec(cash), commonsharecapital=_dec(cap), sharepremium=_dec(prem))
        stmts.append((pk, e, f, st, ts(l), y, m, 10000 * y + 1231, None, *[measures[n] for n in MEASURES]))
    statements = spark.createDataFrame(stmts, STATEMENTS)
    entities = spark.createDataFrame([(e, v, c, g, f"Name {e}", ts("2020-01-01")) for e, v, c, g in ENTITY_ROWS], ENTITIES)
    return Sources(ratings, balances, statements, entities)
