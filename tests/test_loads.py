"""Typed loads split rows into typed and quarantined, losing none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pitreport.sources import load as loads
from pitreport.sources.schemas import BALANCES, MEASURES, RATINGS, STATEMENTS

T = dt.datetime(2022, 1, 1)


def test_ratings_quarantine_non_integer_ids(spark):
    # Made-up scenarios: ids with blanks are integers; 'x1' and '1.5' are not.
    rows = [(i, e, "ctx", T, T, T, False, True, True, "FA_FIN") for i, e in enumerate([" 12 ", "13", "x1", "1.5", "13"])]
    res = loads.load_ratings(spark.createDataFrame(rows, RATINGS))
    assert sorted(r.entityid for r in res.typed.collect()) == [12, 13, 13]
    bad = res.quarantine.collect()
    assert sorted(r.entityid for r in bad) == ["1.5", "x1"]
    assert {r.reason for r in bad} == {"bad_entityid"}


def test_balances_quarantine_non_numeric_amounts(spark):
    amounts = ["12.345", "-0.005", None, "n/a", "", "1.234,56", "-", "12 500", "1e5", ".5", "7."]
    rows = [("501", "1", 1, T, "1520", "0", a) for a in amounts]
    res = loads.load_balances(spark.createDataFrame(rows, BALANCES))
    typed = [r.originbalance for r in res.typed.collect()]
    assert typed == [Decimal("12.35"), Decimal("-0.01"), None]
    assert sorted(r.originbalance for r in res.quarantine.collect()) == sorted(a for a in amounts[3:])
    assert res.typed.count() + res.quarantine.count() == len(amounts)


def test_statements_quarantine_impossible_date_keys(spark):
    measures = [None] * len(MEASURES)
    keys = [20191231, 20190230, 2019123, None]
    rows = [(f"p{i}", "101", "501", "1", T, 2019, 12, k, "a", *measures) for i, k in enumerate(keys)]
    res = loads.load_statements(spark.createDataFrame(rows, STATEMENTS))
    typed = {r.pkid_: r.publish_date for r in res.typed.collect()}
    assert typed == {"p0": dt.date(2019, 12, 31), "p3": None}
    assert sorted(r.pkid_ for r in res.quarantine.collect()) == ["p1", "p2"]


def test_command_line_runs_a_job(spark, data_dir, capsys):
    from pitreport.__main__ import main

    assert main(["period_bounds", str(data_dir / "sf0.001")]) == 0
    assert "period_bounds:" in capsys.readouterr().out


def test_amounts_with_a_line_end_are_not_numbers(spark):
    from pitreport.functions.money import is_plain_decimal

    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("-3",), (" 3",)], "amount string")
    assert [r[0] for r in rows.select(is_plain_decimal(rows.amount)).collect()] == [True, False, True, False]


def test_run_date_without_a_source_table(spark, tmp_path):
    from pitreport.plans import jobs

    assert jobs.set_run_date(spark, str(tmp_path), dt.date(2023, 1, 2)).first().status
    assert [tuple(r) for r in jobs.run_date_view(spark, str(tmp_path)).collect()] == [(1, dt.date(2023, 1, 2))]


def test_audit_of_a_chosen_customer(spark, data_dir):
    from pitreport.plans import jobs

    source = str(data_dir / "sf0.001")
    usual = sorted(map(str, jobs.statement_audit(spark, source).collect()))
    customer = jobs.statement_audit(spark, source).first().entityid
    assert sorted(map(str, jobs.statement_audit(spark, source, customer).collect())) == usual
    assert jobs.statement_audit(spark, source, "no such customer").isEmpty()
