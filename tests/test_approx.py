"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from pitreport.plans import jobs


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


def test_heavy_financials(spark, source):
    got = {r.financialid: r.est_rows for r in jobs.approx_heavy_financials(spark, source).collect()}
    exact = dict(duckdb.sql(f"SELECT financialid, count(*) FROM '{source}/balances.parquet' GROUP BY 1").fetchall())
    n = sum(exact.values())
    for fid, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert fid in got
        if cnt < 0.005 * n:
            assert fid not in got
    for fid, est in got.items():
        assert abs(est - exact[fid]) <= 0.001 * n


def test_loaded_statements(spark, source):
    got = {r.month: (r.n_rows, r.est_statements) for r in jobs.approx_loaded_statements(spark, source).collect()}
    exact = {
        m: (n, d)
        for m, n, d in duckdb.sql(
            f"SELECT strftime(sourcepopulateddate_, '%Y-%m'), count(*), count(DISTINCT (financialid, statementid)) "
            f"FROM '{source}/balances.parquet' GROUP BY 1"
        ).fetchall()
    }
    assert set(got) == set(exact)
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= 0.05 * d


def test_ratio_quantiles(spark, source):
    report = jobs.build(spark, source).report.select("fnc_year", "totalbankingdebttoebitda").collect()
    values = {}
    for r in report:
        if r.totalbankingdebttoebitda is not None:
            values.setdefault(r.fnc_year, []).append(r.totalbankingdebttoebitda)
    got = {r.fnc_year: r for r in jobs.approx_ratio_quantiles(spark, source).collect()}
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].n == n
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = getattr(got[year], name)
            assert v in Counter(vals)
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0) or v == vals[target - 1]
