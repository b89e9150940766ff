"""Every query with reference SQL returns exactly what DuckDB returns.

Run over the copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from pitreport.plans import jobs
from pitreport.plans.reference_sql import available, reference_sql
from pitreport.streaming import jobs as stream_jobs

# Slow to run and covered by their own tests.
SKIP = {"incremental_credit_report"}


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def duck(odd):
    return oracle.duck_connect(odd)


@pytest.mark.parametrize("name", [n for n in available() if n not in SKIP])
def test_matches_reference(spark, odd, duck, name):
    cols_d, rows_d = oracle.rows_of_duck(duck, reference_sql(name))
    cols_s, rows_s = oracle.rows_of_spark(job(name)(spark, odd))
    assert cols_s == cols_d
    problem = oracle.diff(rows_s, rows_d)
    assert not problem, problem
