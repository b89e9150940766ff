"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from collections import Counter

import pytest

from pitreport.plans import jobs


@pytest.fixture(scope="module")
def report_plan(spark, data_dir):
    df = jobs.build(spark, str(data_dir / "sf0.001")).report
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_report(report_plan):
    assert "BatchEvalPython" not in report_plan
    assert "ArrowEvalPython" not in report_plan


def test_no_cartesian_product(report_plan):
    assert "CartesianProduct" not in report_plan
    assert "BroadcastNestedLoopJoin" not in report_plan


def test_at_most_two_balance_scans(report_plan):
    scans = [line for line in report_plan.splitlines() if "FileScan parquet" in line and "balances.parquet" in line]
    assert 1 <= len(scans) <= 2


def test_account_filter_reaches_the_scan(report_plan):
    assert "In(accountid" in report_plan


def test_report_is_the_same_without_broadcasts(spark, data_dir):
    src = str(data_dir / "odd")
    default = jobs.build(spark, src).report.collect()
    spark.conf.set("pitreport.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = jobs.build(spark, src)
        plan = b.report._jdf.queryExecution().executedPlan().toString()
        shuffled = b.report.collect()
    finally:
        spark.conf.unset("pitreport.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert Counter(map(tuple, shuffled)) == Counter(map(tuple, default))


@pytest.mark.parametrize(
    "name",
    ["credit_report", "compact_report", "rollup_accounts", "asof_statements", "capital_movement", "rating_timeline", "missing_periods", "balances_as_of"],
)
def test_no_single_partition_funnel(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window [" not in plan or all(", [], [" not in line for line in plan.splitlines() if "Window [" in line)


def test_window_filter_reaches_the_ratings_scan(spark, data_dir):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.build(spark, str(data_dir / "sf0.001")).latest.explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(approveddate" in line and "LessThan(approveddate" in line for line in pushed)
