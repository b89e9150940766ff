"""The run diff against a row-by-row comparison of the two reports."""

from __future__ import annotations

from pitreport.params import ReportParams
from pitreport.plans import jobs


def test_run_diff_brute_force(spark, data_dir):
    src = str(data_dir / "odd")
    d1, d2 = jobs.RUN_DATES
    key = ("entityid", "financialid", "statementid")

    def rows(day):
        report = jobs.build(spark, src, ReportParams().for_run_date(day)).report.drop("reference_date")
        return {tuple(r[k] for k in key): r.asDict() for r in report.collect()}

    before, after = rows(d1), rows(d2)
    want = {}
    for k in before.keys() | after.keys():
        if k not in before:
            want[k] = "added"
        elif k not in after:
            want[k] = "removed"
        elif before[k] != after[k]:
            want[k] = "changed"
    got = {tuple(r[k] for k in key): r.change for r in jobs.report_run_diff(spark, src).collect()}
    assert got == want
    assert set(want.values()) >= {"added"}
