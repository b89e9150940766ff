"""The report on a hand-made miniature whose results were derived by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_data import fixture_sources
from pitreport.operators import missing_periods
from pitreport.params import ReportParams
from pitreport.plans.pipeline import ReportBuild

D = Decimal


@pytest.fixture(scope="module")
def build(spark):
    return ReportBuild(fixture_sources(spark))


def test_latest_ratings_and_scope(build):
    latest = {r.entityid: r.financialcontext for r in build.latest.collect()}
    assert set(latest) == {"101", "102", "105"}
    assert latest["101"].startswith("501:1#101;2#")
    assert build.expanded.count() == 8
    assert build.expanded.distinct().count() == 7


def test_report_values(build):
    rows = {(r.entityid2, r.fnc_year): r for r in build.report.collect()}
    assert set(rows) == {("101|2", "2017"), ("101|2", "2019"), ("101|2", "2020"), ("102|1", "2020")}
    expected = {
        # inventory, receivables, payables, total, short, long, dividends, debt/EBITDA, net, coverage, capital change
        ("101|2", "2017"): ("3000.00", "260.00", "0.00", "201.00", "100.50", "100.50", "0.00", "1.01", "0.76", "12.50", None),
        ("101|2", "2019"): ("0.00", "0.00", "23.00", "70.00", "0.00", "70.00", "7.00", "0.00", "0.00", "0.00", "350.00"),
        ("101|2", "2020"): ("0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", None, None, "0.00", None),
        ("102|1", "2020"): ("0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", None, None, None, None),
    }
    cols = (
        "inventory", "nettradereceivables", "tradepayables", "totalbankingdebt", "shorttermbankingdebt",
        "longtermbankingdebt", "balancedividendspayable", "totalbankingdebttoebitda", "netbankingdebttoebitda",
        "interestcoverage", "chgcommonsharecapital_chgsharepremium",
    )
    for key, values in expected.items():
        got = tuple(getattr(rows[key], c) for c in cols)
        assert got == tuple(None if v is None else D(v) for v in values), key
    assert rows[("101|2", "2017")].cdi == "C-101"
    assert rows[("102|1", "2020")].cdi == ""
    assert all(r.profitbeforetax is None for r in rows.values())
    assert rows[("101|2", "2017")].publish_date == "20171231"
    assert rows[("101|2", "2017")].approveddate == "20220228"


def test_export_fills_debt_ratio(build):
    export = build.export().collect()
    assert [r.entityid2 for r in export] == sorted(r.entityid2 for r in export)
    assert all(r.totalbankingdebttoebitda is not None for r in export)


def test_inventory_per_load(spark):
    b = ReportBuild(fixture_sources(spark), ReportParams(inventory_per_load=True))
    inv = {r.statementid: r.inventory for r in b.totals.where(F.col("entityid") == "101").collect()}
    assert inv["1"] == D("5000.00")


def test_ratios_null_on_zero(spark):
    b = ReportBuild(fixture_sources(spark), ReportParams(on_zero="null"))
    rows = {r.fnc_year: r for r in b.report.where(F.col("entityid") == "101").collect()}
    assert rows["2019"].totalbankingdebttoebitda is None
    assert rows["2019"].interestcoverage is None
    assert rows["2017"].totalbankingdebttoebitda == D("1.01")


def test_gap_detection(build):
    gaps = missing_periods(build.report, ["entityid", "financialid"], F.col("fnc_year").cast("int")).collect()
    assert [(g.entityid, g.financialid, g.dates) for g in gaps] == [("101", 501, 2018)]


def test_late_rows_do_not_change_the_report(spark, build):
    src = fixture_sources(spark)
    late = src.balances.limit(1).withColumn("sourcepopulateddate_", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    late = late.withColumn("versionid_", F.lit(99).cast("bigint"))
    more = type(src)(src.ratings, src.balances.unionByName(late), src.statements, src.entities)
    assert sorted(ReportBuild(more).report.collect()) == sorted(build.report.collect())


def test_rating_ties_go_to_later_load_then_greater_context(spark):
    import datetime as dt

    from pitreport.plans.ratings import latest_ratings
    from pitreport.sources.schemas import RATINGS

    t = dt.datetime(2022, 5, 1, 12, 0)
    # Made-up scenarios of three customers approved at the same instant.
    rows = [
        (1, "201", "601:1#201;1#0:#1:1;2:1", t, t, t, False, True, True, "FA_FIN"),
        (2, "201", "601:1#201;2#0:#1:1;2:1", t, t, t + dt.timedelta(hours=1), False, True, True, "FA_FIN"),
        (3, "202", "602:1#202;1#0:#1:1;2:1", t, t, t, False, True, True, "FA_FIN"),
        (4, "202", "602:1#202;1#0:#9:1;2:1", t, t, t, False, True, True, "FA_FIN"),
        (5, "203", "603:1#203;1#0:#1:1;2:1", t, t, t, False, True, True, "FA_FIN"),
        (5, "203", "603:1#203;1#0:#1:1;2:1", t, t, t, False, True, True, "FA_FIN"),
    ]
    got = {r.entityid: r.financialcontext for r in latest_ratings(spark.createDataFrame(rows, RATINGS)).collect()}
    assert got == {
        "201": "601:1#201;2#0:#1:1;2:1",
        "202": "602:1#202;1#0:#9:1;2:1",
        "203": "603:1#203;1#0:#1:1;2:1",
    }


def test_rating_basis_changes(build):
    from pitreport.plans.checks import rating_basis_changes

    got = sorted((r.entityid, r.financialid, r.statementid, r.change) for r in rating_basis_changes(build).collect())
    assert got == [("101", 501, "2", "added"), ("101", 501, "3", "added"), ("101", 501, "4", "added")]
