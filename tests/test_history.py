"""Published versions of the report, the run date's view, lookups and deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from pitreport.params import ReportParams
from pitreport.plans import history, jobs
from pitreport.plans.pipeline import REPORT_COLUMNS
from pitreport.plans.reference_sql import reference_sql
from pitreport.sources.delivery import deliver_csv, read_delivery
from pitreport.sources.read import Sources
from pitreport.sources.sinks import VersionedTable

RUNS = "run_id long, ref_date date, read_at timestamp_ntz, committed_at timestamp_ntz"


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def dated(spark, scratch):
    """A source folder of its own, as these tests change its run date."""
    spark.createDataFrame([(1, dt.date(2022, 8, 5))], "id_ int, ref_date date").write.parquet(f"{scratch}/dated/run_parameters.parquet")
    return f"{scratch}/dated"


def test_every_published_report_can_be_read(spark, odd, scratch):
    """Runs that failed, were overtaken, ran again or had nothing to report."""
    day, at = dt.date, dt.datetime
    runs = [
        (1, day(2022, 3, 31), at(2022, 4, 1), at(2022, 4, 3)),
        (2, day(2022, 6, 30), at(2022, 7, 1), None),
        (3, day(2022, 6, 30), at(2022, 7, 2), at(2022, 7, 2, 1)),
        (4, day(2021, 1, 5), at(2021, 1, 6), at(2022, 7, 4)),  # an empty window
        (5, day(2022, 3, 31), at(2022, 7, 1), at(2022, 7, 9)),  # an old date again
    ]
    table = VersionedTable(spark, f"{scratch}/published-reports")
    history.publish_runs(table, Sources.read(spark, odd), spark.createDataFrame(runs[:3], RUNS))
    history.publish_runs(table, Sources.read(spark, odd), spark.createDataFrame(runs, RUNS))
    assert table.versions().count() == 4
    rows = history.published_reports(table)
    spans = {(r.run_id, r.committed_at, r.replaced_at) for r in rows.select("run_id", "committed_at", "replaced_at").distinct().collect()}
    assert spans == {(1, runs[0][3], runs[2][3]), (3, runs[2][3], runs[3][3]), (5, runs[4][3], None)}
    con = oracle.duck_connect(odd)
    for run_id, ref_date, read_at, _ in (runs[0], runs[2], runs[4]):
        params = ReportParams().for_run_date(ref_date)
        params = ReportParams(through=params.through, reference_date=params.reference_date, as_of=read_at)
        expected = oracle.rows_of_duck(con, reference_sql("credit_report", params))[1]
        found = oracle.rows_of_spark(rows.where(F.col("run_id") == run_id).select(*REPORT_COLUMNS))[1]
        assert not oracle.diff(found, expected)


def test_another_session_sees_the_new_run_date(spark, dated):
    jobs.run_date_view(spark, dated)
    other = spark.newSession()
    assert jobs.set_run_date(spark, dated, dt.date(2023, 1, 31)).first().status
    assert [tuple(r) for r in other.table(jobs.run_date_view_name(dated)).collect()] == [(1, dt.date(2023, 1, 31))]


def test_a_run_date_without_its_view_is_not_set(spark, dated, monkeypatch):
    assert jobs.set_run_date(spark, dated, dt.date(2022, 2, 1)).first().status

    def broken(*args):
        raise RuntimeError("no catalog")

    monkeypatch.setattr(jobs, "publish_view", broken)
    result = jobs.set_run_date(spark, dated, dt.date(2022, 9, 9)).first()
    assert not result.status and "no catalog" in result.error
    assert jobs.read_run_date(spark, dated) == dt.date(2022, 2, 1)


def test_run_parameters_of_another_shape_are_an_error(spark, scratch):
    folder = f"{scratch}/misnamed"
    spark.createDataFrame([(1, "x")], "id_ string, ref_date string").write.parquet(f"{folder}/run_parameters.parquet")
    with pytest.raises(Exception) as error:
        jobs.read_run_date(spark, folder)
    assert not isinstance(error.value, ValueError)
    with pytest.raises(ValueError):
        jobs.read_run_date(spark, f"{scratch}/nowhere")


def test_report_rows_of_one_customer_and_date(spark, odd):
    report = jobs.build(spark, odd).report.where("publish_date is not null").collect()
    wanted = report[len(report) // 2]
    expected = sorted((tuple(r) for r in report if (r.entityid2, r.publish_date) == (wanted.entityid2, wanted.publish_date)), key=str)
    for date in (wanted.publish_date, dt.datetime.strptime(wanted.publish_date, "%Y%m%d").date()):
        assert sorted(map(tuple, jobs.report_row_lookup(spark, odd, wanted.entityid2, date).collect()), key=str) == expected
    assert jobs.report_row_lookup(spark, odd, wanted.entityid2, "19000101").collect() == []


def test_a_delivery_keeps_every_text(spark, scratch):
    texts = [" 0123 ", "", None, "\\N", "\\\\N", "a\nb", "a\r\nb", 'say "x", y', "\\", "\ttab", '"', "\\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    path = deliver_csv(df.coalesce(1), f"{scratch}/delivery")
    assert [r.text for r in read_delivery(spark, path, df.schema).orderBy("id").collect()] == texts


def test_a_slow_clock_still_publishes(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/slow-clock")
    table.publish(spark.range(1))
    monkeypatch.setattr("pitreport.sources.sinks.time.time_ns", lambda: 5)
    table.publish(spark.range(2))
    assert table.read().count() == 2
