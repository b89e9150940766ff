"""Streams end equal to the batch results, in any batches and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from pitreport.plans import jobs
from pitreport.streaming import jobs as stream_jobs

TABLES = ("ratings", "balances", "statements", "entities")


def _landing(data_dir, parts: int, keep: int):
    """A source folder whose tables are folders of shuffled part files; only ``keep`` parts present."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        table = pq.read_table(str(data_dir / "sf0.001" / f"{t}.parquet"))
        n = table.num_rows
        order = sorted(range(n), key=lambda i: (i * 7919) % n)  # a fixed shuffle of arrival order
        table = table.take(order)
        os.makedirs(f"{src}/{t}.parquet")
        step = -(-n // parts)
        for p in range(parts):
            if p < keep:
                pq.write_table(table.slice(p * step, step), f"{src}/{t}.parquet/part-{p:03d}.parquet")
    return src


def _add_rest(data_dir, src, parts):
    full = _landing(data_dir, parts, parts)
    for t in TABLES:
        for name in sorted(os.listdir(f"{full}/{t}.parquet")):
            dst = f"{src}/{t}.parquet/{name}"
            if not os.path.exists(dst):
                os.link(f"{full}/{t}.parquet/{name}", dst)


def _same(a, b):
    from collections import Counter

    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_streams_resume_and_match_batch(spark, data_dir):
    src = _landing(data_dir, parts=4, keep=2)
    first = stream_jobs.stream_latest_ratings(spark, src).count()
    assert first >= 0
    _add_rest(data_dir, src, parts=4)
    _same(stream_jobs.stream_latest_ratings(spark, src), jobs.latest_ratings(spark, src))
    _same(stream_jobs.stream_balance_versions(spark, src), _balance_versions(spark, src))
    _same(stream_jobs.stream_entity_versions(spark, src), jobs.latest_entity_versions(spark, src))
    _same(stream_jobs.stream_statement_latest(spark, src), _statement_latest(spark, src))
    ingested = stream_jobs.stream_balance_ingest(spark, src)
    _same(ingested, jobs.load_balances(spark, src))
    # A rerun with nothing new changes nothing.
    _same(stream_jobs.stream_balance_ingest(spark, src), ingested)


def _balance_versions(spark, src):
    from pyspark.sql import functions as F

    from pitreport.operators import latest_by_max
    from pitreport.sources.read import read_source

    b = read_source(spark, src, "balances")
    return latest_by_max(b, ["financialid", "statementid"], ["sourcepopulateddate_", "versionid_"], ["versionid_", "sourcepopulateddate_"]).select(
        "financialid", "statementid", "versionid_", F.col("sourcepopulateddate_")
    )


def _statement_latest(spark, src):
    from pyspark.sql import functions as F

    from pitreport.operators import latest_per_key
    from pitreport.sources.read import read_source

    s = read_source(spark, src, "statements")
    cols = ["pkid_", "entityid", "financialid", "statementid", "statementyear", "statementmonths", "sourcepopulateddate_"]
    return latest_per_key(s.select(*cols), ["pkid_"], [F.col("sourcepopulateddate_").desc()])


def test_incremental_report_matches_rebuild(spark, data_dir):
    src = str(data_dir / "sf0.001")
    _same(stream_jobs.incremental_credit_report(spark, src), jobs.build(spark, src).report)


def test_incremental_report_takes_rows_that_arrive_later_in_a_year(spark, data_dir, tmp_path):
    from pitreport.plans.pipeline import ReportBuild
    from pitreport.sources.read import Sources
    from pitreport.sources.sinks import VersionedTable
    from pitreport.streaming.incremental import IncrementalReport, load_span, period_bounds

    everything = Sources.read(spark, str(data_dir / "sf0.01"))
    report = IncrementalReport(spark, VersionedTable(spark, f"{tmp_path}/report"), VersionedTable(spark, f"{tmp_path}/progress"))
    for moment in (dt.datetime(2022, 3, 15), None):
        landed = everything.loaded_by(moment)
        got = report.run(landed, period_bounds(*load_span(landed)))
        _same(got, ReportBuild(landed).report)


def test_report_follows_sources_that_arrive_in_any_order(spark, data_dir):
    """After every batch, and after a restart, the table equals the report over the files received."""
    from pitreport.plans.pipeline import REPORT_COLUMNS, ReportBuild
    from pitreport.streaming.report import StreamedReport

    src = _landing(data_dir, parts=3, keep=2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checked = []

    class Checked(StreamedReport):
        def take(self, batch, batch_id):
            super().take(batch, batch_id)
            _same(self.table.read().select(*REPORT_COLUMNS), ReportBuild(self.received(), self.params).report)
            checked.append(batch_id)

    Checked(spark, src, folder).start(max_files=1).awaitTermination()
    _add_rest(data_dir, src, parts=3)
    report = Checked(spark, src, folder)
    report.start(max_files=1).awaitTermination()
    assert checked == [0, 1, 2]
    _same(report.table.read().select(*REPORT_COLUMNS), jobs.build(spark, src).report)
