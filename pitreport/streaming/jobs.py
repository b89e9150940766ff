"""Runnable streaming and incremental jobs over a source directory.

Each job processes everything available (``availableNow``), then returns the
maintained table.  Run again, it resumes from its checkpoint and reprocesses
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitreport.params import ReportParams
from pitreport.plans.pipeline import REPORT_COLUMNS
from pitreport.plans.ratings import RATING_COLUMNS, RATING_ORDER_COLUMNS, eligible_ratings
from pitreport.sources.read import Sources
from pitreport.sources.sinks import VersionedTable
from pitreport.streaming.incremental import IncrementalReport, load_span, period_bounds
from pitreport.streaming.ingest import ingest_balances, read_appended
from pitreport.streaming.latest import maintain_latest
from pitreport.streaming.report import StreamedReport
from pitreport.streaming.source import read_stream, stream_locations


def _run_latest(spark: SparkSession, source: str, name: str, table_name: str, keys: list[str], order: list[str], payload: list[str], prepare=None) -> DataFrame:
    """Stream ``table_name`` into a latest-row-per-key table and return that table."""
    location, ckpt = stream_locations(spark, name, source)
    stream = read_stream(spark, source, table_name)
    if prepare is not None:
        stream = prepare(stream)
    table, query = maintain_latest(stream, keys, order, payload, location.path, ckpt)
    query.awaitTermination()
    return table.read().select(*keys, *[c for c in payload if c not in keys])


def stream_latest_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's latest eligible rating, maintained as ratings stream in."""
    params = ReportParams()
    order = list(RATING_ORDER_COLUMNS)
    payload = [c for c in RATING_COLUMNS if c != "entityid"]
    return _run_latest(
        spark, source, "stream_latest_ratings", "ratings", ["entityid"], order, payload,
        prepare=lambda s: eligible_ratings(s, params),
    )


def stream_balance_versions(spark: SparkSession, source: str) -> DataFrame:
    """Latest-loaded balance version of every statement, maintained as loads stream in."""
    return _run_latest(
        spark, source, "stream_balance_versions", "balances", ["financialid", "statementid"],
        ["sourcepopulateddate_", "versionid_"], ["versionid_", "sourcepopulateddate_"],
    )


def stream_statement_latest(spark: SparkSession, source: str) -> DataFrame:
    """Current version of every statement, maintained as statement loads stream in."""
    payload = ["entityid", "financialid", "statementid", "statementyear", "statementmonths", "sourcepopulateddate_"]
    return _run_latest(spark, source, "stream_statement_latest", "statements", ["pkid_"], ["sourcepopulateddate_"], payload)


def stream_entity_versions(spark: SparkSession, source: str) -> DataFrame:
    """Current customer master record, maintained as customer versions stream in."""
    payload = ["versionid_", "cdicode", "gc18", "entityname", "sourcepopulateddate_"]
    return _run_latest(spark, source, "stream_entity_versions", "entities", ["entityid"], ["versionid_"], payload)


def stream_balance_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Typed balance rows appended as files stream in; bad amounts appended to a quarantine."""
    table, ckpt = stream_locations(spark, "stream_balance_ingest", source)
    typed, quarantine = f"{table.path}/typed", f"{table.path}/quarantine"
    ingest_balances(read_stream(spark, source, "balances"), typed, quarantine, ckpt).awaitTermination()
    return read_appended(spark, typed)


def incremental_credit_report(spark: SparkSession, source: str) -> DataFrame:
    """The report table advanced year by year of load time, merging only changed customers."""
    sources = Sources.read(spark, source)
    table, _ = stream_locations(spark, "incremental_credit_report", source)
    progress = VersionedTable(spark, f"{table.path}/_progress")
    lo, hi = load_span(sources)
    return IncrementalReport(spark, table, progress).run(sources, period_bounds(lo, hi)).select(*REPORT_COLUMNS)


def stream_credit_report(spark: SparkSession, source: str) -> DataFrame:
    """The credit report, kept current while all four sources stream in, whatever order their rows arrive in."""
    location, _ = stream_locations(spark, "stream_credit_report", source)
    report = StreamedReport(spark, source, location.path)
    report.start().awaitTermination()
    return report.table.read().select(*REPORT_COLUMNS)
