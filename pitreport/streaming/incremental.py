"""The credit report kept current by merging batches of newly loaded rows.

Sources arrive in batches by load time.  After the batch ending at ``U`` the
report table must equal the report over every row loaded by ``U``.

Which rows can a batch change?  A report row is built from its customer's
chosen rating, the statement and balance versions loaded before that
rating's load time (its cutoff), and the customer's master versions.  A
rating chosen in an earlier batch was loaded at or before the previous
bound, so statement and balance rows of the new batch lie after its cutoff
and cannot change its rows.  Only customers with a new rating or a new
master version in the batch can change.  Each batch therefore recomputes
the report for those customers only, deletes their old rows, inserts the
new ones and publishes the result as one new table version, so readers see
either the previous or the merged table.  A progress log records the last
committed batch; a restart resumes after it, and redoing a batch whose
progress row was lost writes the same table again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitreport.functions import ntz
from pitreport.operators.sizing import broadcast_if_small
from pitreport.params import ReportParams
from pitreport.plans.pipeline import ReportBuild
from pitreport.sources.read import Sources
from pitreport.sources.sinks import VersionedTable, materialize


INSTANT = dt.timedelta(microseconds=1)


def period_bounds(first: dt.datetime, last: dt.datetime, months: int = 12) -> list[dt.datetime]:
    """Batch upper bounds: period starts after ``first``, then the instant after ``last``.

    Periods of ``months`` months aligned to the calendar year.  The last bound
    goes no further than the rows received, so rows that are loaded later in
    the same period belong to a later batch.
    """
    out = []
    index = (first.year * 12 + first.month - 1) // months * months
    while True:
        index += months
        bound = dt.datetime(index // 12, index % 12 + 1, 1)
        out.append(min(bound, last + INSTANT))
        if bound > last:
            return out


def load_span(sources: Sources) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest load time over the four sources (one small aggregate each)."""
    lo, hi = None, None
    for df in (sources.ratings, sources.balances, sources.statements, sources.entities):
        row = df.agg(F.min("sourcepopulateddate_"), F.max("sourcepopulateddate_")).first()
        if row[0] is not None:
            lo = row[0] if lo is None else min(lo, row[0])
            hi = row[1] if hi is None else max(hi, row[1])
    return lo, hi


def _in_batch(df: DataFrame, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    t = F.col("sourcepopulateddate_")
    cond = t < ntz(until)
    if after is not None:
        cond = cond & (t >= ntz(after))
    return df.where(cond)


def affected_entities(sources: Sources, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Integer customer keys with a rating or master version loaded in ``[after, until)``."""
    key = F.col("entityid").try_cast("bigint").alias("__entity")
    return (
        _in_batch(sources.ratings, after, until).select(key)
        .union(_in_batch(sources.entities, after, until).select(key))
        .distinct()
    )


def batch_report(sources: Sources, params: ReportParams, entities: DataFrame, until: dt.datetime) -> DataFrame:
    """Report rows of the given customers over the rows loaded before ``until``."""
    seen = Sources(*(s.where(F.col("sourcepopulateddate_") < ntz(until)) for s in
                     (sources.ratings, sources.balances, sources.statements, sources.entities)))
    mine = seen.ratings.withColumn("__entity", F.col("entityid").try_cast("bigint")).join(entities, "__entity", "left_semi").drop("__entity")
    return ReportBuild(Sources(mine, seen.balances, seen.statements, seen.entities), replace(params, as_of=None)).report


def merge(current: DataFrame | None, entities: DataFrame, fresh: DataFrame) -> DataFrame:
    """Delete the customers' rows and insert their fresh rows."""
    if current is None:
        return fresh
    replaced = broadcast_if_small(entities)
    kept = current.withColumn("__entity", F.col("entityid").try_cast("bigint")).join(replaced, "__entity", "left_anti").drop("__entity")
    return kept.unionByName(fresh)


class IncrementalReport:
    """A report table advanced batch by batch with a progress log."""

    def __init__(self, spark: SparkSession, table: VersionedTable, progress: VersionedTable, params: ReportParams | None = None):
        self.spark = spark
        self.table = table
        self.progress = progress
        self.params = params or ReportParams()

    def last_bound(self) -> dt.datetime | None:
        if not self.progress.exists():
            return None
        row = self.progress.read().agg(F.max("until")).first()
        return row[0] if row else None

    def advance(self, sources: Sources, until: dt.datetime) -> None:
        """Merge the rows loaded in ``[last bound, until)`` and commit.

        The last instant of the previous batch is taken again, as more rows
        of the same load may have arrived since.
        """
        done = self.last_bound()
        if done is not None and until < done:
            return
        after = done and done - INSTANT
        entities = materialize(affected_entities(sources, after, until))
        fresh = batch_report(sources, self.params, entities, until)
        current = self.table.read() if self.table.exists() else None
        self.table.publish(merge(current, entities, fresh))
        log = self.spark.createDataFrame([(until,)], "until timestamp_ntz")
        if self.progress.exists():
            log = self.progress.read().unionByName(log)
        self.progress.publish(log)

    def run(self, sources: Sources, bounds: list[dt.datetime]) -> DataFrame:
        for until in bounds:
            self.advance(sources, until)
        return self.table.read()
