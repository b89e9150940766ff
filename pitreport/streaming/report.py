"""The credit report kept current while its sources arrive in any order.

What a rating saw is decided by load times, but rows may arrive long after
others with later load times.  So progress is kept by file: a single stream
over all four sources says which files are new and which keys their rows have,
and a log names all files received so far.  Each batch finds the customers
whose report its rows can change, recomputes these over everything received,
and replaces them in a table of which only the touched parts are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitreport.operators.sizing import broadcast_if_small
from pitreport.params import ReportParams
from pitreport.plans.pipeline import ReportBuild
from pitreport.sources.parted import PartedTable
from pitreport.sources.read import Sources, read_source
from pitreport.sources.sinks import materialize
from pitreport.streaming.source import read_stream

SOURCES = ("ratings", "balances", "statements", "entities")


def arrivals(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of all four sources' rows: their table, file, load time and keys."""

    def rows(table: str) -> DataFrame:
        stream = read_stream(spark, source, table, max_files)
        key = {name: F.col(name) if name in stream.columns else F.lit(None) for name in ("entityid", "financialid", "statementid")}
        return stream.select(
            F.lit(table).alias("source"),
            F.col("_metadata.file_path").alias("file"),
            F.col("sourcepopulateddate_").alias("loaded"),
            key["entityid"].try_cast("bigint").alias("customer"),
            key["financialid"].try_cast("int").alias("financialid"),
            key["statementid"].cast("string").alias("statementid"),
        )

    return reduce(DataFrame.union, map(rows, SOURCES))


def affected_customers(new: DataFrame, scope: DataFrame) -> DataFrame:
    """Customers whose report the ``new`` rows can change.

    Ratings and master versions change their own customer.  A statement or
    ledger row changes the customers whose chosen rating lists its statement
    and was loaded late enough to have seen it.
    """
    own = new.where(F.col("source").isin("ratings", "entities")).select("customer")
    figures = new.where(F.col("source").isin("balances", "statements")).groupBy("financialid", "statementid").agg(F.min("loaded").alias("loaded"))
    rated = scope.select(F.col("entityid").try_cast("bigint").alias("customer"), "financialid", "statementid", "cutoff")
    seen = rated.join(figures, ["financialid", "statementid"]).where("loaded <= cutoff").select("customer")
    return own.union(seen).dropna().distinct()


class StreamedReport:
    """A report table that equals the report over all files received so far, after every batch."""

    def __init__(self, spark: SparkSession, source: str, folder: str, params: ReportParams | None = None):
        self.spark, self.source, self.folder = spark, source, folder
        self.params = params or ReportParams()
        report = ReportBuild(Sources.read(spark, source), self.params, share=False).report
        keyed = report.withColumn("customer", F.col("entityid").try_cast("bigint"))
        self.table = PartedTable(spark, f"{folder}/report", ["customer"], keyed.schema)

    def start(self, max_files: int | None = None) -> StreamingQuery:
        """Take in all files that are there, at most ``max_files`` of each source in a batch."""
        writer = arrivals(self.spark, self.source, max_files).writeStream.foreachBatch(self.take)
        return writer.option("checkpointLocation", f"{self.folder}/_checkpoint").trigger(availableNow=True).start()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the table up to date with one batch.  Repeating a batch after a failure changes nothing."""
        new = materialize(batch.groupBy("source", "file", "customer", "financialid", "statementid").agg(F.min("loaded").alias("loaded")))
        new.select("source", "file").distinct().coalesce(1).write.mode("append").parquet(f"{self.folder}/_files")
        received = self.received()
        customers = broadcast_if_small(materialize(affected_customers(new, ReportBuild(received, self.params).scope)))
        theirs = received.ratings.withColumn("customer", F.col("entityid").try_cast("bigint")).join(customers, "customer", "left_semi").drop("customer")
        build = ReportBuild(Sources(theirs, received.balances, received.statements, received.entities), self.params)
        self.table.replace(customers, build.report.withColumn("customer", F.col("entityid").try_cast("bigint")))

    def received(self) -> Sources:
        """The sources' rows in the files received so far."""
        files = self.spark.read.schema("source string, file string").parquet(f"{self.folder}/_files").distinct()

        def rows(table: str) -> DataFrame:
            df = read_source(self.spark, self.source, table)
            known = broadcast_if_small(files.where(F.col("source") == table).select("file"))
            return df.select("*", F.col("_metadata.file_path").alias("file")).join(known, "file", "left_semi").select(*df.columns)

        return Sources(*map(rows, SOURCES))
