"""Publishing tables so that readers never see an empty or partial table.

Plain Parquet has no transactions: ``mode("overwrite")`` deletes the old
files before the new ones are complete, so a failed run leaves nothing to
read.  A ``VersionedTable`` instead writes every replacement as a new
version directory and only then appends one row naming that version to a
small manifest dataset.  Readers resolve the manifest's latest version, so
they see either the old complete table or the new complete one.  A failed
write leaves an unreferenced directory and the previous version current.
Old versions are kept; they are the table's history.

Locations come from the session: ``pitreport.tables.dir`` if set, else
Spark's warehouse directory.  On a cluster both name shared storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get("pitreport.tables.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether ``checkpoint()`` has a reliable folder to write to."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return True
    try:
        return bool(spark.sparkContext.getCheckpointDir())
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse and cut its lineage where possible.

    With a checkpoint folder, ``checkpoint()`` writes it to shared storage,
    which survives lost executors.  Without one (a session that names no
    folder), it is cached and computed eagerly; lost blocks are then
    recomputed from lineage.
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint()
    cached = df.cache()
    cached.count()
    return cached


@dataclass(frozen=True)
class RefreshResult:
    status: bool
    error: str | None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.status, self.error)], "status boolean, error string")


class VersionedTable:
    """A Parquet table replaced atomically by publishing new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "VersionedTable":
        return cls(spark, f"{tables_root(spark)}/{name}")

    @property
    def _manifest(self) -> str:
        return f"{self.path}/_manifest"

    def version_path(self, version: str) -> str:
        return f"{self.path}/data/version={version}"

    def current_version(self) -> str | None:
        try:
            row = self.spark.read.parquet(self._manifest).agg(F.max("version")).first()
        except AnalysisException:
            return None
        return row[0] if row else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: str | None = None) -> DataFrame:
        """The current version, or the given one."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has no published version")
        return self.spark.read.parquet(self.version_path(version))

    def publish(self, df: DataFrame, **notes: Column) -> str:
        """Write ``df`` as a new version and make it current; return the version id."""
        version = self.write(df)
        self.commit(version, **notes)
        return version

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a version that isn't current yet; return its id."""
        version = self.new_version()
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version

    def new_version(self) -> str:
        """An id for the next version.

        Ids rise with every version, also if this machine's clock is behind
        that of an earlier publisher.
        """
        last = self.current_version()
        number = max(time.time_ns(), int(last.partition("-")[0]) + 1 if last else 0)
        return f"{number:020d}-{uuid.uuid4().hex[:8]}"

    def commit(self, version: str, **notes: Column) -> None:
        """Make a written version current.  ``notes`` are kept beside it in the manifest."""
        stamp = self.spark.createDataFrame([(version,)], "version string").withColumn("committed_at", F.current_timestamp())
        stamp.withColumns(notes).coalesce(1).write.mode("append").parquet(self._manifest)

    def versions(self) -> DataFrame:
        """The manifest: every committed version with its commit time and notes."""
        return self.spark.read.option("mergeSchema", "true").parquet(self._manifest)

    def read_versions(self, versions: DataFrame) -> DataFrame:
        """The rows of many versions at once, each with the columns of its row in ``versions`` (a part of the manifest)."""
        rows = self.spark.read.option("basePath", f"{self.path}/data").parquet(f"{self.path}/data")
        return rows.withColumn("version", F.col("version").cast("string")).join(F.broadcast(versions), "version")

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty table with ``schema`` when the table has no version yet."""
        if not self.exists():
            self.publish(self.spark.createDataFrame([], schema))


def create_table(spark: SparkSession, path: str, schema: StructType) -> VersionedTable:
    """A versioned table at ``path``, created empty with ``schema`` if it has no version."""
    table = VersionedTable(spark, path)
    table.create_if_missing(schema)
    return table


def source_tag(source: str) -> str:
    """A short name for a source folder."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def source_table(spark: SparkSession, name: str, source: str) -> VersionedTable:
    """The result table ``name`` of jobs over ``source``, under the tables root.

    Keyed by the source folder, so results over different data never mix and
    rerunning a job over the same data finds its earlier versions.
    """
    return VersionedTable(spark, f"{tables_root(spark)}/{name}/src={source_tag(source)}")


def write_table(df: DataFrame, table: VersionedTable) -> str:
    """Replace a durable result table with ``df``."""
    return table.publish(df)


def refresh_table(df: DataFrame, table: VersionedTable, before_commit: Callable[[str], object] | None = None) -> RefreshResult:
    """Replace a table's contents, reporting failure instead of raising.

    ``before_commit`` takes the written version and does what has to succeed
    before it may become current.  On failure the previous version stays
    current and readable.
    """
    try:
        version = table.write(df)
        if before_commit:
            before_commit(version)
        table.commit(version)
    except Exception as exc:  # the status row carries the error to the caller
        return RefreshResult(False, f"{type(exc).__name__}: {exc}")
    return RefreshResult(True, None)


def publish_view(spark: SparkSession, name: str, table: VersionedTable, cols: list[str], version: str | None = None) -> DataFrame:
    """Point the catalog's view ``name`` at a version of the table (the current one unless given).

    The view is permanent: every session on the catalog reads it, and sees the
    new rows once it has been switched.
    """
    select = ", ".join(f"`{c}`" for c in cols)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {select} FROM parquet.`{table.version_path(version or table.current_version())}`")
    return spark.table(name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Name an intermediate for SQL use within the session (no materialisation)."""
    df.createOrReplaceTempView(name)
    return df
