"""Versions of a table stored ready for joining on its keys.

The rows of a version lie in hash buckets of the keys.  Spark only uses buckets
of tables it finds in its catalog, so each version gets an entry there, made
anew by any session whose catalog lacks it.  Joins and groupings on the keys then
read the buckets as they are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.sources.sinks import VersionedTable


def publish_bucketed(df: DataFrame, table: VersionedTable, keys: Sequence[str], buckets: int | None = None) -> str:
    """Make ``df``, in ``buckets`` hash buckets of ``keys``, the current version of ``table``; return the version id.

    The number of buckets is that of shuffle partitions unless given.  Tables
    that are joined with each other need the same number.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    version = table.new_version()
    placed = df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    placed.option("path", table.version_path(version)).saveAsTable(_entry(version))
    table.commit(version, buckets=F.lit(buckets), bucket_keys=F.lit(",".join(keys)))
    return version


def read_bucketed(table: VersionedTable, version: str | None = None) -> DataFrame:
    """The current version, or the given one, with its buckets."""
    spark, version = table.spark, version or table.current_version()
    if not spark.catalog.tableExists(_entry(version)):
        made = table.versions().where(F.col("version") == version).first()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.read(version).schema)
        keys = ", ".join(f"`{key}`" for key in made.bucket_keys.split(","))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{_entry(version)}` ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {made.buckets} BUCKETS LOCATION '{table.version_path(version)}'"
        )
    return spark.table(_entry(version))


def _entry(version: str) -> str:
    return f"bucketed_{version.replace('-', '_')}"
