"""A durable table of which a change rewrites only the parts it touches.

Rows belong to one of a fixed number of *parts* by a hash of their key.  A
change writes new folders for the parts that hold its keys, then names them
all in one small manifest file.  Readers take each part's newest folder from
the manifest, so they see all of a change or nothing of it, and an interrupted
change leaves only folders that nothing names.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitreport.operators.sizing import broadcast_if_small

PARTS = 64


class PartedTable:
    """A Parquet table whose rows are replaced by key.  ``parts`` must never change for a path."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, parts: int = PARTS):
        self.spark, self.path, self.keys, self.schema, self.parts = spark, path.rstrip("/"), list(keys), schema, parts

    def folders(self) -> dict[int, tuple[int, str | None]]:
        """Each written part's last change and folder (None: the part is empty)."""
        try:
            changes = self.spark.read.parquet(f"{self.path}/_parts")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        newest = changes.groupBy("part").agg(F.max(F.struct("change", "folder")).alias("n"))
        return {row.part: (row.n.change, row.n.folder) for row in newest.collect()}

    def read(self) -> DataFrame:
        """All rows as of the last complete change."""
        return self._read([folder for _, folder in self.folders().values() if folder])

    def replace(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Remove all rows with one of ``keys`` and add ``rows``, whose keys must be among them; return the parts written."""
        touched = [row[0] for row in keys.select(self._part()).distinct().collect()]
        if not touched:
            return []
        now = self.folders()
        kept = self._read([now[p][1] for p in touched if p in now and now[p][1]]).join(broadcast_if_small(keys.select(*self.keys).distinct()), self.keys, "left_anti")
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        merged = kept.select(*self.schema.names).unionByName(rows.select(*self.schema.names)).withColumn("part", self._part())
        merged.repartition(len(touched), "part").write.partitionBy("part").parquet(folder)
        filled = {row[0] for row in self.spark.read.schema("part int").parquet(folder).distinct().collect()}
        change = max([time.time_ns(), *(last + 1 for last, _ in now.values())])
        named = [(change, p, f"{folder}/part={p}" if p in filled else None) for p in touched]
        self.spark.createDataFrame(named, "change long, part int, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/_parts")
        return sorted(touched)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
