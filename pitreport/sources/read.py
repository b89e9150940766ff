"""Scanning the source tables.

A source directory holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitreport.functions.dates import ntz
from pitreport.sources.schemas import SCHEMAS


def source_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(source_path(source, table))


@dataclass(frozen=True)
class Sources:
    """The report's four versioned sources as DataFrames (raw, as stored)."""

    ratings: DataFrame
    balances: DataFrame
    statements: DataFrame
    entities: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Sources":
        return cls(*(read_source(spark, source, t) for t in ("ratings", "balances", "statements", "entities")))

    def loaded_by(self, moment: dt.datetime | None) -> "Sources":
        """Only rows loaded at or before ``moment`` (pushed down to the scans)."""
        if moment is None:
            return self
        bound = ntz(moment)

        def keep(df: DataFrame) -> DataFrame:
            return df.where(F.col("sourcepopulateddate_") <= bound)

        return Sources(keep(self.ratings), keep(self.balances), keep(self.statements), keep(self.entities))
