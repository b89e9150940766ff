"""Streaming scans of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitreport.sources.read import source_path
from pitreport.sources.schemas import SCHEMAS
from pitreport.sources.sinks import VersionedTable, source_table


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a source table's files with its declared schema.

    The table is ``<source>/<table>.parquet``: a folder that new part files
    land in, or a single file, which is streamed from its folder through a
    file-name filter.  ``max_files`` bounds the files per micro-batch.
    """
    path = source_path(source, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


# Bumped whenever a stream's state or result layout changes, so a new layout
# never resumes from an incompatible checkpoint.
STATE_LAYOUT = 2


def stream_locations(spark: SparkSession, name: str, source: str) -> tuple[VersionedTable, str]:
    """Result table and checkpoint folder of stream ``name`` over ``source``.

    The checkpoint sits inside the result table's folder on shared storage,
    so stream state and output can never drift apart; both are keyed by the
    source, so restarting the same stream resumes it and streams over
    different sources never mix.
    """
    table = source_table(spark, f"{name}_v{STATE_LAYOUT}", source)
    return table, f"{table.path}/_checkpoint"
