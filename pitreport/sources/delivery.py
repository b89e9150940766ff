"""Delivering a result as files for downstream users."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A NULL is written as \\N.  Text that looks like it gets one more backslash.
NULL_MARK = "\\N"
LOOKS_LIKE_NULL = r"^\\+N\z"
# Blanks stay, quotes are doubled, and line ends may stand within quotes.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARK,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def deliver_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as headed CSV part files in a new dated folder; return its path.

    Row order is kept across the part files (``part-00000`` first) because a
    sorted DataFrame is range-partitioned before the write.  Each delivery
    gets its own folder, so a consumer never sees a half-written one.
    """
    path = f"{folder.rstrip('/')}/delivery={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"
    marked = _each_text(df, lambda c: F.when(c.rlike(LOOKS_LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("errorifexists").options(**CSV_OPTIONS, quoteAll="true").csv(path)
    return path


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a delivery back with its schema, exactly as it was written."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)
    return _each_text(rows, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, F.lit(2), F.length(c))).otherwise(c))


def _each_text(df: DataFrame, change) -> DataFrame:
    def column(field) -> Column:
        return change(F.col(field.name)).alias(field.name) if isinstance(field.dataType, StringType) else F.col(field.name)

    return df.select(*[column(field) for field in df.schema.fields])
