"""Streaming typed load of balance files with a quarantine.

Each micro-batch is split by the same rule as the batch load: numeric
amounts go to the typed table, other rows to the quarantine with reason
``bad_amount``.  Both are append-only folders with one sub-folder per batch
id; a replayed batch overwrites its own sub-folder, so every input row lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitreport.sources import load as loads


def ingest_balances(stream: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        res = loads.load_balances(batch)
        res.typed.write.mode("overwrite").parquet(f"{typed_path}/batch_id={batch_id}")
        res.quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All batches of an append-only folder, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
