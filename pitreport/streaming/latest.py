"""Streaming "latest row per key" tables.

A streaming aggregation keeps, per key, the greatest ``struct(order...,
payload...)`` seen so far in Spark's fault-tolerant state store.  In update
mode each micro-batch emits only the keys whose maximum changed; a
``foreachBatch`` sink replaces them in a table whose other parts stay as they are.  Because the
emitted row is the maximum over everything seen, late rows with older
order values never replace newer ones, repeats change nothing, and
replaying a batch after a failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitreport.sources.parted import PartedTable
from pitreport.sources.sinks import materialize


def latest_state(stream: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*fields)).alias("__best")
    return stream.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c) for c in payload])


def upsert(table: PartedTable):
    """A ``foreachBatch`` function replacing the rows of the batch's keys."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = materialize(batch.dropDuplicates(table.keys))
        table.replace(changes.select(*table.keys), changes)

    return apply


def maintain_latest(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[PartedTable, StreamingQuery]:
    """Start the stream that keeps a table under ``path`` at one latest row per key."""
    state = latest_state(stream, keys, order, payload)
    table = PartedTable(stream.sparkSession, path, keys, state.schema)
    writer = state.writeStream.outputMode("update").foreachBatch(upsert(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return table, writer.start()
