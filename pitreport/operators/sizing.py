"""Broadcasting only what is proven small, and dealing out large tables in small parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 500_000

# Rows that one task should get of a large table dealt out by key.
ROWS_PER_TASK = 100_000
# With more partitions, Spark sorts a scan task's rows in memory before it writes them.
MOST_PARTITIONS = 200


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The size is counted, not estimated, so call this on materialised data
    (a checkpoint or a written table) where counting is cheap.  Larger sides
    stay plain and are joined by shuffle, where adaptive execution can still
    switch strategy and split skew.  The bound defaults to the session
    setting ``pitreport.broadcast.maxRows``.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get("pitreport.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))
    return F.broadcast(df) if df.count() <= max_rows else df


def partitions_for(table: DataFrame) -> int:
    """Number of partitions in which to ``repartition`` the rows of ``table`` by key, so that no task gets many.

    Grouping by the same keys then needs no further shuffle.  Where nearly every
    row is a group of its own, this spares scan tasks a partial grouping that
    holds all their rows and merges hardly any.  Counting a stored table reads
    only its files' footers.
    """
    return min(MOST_PARTITIONS, max(2, table.count() // ROWS_PER_TASK + 1))
