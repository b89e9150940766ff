"""Ranking within very large groups without gathering a group in one task.

``Window.partitionBy(group)`` sends a whole group to one task.  When one
group may hold a large share of all rows, ``split_rank`` instead

1. range-partitions the rows by (group, order), so a large group spans
   several consecutive slices and equal order keys never straddle two, and
   stores them, because Spark samples new slice bounds each time it ranges;
2. ranks and looks ahead within each (group, slice);
3. summarises each slice (row count, first row) -- one small row per slice
   -- and turns the summaries into offsets and cross-slice successors with
   a window over the slices of a group;
4. joins the offsets back on (group, slice).

The result equals ``rank()``, ``count()`` and ``lead()`` over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.sources.sinks import materialize


def split_rank(
    df: DataFrame,
    group: str,
    rank_order: Sequence[Column],
    full_order: Sequence[Column],
    lead_col: str,
    slices: int,
) -> DataFrame:
    """Add ``rank`` (ties share a rank), ``group_size`` and ``next_<lead_col>``.

    ``rank_order`` defines ties; ``full_order`` extends it to a total order
    for the successor.  ``slices`` is the number of range partitions.
    """
    ranged = materialize(df.repartitionByRange(slices, F.col(group), *rank_order).withColumn("__slice", F.spark_partition_id()))
    local = Window.partitionBy(group, "__slice")
    with_local = ranged.select(
        "*",
        F.rank().over(local.orderBy(*rank_order)).alias("__lrank"),
        F.row_number().over(local.orderBy(*full_order)).alias("__pos"),
        F.lead(F.col(lead_col)).over(local.orderBy(*full_order)).alias("__lnext"),
    )
    summary = with_local.groupBy(group, "__slice").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.when(F.col("__pos") == 1, F.struct(F.col(lead_col).alias("v"))))["v"].alias("__top"),
    )
    by_slice = Window.partitionBy(group).orderBy("__slice")
    offsets = summary.select(
        group,
        "__slice",
        "__n",
        F.coalesce(F.sum("__n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(group)).alias("group_size"),
        F.lead("__top").over(by_slice).alias("__next_top"),
    )
    out = with_local.join(offsets, [group, "__slice"], "inner")
    nxt = F.when(F.col("__pos") == F.col("__n"), F.col("__next_top")).otherwise(F.col("__lnext"))
    return out.select(
        *df.columns,
        (F.col("__offset") + F.col("__lrank")).alias("rank"),
        "group_size",
        nxt.alias("next_" + lead_col),
    )
