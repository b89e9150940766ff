"""One ordered pass over very large groups: last value carried forward, and running sums.

``Window.partitionBy(key)`` gathers a key's rows in one task, and an as-of join
by comparison pairs every cut-off with all earlier history.  Here rows are
range-partitioned by key and order instead, so a large key spans several
consecutive *slices*, each slice is passed over once, and what earlier slices
hand on is added from a small table: only keys cut by a slice boundary are in
it, at most two rows for each slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.sources.sinks import materialize


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None) -> DataFrame:
    """``df`` in slices by key and order.  Stored, because Spark samples new bounds each time it ranges."""
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(slices, *keys, *order).withColumn("__slice", F.spark_partition_id()))


def _handed_on(rows: DataFrame, keys: Sequence[str], end: Column, combine, later: bool = False) -> DataFrame:
    """Per key and slice of the keys in several slices: what the earlier slices, or the later ones, come to."""
    span = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    others = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(*span)
    ends = rows.groupBy(*keys, "__slice").agg(end.alias("__end"))
    ends = ends.select("*", combine(F.col("__end")).over(others).alias("__before"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("__n"))
    return F.broadcast(ends.where("__n > 1").select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__slice").alias("__of"), "__before"))


def _with_earlier(rows: DataFrame, handed_on: DataFrame, keys: Sequence[str]) -> DataFrame:
    same = F.col("__slice") == F.col("__of")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    return rows.join(handed_on, same, "left")


def last_before(
    cutoffs: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    cutoff: str,
    time: str,
    payload: Sequence[str],
    out: str,
    strict: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Every row of ``cutoffs`` with ``out``, the last history row of its key before its cut-off.

    ``out`` is a struct of the ``payload`` columns, null if there is no such
    row.  ``strict`` selects ``time < cutoff``, otherwise ``time <= cutoff``.  Of
    history rows with equal times, the greatest payload counts.  Rows read and
    sorted grow with history plus cut-offs, however many cut-offs a key has.
    Null keys match nothing.
    """
    asked = cutoffs.select(
        *on, F.col(cutoff).alias("__time"), F.lit(0 if strict else 1).alias("__side"), F.struct(*cutoffs.columns).alias("__row"), F.xxhash64(*cutoffs.columns).alias("__tie")
    )
    known = history.dropna(subset=[*on, time]).select(
        *on, F.col(time).alias("__time"), F.lit(1 if strict else 0).alias("__side"), F.struct(*payload).alias("__value")
    )
    order = ["__time", "__side", "__value", "__tie"]
    rows = _sliced(known.unionByName(asked, allowMissingColumns=True), on, order, slices)
    so_far = Window.partitionBy(*on, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("__value").isNotNull(), F.struct("__time", "__value")))
    carried = _handed_on(rows, on, latest, lambda end: F.last(end, ignorenulls=True))
    found = rows.select(*on, "__slice", "__row", F.last("__value", ignorenulls=True).over(so_far).alias("__last")).where("__row is not null")
    return _with_earlier(found, carried, on).select("__row.*", F.coalesce("__last", F.col("__before")["__value"]).alias(out))


def sum_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, out: str, slices: int | None = None) -> DataFrame:
    """``df`` with ``out``, the sum of ``amount`` over its key's rows that come earlier in ``order`` (0 for the first).

    ``order`` must differ between the rows of a key.
    """
    rows = _sliced(df, keys, order, slices)
    earlier = Window.partitionBy(*keys, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carried = _handed_on(rows, keys, F.sum(amount), F.sum)
    local = rows.select("*", F.sum(amount).over(earlier).alias("__sum"))
    total = F.coalesce("__sum", F.lit(0)) + F.coalesce("__before", F.lit(0))
    return _with_earlier(local, carried, keys).select(*df.columns, total.alias(out))


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, later: bool = False, slices: int | None = None) -> DataFrame:
    """``df`` with ``out``, the ``value`` of its key's row just before in ``order`` (``later``: just after), null for the outermost.

    ``order`` must differ between the rows of a key, and ``value`` must not be null.
    """
    rows = _sliced(df, keys, order, slices)
    inside = Window.partitionBy(*keys, "__slice").orderBy(*order)
    if later:
        near, end, combine = F.lead(value).over(inside), F.min_by(value, F.struct(*order)), F.first
    else:
        near, end, combine = F.lag(value).over(inside), F.max_by(value, F.struct(*order)), F.last
    carried = _handed_on(rows, keys, end, combine, later)
    return _with_earlier(rows.select("*", near.alias("__near")), carried, keys).select(*df.columns, F.coalesce("__near", "__before").alias(out))
