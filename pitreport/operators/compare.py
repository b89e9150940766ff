"""Comparing and looking up tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.operators.sizing import broadcast_if_small
from pitreport.sources.sinks import materialize


def lookup(df: DataFrame, **keys: object) -> DataFrame:
    """Rows whose columns equal the given values (a conjunctive filter)."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in keys.items()], F.lit(True))
    return df.where(cond)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    left_prefix: str = "left_",
    right_prefix: str = "right_",
) -> DataFrame:
    """Keys missing on one side or whose columns differ (NULL equals NULL).

    ``status`` is ``missing_in_right``, ``missing_in_left`` or ``differs``.
    """
    lsel = left.select(*keys, F.lit(True).alias("__l"), *[F.col(c).alias(left_prefix + c) for c in cols])
    rsel = right.select(*keys, F.lit(True).alias("__r"), *[F.col(c).alias(right_prefix + c) for c in cols])
    joined = lsel.join(rsel, list(keys), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(left_prefix + c).eqNullSafe(F.col(right_prefix + c)) for c in cols], F.lit(True))
    status = (
        F.when(F.col("__r").isNull(), F.lit("missing_in_right"))
        .when(F.col("__l").isNull(), F.lit("missing_in_left"))
        .when(~same, F.lit("differs"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).drop("__l", "__r")


def differing_groups(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """The values of ``group`` whose rows are not the same on both sides.

    Each group comes to a row count and two 64-bit digests, combined map-side,
    so equal groups cost one small row instead of all of theirs.  Both sides
    need the same columns and no row twice.
    """
    cols = left.columns
    rows = left.withColumn("__side", F.lit(1)).unionByName(right.withColumn("__side", F.lit(-1)))
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *cols)).alias(f"__{seed}") for seed in (1, 2)]
    sums = rows.groupBy(*group).agg(F.sum("__side").alias("__0"), *digests)
    return sums.where("__0 != 0 or __1 != 0 or __2 != 0").select(*group)


def reconcile_by_digest(left: DataFrame, right: DataFrame, group: Sequence[str], keys: Sequence[str], cols: Sequence[str], **prefixes: str) -> DataFrame:
    """``reconcile`` for large tables that are nearly equal: only groups whose digests differ are compared row by row.

    ``keys`` hold ``group`` and are unique on each side.  Both sides are read
    twice, so they should be stored.
    """
    left, right = left.select(*keys, *cols), right.select(*keys, *cols)
    changed = broadcast_if_small(materialize(differing_groups(left, right, group)))
    return reconcile(left.join(changed, list(group), "left_semi"), right.join(changed, list(group), "left_semi"), keys, cols, **prefixes)
