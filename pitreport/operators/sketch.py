"""Approximate summaries for monitoring very large tables.

All three use Spark's built-in aggregates, which merge partial sketches
map-side: HyperLogLog++ for distinct counts and a Greenwald-Khanna style
summary for quantiles.  Heavy hitters use exact per-key counts (a combined
aggregate whose size is the number of distinct keys, not rows) against a
threshold set between the must-report and must-not-report shares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: Column, items: Sequence[str], rsd: float = 0.01, out: str = "est") -> DataFrame:
    """Exact row count and approximate distinct ``items`` per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*items), rsd).alias(out),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10000, names: Sequence[str] | None = None) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group (NULL values ignored).

    Each returned quantile is a value that occurs in the group; its rank is
    within ``n / accuracy`` of the exact rank.
    """
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, must_share: float, never_share: float, out: str = "est_rows") -> DataFrame:
    """Keys holding at least ``must_share`` of all rows, with their row counts.

    Keys below ``never_share`` never appear: the cut sits halfway between the
    two shares.  The total comes from a separate count, which on Parquet reads
    only row-group metadata.
    """
    total = df.count()
    cut = math.ceil(total * (must_share + never_share) / 2)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(cut))
