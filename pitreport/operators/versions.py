"""Latest-row and as-of operators over versioned history.

A versioned table keeps every loaded version of a record, stamped with its
load time.  These operators answer "what did the table say at time T" for
many keys at once, each with its own T, without leaving Spark's built-in
joins and aggregates:

* the as-of join is an equi-join on the record key with a residual
  ``time < cutoff`` test, so Spark can hash- or sort-merge it and split
  skewed keys adaptively;
* "latest per key" is either ``row_number() == 1`` (Spark inserts a partial
  top-1 before the shuffle) or a ``max(struct(...))`` aggregate, which is
  combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (``DISTINCT ON``).

    ``order_by`` should end in columns that make the pick deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the ``payload`` of the row with the greatest ``order`` tuple.

    A ``max(struct(order..., payload...))`` aggregate: partial results combine
    on the map side, so a hot key never gathers its rows in one task.  Ties
    on ``order`` go to the greater payload, which keeps the pick deterministic.
    NULLs in ``order`` sort lowest.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c) for c in payload])


def history_before(
    scope: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    cutoff: str,
    strict: bool = True,
) -> DataFrame:
    """Every history row of each scope row loaded before the row's cutoff.

    ``strict`` selects ``time < cutoff``; otherwise ``time <= cutoff``.  The
    equality keys ``on`` keep the join partitionable.
    """
    cond = F.col(time) < F.col(cutoff) if strict else F.col(time) <= F.col(cutoff)
    return scope.join(history, list(on), "inner").where(cond)


def asof_version(
    scope: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    version: str,
    cutoff: str,
    strict: bool = True,
    out: str = "max_versionid_",
) -> DataFrame:
    """The version of the row loaded last before each scope row's cutoff.

    The chosen version is the latest *loaded*, not the largest id; ties on
    load time go to the greater id.  History is first reduced to the scope's
    keys and to distinct (key, version, load) triples -- one row per loaded
    version instead of one per line -- before it meets the cutoffs.  Scope rows
    without earlier history give no row.
    """
    loads = history.select(*on, version, time).join(scope.select(*on), list(on), "left_semi").distinct()
    cand = history_before(scope, loads, on, time, cutoff, strict)
    group = scope.columns
    return cand.groupBy(*group).agg(F.max(F.struct(F.col(time), F.col(version)))[version].alias(out))


def version_snapshot(
    chosen: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    version: str,
    time: str,
    cutoff: str,
    chosen_version: str = "max_versionid_",
    strict: bool = True,
) -> DataFrame:
    """History rows of each key's chosen version, loaded before the cutoff."""
    picked = chosen.withColumnRenamed(chosen_version, version)
    return history_before(picked, history, list(on) + [version], time, cutoff, strict)


def asof_join(
    scope: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    cutoff: str,
    identity: Sequence[str],
    strict: bool = False,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Latest history row per ``identity`` loaded before (or at) the cutoff."""
    cand = history_before(scope, history, on, time, cutoff, strict)
    return latest_per_key(cand, identity, [F.col(time).desc(), *tie_break])


def join_version(facts: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach the dimension row of the exact (key, version) each fact names.

    An inner join: facts whose version is NULL or missing from the dimension
    drop out.  Repeated dimension rows must be removed first.
    """
    return facts.join(dim, list(on), "inner")
