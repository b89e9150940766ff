"""Rolling ledger accounts up into signed report totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitreport.accounts import Bucket
from pitreport.functions.money import MONEY


def _signed(bucket: Bucket, account: Column, amount: Column) -> Column:
    expr = F.when(account.isin(*bucket.plus), amount)
    if bucket.minus:
        expr = expr.when(account.isin(*bucket.minus), -amount)
    return expr


def filter_accounts(df: DataFrame, codes: Iterable[str], account: str = "accountid") -> DataFrame:
    """Lines of the listed accounts (exact text); a literal list, so it reaches the scan."""
    return df.where(F.col(account).isin(*sorted(set(codes))))


def enrich(base: DataFrame, metrics: Iterable[DataFrame], on: Sequence[str]) -> DataFrame:
    """Left-join metric tables on a key, keeping base rows that lack them."""
    out = base
    for m in metrics:
        out = out.join(m, list(on), "left")
    return out


def bucket_total(bucket: Bucket, account: str = "accountid", amount: str = "amount") -> Column:
    """Signed sum of a bucket's accounts; NULL when the group has none of them.

    There is deliberately no ``otherwise(0)``: an absent bucket must stay
    distinguishable from a zero one.
    """
    return F.sum(_signed(bucket, F.col(account), F.col(amount))).cast(MONEY).alias(bucket.name)


def rollup_accounts(
    lines: DataFrame,
    keys: Sequence[str],
    buckets: Iterable[Bucket],
    account: str = "accountid",
    amount: str = "amount",
) -> DataFrame:
    """All buckets in one aggregation over the lines, one row per key present.

    One pass with conditional sums replaces one join per bucket; buckets may
    overlap (a total and its parts).
    """
    return lines.groupBy(*keys).agg(*[bucket_total(b, account, amount) for b in buckets])


def statement_metrics(totals: DataFrame, requested: DataFrame, on: Sequence[str]) -> DataFrame:
    """Totals of the requested keys only; repeated requests give one row."""
    return totals.join(requested.select(*on).distinct(), list(on), "left_semi")
