"""Typed loads: declared schema in, typed table and quarantine out.

Each load splits its source into rows that convert cleanly and rows that do
not.  Bad rows keep their raw values and get a ``reason``; nothing is
dropped silently, so typed plus quarantined rows equal the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitreport.functions import is_plain_decimal, parse_date_key, to_cents
from pitreport.sources.schemas import MEASURES
from pitreport.sources.sinks import VersionedTable


@dataclass(frozen=True)
class LoadResult:
    typed: DataFrame
    quarantine: DataFrame

    def publish(self, typed: VersionedTable, quarantine: VersionedTable) -> None:
        typed.publish(self.typed)
        quarantine.publish(self.quarantine)


def _split(raw: DataFrame, bad: Column, reason: str, typed_cols: list[Column]) -> LoadResult:
    flagged = raw.withColumn("__bad", F.coalesce(bad, F.lit(False)))
    typed = flagged.where(~F.col("__bad")).select(*typed_cols)
    quarantine = flagged.where(F.col("__bad")).drop("__bad").withColumn("reason", F.lit(reason))
    return LoadResult(typed, quarantine)


def load_ratings(raw: DataFrame) -> LoadResult:
    """Ratings with ``entityid`` as bigint; non-integer ids go to quarantine."""
    entity = F.trim(F.col("entityid")).try_cast("bigint")
    cols = [F.col(c) if c != "entityid" else entity.alias("entityid") for c in raw.columns]
    return _split(raw, F.col("entityid").isNotNull() & entity.isNull(), "bad_entityid", cols)


def load_balances(raw: DataFrame) -> LoadResult:
    """Balances with amounts in cents; amounts that are not plain decimals go to quarantine."""
    text = F.col("originbalance")
    cols = [
        F.col("financialid").try_cast("int").alias("financialid"),
        "statementid",
        "versionid_",
        "sourcepopulateddate_",
        "accountid",
        "originrounding",
        to_cents(text).alias("originbalance"),
    ]
    return _split(raw, text.isNotNull() & ~is_plain_decimal(text), "bad_amount", cols)


def load_statements(raw: DataFrame) -> LoadResult:
    """Statements with typed ids and the date key as a date; impossible keys go to quarantine."""
    key = F.col("statementdatekey_")
    cols = [
        "pkid_",
        F.col("entityid").try_cast("bigint").alias("entityid"),
        F.col("financialid").try_cast("int").alias("financialid"),
        "statementid",
        "sourcepopulateddate_",
        "statementyear",
        "statementmonths",
        "statementdatekey_",
        parse_date_key(key).alias("publish_date"),
        "analyst",
        *MEASURES,
    ]
    return _split(raw, key.isNotNull() & parse_date_key(key).isNull(), "bad_datekey", cols)


def load_entities(raw: DataFrame) -> DataFrame:
    """Distinct customer versions with ``entityid`` as bigint; text kept as stored."""
    return raw.distinct().select(
        F.col("entityid").try_cast("bigint").alias("entityid"),
        "versionid_",
        "cdicode",
        "gc18",
        "entityname",
        "sourcepopulateddate_",
    )
