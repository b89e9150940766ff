"""Reviewing the credit report: figures that don't belong together, have changed since, or belong to one borrower."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitreport.accounts import BUCKETS_BY_NAME
from pitreport.functions import MONEY, scale_amount, strict_int, zero
from pitreport.operators import enrich, filter_accounts, latest_by_max, rollup_accounts
from pitreport.operators.sizing import broadcast_if_small
from pitreport.plans.checks import latest_loaded_versions, version_loads
from pitreport.plans.history import RATIOS, VERSION
from pitreport.plans.pipeline import KEY, LINE_ON, ReportBuild, full_period
from pitreport.sources.sinks import materialize


def mixed_statement_versions(b: ReportBuild) -> DataFrame:
    """Report rows whose statement and ledger totals were loaded at different times, so come from different versions."""
    chosen = b.chosen_versions.select(*KEY, F.col("max_versionid_").alias("versionid_"))
    used = broadcast_if_small(materialize(chosen.select(*VERSION).distinct()))
    loads = b.balances.join(used, VERSION, "left_semi").groupBy(*VERSION).agg(F.min("sourcepopulateddate_").alias("balance_load"))
    rows = b.reported.select(*KEY, "ent_entityid", F.col("sourcepopulateddate_").alias("statement_load"))
    cause = (
        F.when(F.col("versionid_").isNull(), "no_balances")
        .when(F.col("balance_load") < F.col("statement_load"), "older_balances")
        .when(F.col("balance_load") > F.col("statement_load"), "newer_balances")
    )
    return rows.join(chosen, KEY, "left").join(loads, VERSION, "left").withColumn("cause", cause).where("cause is not null").select(
        F.col("ent_entityid").alias("entityid"), "financialid", strict_int(F.col("statementid"), "statement id").alias("statementid"),
        "cause", "statement_load", "versionid_", "balance_load",
    )


def ratios_since_rating(b: ReportBuild) -> DataFrame:
    """Report rows whose debt ratios would be different on today's statements and ledger.

    The rating and the statements it lists stay as they are; only the figures'
    versions are today's.
    """
    rated = [ratio.alias(f"rated_{name}") for name, ratio in b.ratio_columns().items()]
    rows = materialize(b.assembled.select("pkid_", "ent_entityid", *LINE_ON, "statementyear", *rated))
    asked = broadcast_if_small(rows.select("pkid_", *LINE_ON))
    statements = full_period(b.sources.statements, b.params.months).join(asked, "pkid_", "left_semi")
    today = latest_by_max(statements, ["pkid_"], ["sourcepopulateddate_"], ["ebitda", "cashandequivalents"])

    buckets = (BUCKETS_BY_NAME["totalbankingdebt"], BUCKETS_BY_NAME["interestexpense"])
    ledger = b.balances.join(asked, LINE_ON, "left_semi")
    latest = broadcast_if_small(materialize(latest_loaded_versions(version_loads(ledger, LINE_ON), LINE_ON).select(*VERSION)))
    lines = filter_accounts(b.balances, [a for bucket in buckets for a in bucket.accounts]).join(latest, VERSION, "left_semi")
    figures = lines.select(*LINE_ON, "accountid", scale_amount(F.col("cents"), F.col("originrounding")).alias("amount")).distinct()

    both = enrich(enrich(rows, [today], ["pkid_"]), [rollup_accounts(figures, LINE_ON, buckets)], LINE_ON)
    both = both.select("*", *[ratio.alias(f"current_{name}") for name, ratio in b.ratio_columns().items()])
    same = F.lit(True)
    for name in RATIOS:
        same &= F.col(f"rated_{name}").eqNullSafe(F.col(f"current_{name}"))
    return both.where(~same).select(
        F.col("ent_entityid").alias("entityid"), "financialid", strict_int(F.col("statementid"), "statement id").alias("statementid"),
        F.col("statementyear").cast("string").alias("fnc_year"), *[f"{when}_{name}" for name in RATIOS for when in ("rated", "current")],
    )


def group_exposure(b: ReportBuild, groups: DataFrame) -> DataFrame:
    """Banking debt and EBITDA of each group of connected customers as one borrower.

    ``groups`` holds ``entityid`` and ``group_id``.  Each financial id counts
    with its newest report row only, whichever customers of the group share it.
    """
    member = groups.select(F.col("entityid").try_cast("bigint").alias("member"), "group_id").distinct()
    rows = b.wide.select(
        "entityid", F.col("entityid").try_cast("bigint").alias("member"), "financialid",
        F.struct(
            F.col("fnc_year").cast("int").alias("year"), F.col("publish_date").cast("int").alias("day"), "statementid", "cutoff",
            (-F.col("entityid").try_cast("bigint")).alias("first_customer"), "totalbankingdebt", "ebitda",
        ).alias("row"),
    )
    rows = materialize(rows.join(member, "member"))
    newest = rows.groupBy("group_id", "financialid").agg(F.max("row").alias("row"))
    sums = newest.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_financialids"), F.sum("row.totalbankingdebt").alias("totalbankingdebt"), F.sum("row.ebitda").alias("ebitda")
    )
    customers = rows.groupBy("group_id").agg(F.count_distinct("entityid").alias("n_customers"))
    return customers.join(sums, "group_id").select(
        "group_id", "n_customers", "n_financialids", "totalbankingdebt", "ebitda", _quotient("totalbankingdebt", "ebitda").alias("totalbankingdebttoebitda")
    )


def _quotient(numerator: str, denominator: str) -> Column:
    """The quotient of two sums in cents, 0.00 by zero.  Whole numbers keep it exact, as a division of such wide decimals isn't."""
    hundredths = F.expr(f"(200 * abs({numerator}) + abs({denominator})) div (2 * abs({denominator}))")
    signed = (hundredths * F.signum(numerator).cast("int") * F.signum(denominator).cast("int")).cast("decimal(19,0)")
    return F.when(F.col(denominator) == 0, zero()).otherwise((signed * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY))
