"""Questions about the whole history: all ratings, all ledger versions, all peers.

The credit report looks at one rating per customer.  These jobs look at every
rating and every ledger version there ever was, so one key may have very many
rows on both sides; they rest on the ordered passes of
``pitreport.operators.ordered``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.accounts import BUCKETS_BY_NAME
from pitreport.functions import MONEY, debt_to_ebitda, ntz, scale_amount, to_cents
from pitreport.operators import filter_accounts
from pitreport.operators.ordered import last_before, sum_before
from pitreport.operators.sizing import broadcast_if_small, partitions_for
from pitreport.params import ReportParams
from pitreport.plans.pipeline import LINE_ON, REPORT_COLUMNS, ReportBuild, full_period, typed_balances
from pitreport.plans.ratings import eligible_ratings, expand_context
from pitreport.sources.read import Sources
from pitreport.sources.sinks import VersionedTable, materialize

#: What decides which rating the report uses, most important first.
REPORT_ORDER = ["approveddate", "sourcepopulateddate_", "financialcontext"]
VERSION = [*LINE_ON, "versionid_"]
RATIOS = ["totalbankingdebttoebitda", "netbankingdebttoebitda", "interestcoverage"]


def scaled_lines(balances: DataFrame) -> DataFrame:
    """Numeric ledger lines with their amount in report units."""
    return typed_balances(balances).select(*VERSION, "sourcepopulateddate_", "accountid", scale_amount(F.col("cents"), F.col("originrounding")).alias("amount"))


def debt_over_time(balances: DataFrame) -> DataFrame:
    """Per load of a ledger version: the version's total banking debt from then on.

    A reloaded copy of a line counts once, from its first load.  The debt is
    null while the version has no line in the debt accounts.
    """
    lines = scaled_lines(balances)
    loads = lines.select(*VERSION, "sourcepopulateddate_").distinct()
    debt = filter_accounts(lines, BUCKETS_BY_NAME["totalbankingdebt"].plus).groupBy(*VERSION, "accountid", "amount").agg(F.min("sourcepopulateddate_").alias("sourcepopulateddate_"))
    added = debt.groupBy(*VERSION, "sourcepopulateddate_").agg(F.sum("amount").alias("added"))
    so_far = Window.partitionBy(*VERSION).orderBy("sourcepopulateddate_")
    steps = loads.join(added, [*VERSION, "sourcepopulateddate_"], "left")
    return steps.select(*VERSION, "sourcepopulateddate_", F.sum("added").over(so_far).cast(MONEY).alias("totalbankingdebt"))


def rating_backtest_panel(sources: Sources, params: ReportParams | None = None) -> DataFrame:
    """What every approved rating was based on: its 12-month statements, banking debt and EBITDA as known then.

    All approved, primary ratings of the report's model count, whenever they
    were approved and whatever replaced them since.  Both as-of joins are one
    ordered pass, because a customer may have been rated thousands of times on
    the same statements.
    """
    params = replace(params or ReportParams(), after=dt.date(1, 1, 1), through=dt.date(9998, 12, 31))
    rated = eligible_ratings(sources.ratings, params, latest_flag=False).dropDuplicates(["scenarioid"])
    scope = expand_context(rated, ("scenarioid", "entityid", "approveddate", "sourcepopulateddate_")).select(
        "scenarioid", "entityid", "approveddate", F.col("sourcepopulateddate_").alias("cutoff"), "financialid", "statementid", F.col("entityid").try_cast("bigint").alias("__entity")
    )
    st = full_period(sources.statements, params.months).select(
        "pkid_", F.col("entityid").try_cast("bigint").alias("__entity"), F.col("financialid").try_cast("int").alias("financialid"), "statementid", "sourcepopulateddate_", "statementyear", "ebitda"
    )
    identity = st.select("__entity", *LINE_ON, "pkid_").distinct()
    asked = scope.distinct().join(identity, ["__entity", *LINE_ON]).drop("__entity")
    seen = last_before(asked, st, ["pkid_"], "cutoff", "sourcepopulateddate_", ["statementyear", "ebitda"], "statement", strict=False).where("statement is not null")
    full = last_before(seen, debt_over_time(sources.balances), LINE_ON, "cutoff", "sourcepopulateddate_", ["versionid_", "totalbankingdebt"], "ledger")
    debt, ebitda = F.col("ledger.totalbankingdebt"), to_cents(F.col("statement.ebitda"))
    return full.select(
        "scenarioid", "pkid_", "entityid", "approveddate", *LINE_ON, "statement.statementyear", debt.alias("totalbankingdebt"), ebitda.alias("ebitda"),
        debt_to_ebitda(debt, ebitda, params.on_zero).alias(RATIOS[0]),
    )


def balance_restatements(balances: DataFrame) -> DataFrame:
    """Figures that each ledger version of a statement added, removed or changed against the one before.

    Each version's totals are sent to two places: to itself as new figures and
    to the next version as old ones.  They meet in one grouping by account, so
    versions are never paired, and a large version is spread over its accounts.
    The ledger is moved once by version and its totals once by place; the order
    of the versions comes from a scan that leaves one row of each.
    """
    parts = partitions_for(balances)
    lines = scaled_lines(balances)
    in_order = Window.partitionBy(*LINE_ON).orderBy("loaded_at", "versionid_")
    versions = lines.groupBy(*VERSION).agg(F.min("sourcepopulateddate_").alias("loaded_at")).select(
        *VERSION,
        F.when(F.row_number().over(in_order) > 1, F.struct("versionid_", "loaded_at")).alias("own"),
        F.lead(F.struct("versionid_", "loaded_at")).over(in_order).alias("next"),
    )
    figures = lines.select(*VERSION, "accountid", "amount").repartition(parts, *VERSION).distinct()
    totals = figures.groupBy(*VERSION, "accountid").agg(F.sum("amount").cast(MONEY).alias("total"))
    nothing = F.lit(None).cast(MONEY)
    places = F.array(
        F.struct(F.col("own").alias("at"), nothing.alias("old"), F.col("total").alias("new")),
        F.struct(F.col("next").alias("at"), F.col("total").alias("old"), nothing.alias("new")),
    )
    sent = totals.join(versions, VERSION).select(*LINE_ON, "accountid", F.explode(places).alias("p")).where("p.at is not null")
    sent = sent.select(*LINE_ON, "p.at.versionid_", "accountid", "p.at.loaded_at", "p.old", "p.new").repartition(parts, *VERSION, "accountid")
    met = sent.groupBy(*VERSION, "accountid").agg(F.max("loaded_at").alias("loaded_at"), F.max("old").alias("old_total"), F.max("new").alias("new_total"))
    change = F.when(F.col("old_total").isNull(), "added").when(F.col("new_total").isNull(), "removed").otherwise("changed")
    return met.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(*VERSION, "accountid", "loaded_at", change.alias("change"), "old_total", "new_total")


def peer_position(report: DataFrame) -> DataFrame:
    """Share of a fiscal year's other report statements with a lower value, for each debt ratio.

    Counted over distinct values: running counts across slices of the sorted
    values give how many rows are lower, so no task holds a whole year.
    """
    key = ["entityid", "financialid", "statementid", "fnc_year"]
    rows = materialize(report.select(*key, *RATIOS))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("ratio"), F.col(r).alias("value")) for i, r in enumerate(RATIOS)])).alias("m")
    long = rows.select(*key, each).select(*key, "m.ratio", "m.value")
    counts = long.where("value is not null").groupBy("fnc_year", "ratio", "value").agg(F.count(F.lit(1)).alias("n"))
    lower = sum_before(counts, ["fnc_year", "ratio"], ["value"], "n", "lower")
    sizes = counts.groupBy("fnc_year", "ratio").agg(F.sum("n").alias("size"))
    placed = materialize(lower.join(sizes, ["fnc_year", "ratio"]).where("size > 1").select("fnc_year", "ratio", "value", (F.col("lower") / (F.col("size") - 1)).alias("share")))
    shares = long.join(broadcast_if_small(placed), ["fnc_year", "ratio", "value"], "left")
    return shares.groupBy(*key).agg(*[F.max(F.when(F.col("ratio") == i, F.col("share"))).alias(f"pct_{r}") for i, r in enumerate(RATIOS)])


def explain_missing_periods(b: ReportBuild, missing: DataFrame) -> DataFrame:
    """``missing`` (entityid, financialid, dates) with the reason why the customer's report lacks the year."""
    rated = b.scope.select(
        F.col("entityid").try_cast("bigint").alias("__entity"), F.col("statementid"), F.col("cutoff"), F.lit(True).alias("rated")
    ).distinct()
    st = b.sources.statements.select(
        F.col("entityid").try_cast("bigint").alias("__entity"), F.col("financialid").try_cast("int").alias("financialid"), F.col("statementyear").alias("dates"),
        "statementid", "sourcepopulateddate_", "statementmonths",
    )
    gaps = missing.withColumn("__entity", F.col("entityid").try_cast("bigint"))
    found = gaps.join(st, ["__entity", "financialid", "dates"], "left").join(rated, ["__entity", "statementid"], "left")
    known = F.col("sourcepopulateddate_") <= F.col("cutoff")

    def some(condition: Column) -> Column:
        return F.coalesce(F.max(condition), F.lit(False))

    reason = (
        F.when(~some(F.col("statementid").isNotNull()), "no_statement")
        .when(~some(F.col("rated")), "not_in_rating")
        .when(~some(known), "loaded_later")
        .when(~some(known & (F.col("statementmonths") == b.params.months)), "not_12_months")
        .otherwise("superseded")
    )
    return found.groupBy("entityid", "financialid", "dates").agg(reason.alias("reason"))


def rating_positions(ratings: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """Every eligible scenario's position among its customer's, from the one the report would use downward.

    Scenarios that the report can't tell apart are counted as one value, and
    running counts over the values give the positions; a customer may have
    half of all rows.
    """
    rated = eligible_ratings(ratings, params or ReportParams()).select("scenarioid", "entityid", *REPORT_ORDER).dropDuplicates(["scenarioid"])
    rated = materialize(rated)
    counts = rated.groupBy("entityid", *REPORT_ORDER).agg(F.count(F.lit(1)).alias("n"))
    behind = materialize(sum_before(counts, ["entityid"], REPORT_ORDER, "n", "behind"))
    sizes = behind.groupBy("entityid").agg(F.sum("n").alias("n_eligible"))
    # The value before this one has as many rows behind it, with its own, as this one has.
    earlier = behind.select("entityid", (F.col("behind") + F.col("n")).alias("behind"), F.col("approveddate").alias("previous"))
    placed = behind.join(earlier, ["entityid", "behind"], "left").join(sizes, "entityid")
    return rated.join(placed, ["entityid", *REPORT_ORDER]).select(
        "scenarioid", "entityid", "approveddate", (F.col("n_eligible") - F.col("behind") - F.col("n") + 1).cast("int").alias("rank"),
        F.col("n_eligible").cast("int").alias("n_eligible"), F.date_diff("approveddate", "previous").alias("days_to_previous"),
    )


def publish_runs(table: VersionedTable, sources: Sources, runs: DataFrame) -> None:
    """Publish the report of every successful run as a version of ``table``, in the order they were committed.

    A run saw what was loaded when it read.  Runs that ``table`` already holds
    are left alone, so an interrupted call is made good by the next one.
    """
    done = {row.run_id for row in table.versions().select("run_id").collect()} if table.exists() else set()
    for run in runs.where("committed_at is not null").orderBy("committed_at", "run_id").collect():
        if run.run_id not in done:
            params = replace(ReportParams().for_run_date(run.ref_date), as_of=run.read_at)
            table.publish(ReportBuild(sources, params).report, run_id=F.lit(run.run_id).cast("long"), published_at=ntz(run.committed_at))


def published_reports(table: VersionedTable) -> DataFrame:
    """All versions' report rows with the time from which and until which readers saw them."""
    in_order = Window.orderBy("published_at", "run_id")
    versions = table.versions().select(
        "version", "run_id", F.col("published_at").alias("__from"), F.lead("published_at").over(in_order).alias("replaced_at")
    )
    return table.read_versions(versions).select("run_id", F.col("__from").alias("committed_at"), "replaced_at", *REPORT_COLUMNS)
