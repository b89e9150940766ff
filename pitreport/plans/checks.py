"""Data-quality and explanation checks around the credit report.

Each function takes the shared ``ReportBuild`` (or raw sources) and returns
a DataFrame; all work is joins, aggregates and windows on Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitreport.accounts import ACCOUNT_BUCKET, BUCKETS, REPORT_ACCOUNTS
from pitreport.functions import date_key_issue, ntz, scale_amount, strict_int, zero
from pitreport.operators import latest_by_max, latest_per_key, rollup_accounts
from pitreport.operators.ranking import split_rank
from pitreport.operators.sizing import partitions_for
from pitreport.plans.pipeline import BUCKET_COLUMNS, KEY, LINE_ON, MEASURE_COLUMNS, ReportBuild, typed_balances
from pitreport.plans import ratings as rating_plans
from pitreport.plans.ratings import RATING_COLUMNS, RATING_ORDER_COLUMNS, expand_context, rating_order


# ------------------------------------------------------------------ ledger
def account_coverage(b: ReportBuild) -> DataFrame:
    """Report accounts that each chosen balance version lacks (no fallback to older versions)."""
    chosen = b.chosen_versions.select(*KEY, "max_versionid_")
    expected = chosen.select("*", F.explode(F.array(*[F.lit(a) for a in REPORT_ACCOUNTS])).alias("accountid"))
    present = b.report_lines.select(*KEY, "accountid").distinct()
    bucket = F.create_map(*[x for a, n in sorted(ACCOUNT_BUCKET.items()) for x in (F.lit(a), F.lit(n))])
    missing = expected.join(present, KEY + ["accountid"], "left_anti")
    return missing.select(*KEY, "max_versionid_", "accountid", bucket[F.col("accountid")].alias("bucket"))


def unknown_unit_codes(b: ReportBuild) -> DataFrame:
    """Report lines whose unit code is not '0', '1' or '2' (they count as zero)."""
    code = F.col("originrounding")
    lines = b.report_lines.where(code.isNull() | ~code.isin("0", "1", "2"))
    nonzero = F.col("originbalance").isNotNull() & (F.col("originbalance").cast("decimal(38,10)") != F.lit(0))
    return lines.groupBy(*KEY, "originrounding").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(nonzero, F.lit(1))).alias("amount_text_nonzero")
    )


def latest_loaded_versions(balances: DataFrame, keys: list[str]) -> DataFrame:
    """Per statement, the version and load time of its latest-loaded row (ties to the greater id)."""
    return latest_by_max(balances, keys, ["sourcepopulateddate_", "versionid_"], ["sourcepopulateddate_", "versionid_"])


def version_loads(balances: DataFrame, keys: list[str]) -> DataFrame:
    """Every version of each statement with the time of its last load.

    A hash aggregate combined map-side; it shrinks the ledger by the number of
    lines per version before any sort-based step.  Plain distinct rows would not:
    Spark leaves out a ``distinct`` below a maximum and sorts all lines instead.
    """
    return balances.groupBy(*keys, "versionid_").agg(F.max("sourcepopulateddate_").alias("sourcepopulateddate_"))


def late_balance_impact(b: ReportBuild) -> DataFrame:
    """Scope statements whose ledger gained a newer version after the rating was loaded."""
    latest = latest_loaded_versions(version_loads(b.balances, LINE_ON), LINE_ON)
    joined = b.chosen_versions.join(latest, LINE_ON, "inner")
    return joined.where(F.col("versionid_") != F.col("max_versionid_")).select(
        *KEY, "max_versionid_", F.col("versionid_").alias("latest_versionid_"), F.col("sourcepopulateddate_").alias("latest_load")
    )


def version_order_anomalies(balances_raw: DataFrame) -> DataFrame:
    """Statements whose latest-loaded version is not their largest version id."""
    agg = version_loads(balances_raw, ["financialid", "statementid"]).groupBy("financialid", "statementid").agg(
        F.max(F.struct("sourcepopulateddate_", "versionid_"))["versionid_"].alias("latest_loaded_versionid"),
        F.max("versionid_").alias("max_versionid"),
    )
    return agg.where(F.col("latest_loaded_versionid") != F.col("max_versionid"))


def reloaded_balance_rows(balances_raw: DataFrame) -> DataFrame:
    """Balance lines stored more than once, with copy count and load span."""
    cols = ["financialid", "statementid", "versionid_", "accountid", "originrounding", "originbalance"]
    agg = balances_raw.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("sourcepopulateddate_").alias("loads"),
        F.min("sourcepopulateddate_").alias("first_load"),
        F.max("sourcepopulateddate_").alias("last_load"),
    )
    return agg.where(F.col("copies") > 1)


def balances_as_of(balances_raw: DataFrame, moment: dt.datetime) -> DataFrame:
    """Every statement's ledger as it stood at ``moment``, scaled to report units.

    The global bound ``load < moment`` is a literal, so it reaches the scan.
    """
    bound = ntz(moment)
    lines = typed_balances(balances_raw).where(F.col("sourcepopulateddate_") < bound)
    chosen = latest_loaded_versions(version_loads(lines, LINE_ON), LINE_ON).select(*LINE_ON, "versionid_")
    version = [*LINE_ON, "versionid_"]
    amounts = lines.select(*version, "accountid", scale_amount(F.col("cents"), F.col("originrounding")).alias("amount"))
    # Not a semi join, which Spark would move before the repartitioning; there is one chosen version of each statement.
    return amounts.repartition(partitions_for(balances_raw), *version).distinct().join(chosen, version)


def reconcile_bucket_totals(b: ReportBuild, balances_latest: DataFrame) -> DataFrame:
    """Bucket totals of the as-of report against the warehouse latest-balance table."""
    wanted = b.chosen_versions.select(*LINE_ON).distinct()
    wh = balances_latest.select(
        F.col("financialid").try_cast("int").alias("financialid"),
        "statementid",
        "accountid",
        scale_amount(F.col("originbalance"), F.col("originrounding")).alias("amount"),
    ).join(wanted, LINE_ON, "left_semi")
    wh_totals = rollup_accounts(wh, LINE_ON, BUCKETS).select(*LINE_ON, *[F.col(x.name).alias("wh_" + x.name) for x in BUCKETS])
    both = b.totals.join(wh_totals, LINE_ON, "left")
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(x.name).alias("bucket"), F.col(x.name).alias("report_total"), F.col("wh_" + x.name).alias("warehouse_total"))
                for x in BUCKETS
            ]
        )
    ).alias("p")
    long = both.select(*KEY, pairs).select(*KEY, "p.bucket", "p.report_total", "p.warehouse_total")
    return long.where(~F.col("report_total").eqNullSafe(F.col("warehouse_total")))


def bucket_consistency(b: ReportBuild) -> DataFrame:
    """Statements where total banking debt differs from short- plus long-term debt."""
    t = b.totals.select(
        *KEY,
        *[F.coalesce(F.col(c), zero()).alias(c) for c in ("totalbankingdebt", "shorttermbankingdebt", "longtermbankingdebt")],
    )
    return t.where(F.col("totalbankingdebt") != F.col("shorttermbankingdebt") + F.col("longtermbankingdebt"))


# -------------------------------------------------------------- statements
def twelve_month_pick_divergence(b: ReportBuild) -> DataFrame:
    """Statements whose 12-month pick is older than their pick of any length."""
    months = b.params.months
    agg = b.statement_candidates.groupBy("pkid_").agg(
        F.max(F.struct("sourcepopulateddate_", "statementmonths", "st_entityid", "financialid", "statementid")).alias("a"),
        F.max(F.when(F.col("statementmonths") == F.lit(months), F.col("sourcepopulateddate_"))).alias("latest_12"),
    )
    return agg.where(F.col("latest_12") < F.col("a.sourcepopulateddate_")).select(
        "pkid_",
        F.col("a.st_entityid").alias("entityid"),
        F.col("a.financialid").alias("financialid"),
        F.col("a.statementid").alias("statementid"),
        F.col("a.sourcepopulateddate_").alias("latest_any"),
        F.col("a.statementmonths").alias("months_any"),
        "latest_12",
    )


def date_key_checks(statements: DataFrame) -> DataFrame:
    """Statement versions whose fiscal date key is missing, impossible or off-year."""
    issue = date_key_issue(F.col("statementdatekey_"), F.col("statementyear"))
    return (
        statements.dropDuplicates(["pkid_", "sourcepopulateddate_"])
        .select("pkid_", "sourcepopulateddate_", "statementyear", "statementdatekey_", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def statement_revisions(statements: DataFrame) -> DataFrame:
    """Per statement: versions loaded, first and last load, and whether its length changed."""
    return statements.groupBy("pkid_").agg(
        F.count_distinct("sourcepopulateddate_").alias("versions"),
        F.min("sourcepopulateddate_").alias("first_load"),
        F.max("sourcepopulateddate_").alias("last_load"),
        (F.min("statementmonths") != F.max("statementmonths")).alias("months_changed"),
        F.max(F.struct("sourcepopulateddate_", "statementmonths"))["statementmonths"].alias("latest_months"),
    )


def report_exclusions(b: ReportBuild) -> DataFrame:
    """Scope statements without a report row and the first reason they drop out."""
    months = b.params.months
    scope = b.scope.select(*KEY, "entityversion").dropDuplicates(KEY)
    cand = b.statement_candidates.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_any"),
        F.count(F.when(F.col("statementmonths") == F.lit(months), F.lit(1))).alias("n_12"),
    )
    ent = b.entities.select("__entity", "entityversion").distinct().withColumn("__has_entity", F.lit(True))
    s = (
        scope.withColumn("__entity", F.col("entityid").try_cast("bigint"))
        .join(cand, KEY, "left")
        .join(ent, ["__entity", "entityversion"], "left")
    )
    reason = (
        F.when(F.coalesce(F.col("n_any"), F.lit(0)) == 0, F.lit("no_statement"))
        .when(F.col("n_12") == 0, F.lit("not_12_months"))
        .when(F.col("__has_entity").isNull(), F.lit("no_entity_version"))
    )
    return s.select(*KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


# ----------------------------------------------------------------- ratings
def rating_timeline(b: ReportBuild, slices: int | None = None) -> DataFrame:
    """Every eligible scenario ranked newest first within its customer, with gaps.

    A customer may hold a large share of all scenarios, so the ranking is
    split across range partitions rather than done in one window per
    customer.
    """
    e = b.eligible.dropDuplicates(["scenarioid"])
    n = slices or int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = rating_order()
    ranked = split_rank(e, "entityid", order[:3], order, "approveddate", n)
    return ranked.select(
        "scenarioid",
        "entityid",
        "approveddate",
        F.col("rank").cast("int").alias("rank"),
        F.col("group_size").cast("int").alias("n_eligible"),
        F.datediff(F.to_date("approveddate"), F.to_date("next_approveddate")).alias("days_to_previous"),
    )


def shared_financial_ids(b: ReportBuild) -> DataFrame:
    """Scope financial ids used by more than one rated customer."""
    agg = b.expanded.groupBy("financialid").agg(
        F.count_distinct("entityid").alias("n_entities"),
        F.min("sourcepopulateddate_").alias("first_cutoff"),
        F.max("sourcepopulateddate_").alias("last_cutoff"),
    )
    return agg.where(F.col("n_entities") > 1)


# ------------------------------------------------------------------ report
def debt_ratios(b: ReportBuild, on_zero: str = "zero") -> DataFrame:
    """The three report ratios per report row, under the chosen zero-denominator rule."""
    a = b.assembled
    r = b.ratio_columns(on_zero)
    return a.select(
        F.col("ent_entityid").alias("entityid"),
        "financialid",
        strict_int(F.col("statementid"), "statement id").alias("statementid"),
        *[col.alias(name) for name, col in r.items()],
    )


def rated_debt_to_ebitda(b: ReportBuild) -> DataFrame:
    return b.wide.select(
        "entityid2",
        "financialid",
        "statementid",
        "fnc_year",
        F.col("raw_totalbankingdebt").alias("totalbankingdebt"),
        F.col("raw_ebitda").alias("ebitda"),
        "totalbankingdebttoebitda",
    )


def ratio_fallbacks(b: ReportBuild) -> DataFrame:
    """Report rows whose ratios are 0.00 only because a denominator was zero or missing."""
    zero_ebitda = F.coalesce(F.col("raw_ebitda") == F.lit(0), F.lit(False))
    no_interest = F.coalesce(F.col("raw_interestexpense") == F.lit(0), F.lit(True))
    return b.wide.select(
        "entityid", "financialid", "statementid", zero_ebitda.alias("zero_ebitda"), no_interest.alias("no_interest")
    ).where(F.col("zero_ebitda") | F.col("no_interest"))


def year_over_year_changes(report: DataFrame) -> DataFrame:
    """Change of revenue, EBITDA and bank debt against the customer's previous report row."""
    w = Window.partitionBy("entityid", "financialid").orderBy(F.col("fnc_year").cast("int"), F.col("statementid"))
    cols = []
    for x in ("sales_revenue", "ebitda", "totalbankingdebt"):
        prev = F.lag(F.col(x)).over(w)
        chg = F.col(x) - prev
        cols.append(chg.alias("chg_" + x))
        cols.append(F.when(prev != F.lit(0), (chg / F.abs(prev)).cast("double")).alias("pct_" + x))
    return report.select("entityid", "financialid", "statementid", "fnc_year", *cols)


def portfolio_year_summary(report: DataFrame) -> DataFrame:
    """Portfolio totals per fiscal year."""
    return report.groupBy("fnc_year").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct("entityid").alias("n_customers"),
        F.sum("totalbankingdebt").alias("sum_totalbankingdebt"),
        F.sum("ebitda").alias("sum_ebitda"),
        F.count(F.when(F.col("totalbankingdebttoebitda").isNull(), F.lit(1))).alias("n_null_debt_ratio"),
        F.count(F.when(F.col("ebitda") == F.lit(0), F.lit(1))).alias("n_zero_ebitda"),
    )


def report_run_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report keys added, removed or changed between two runs (reference date ignored)."""
    key = ["entityid", "financialid", "statementid"]
    cols = [c for c in before.columns if c not in key and c != "reference_date"]
    a = before.select(*key, F.struct(*cols).alias("__v1"), F.lit(True).alias("__in1"))
    c = after.select(*key, F.struct(*cols).alias("__v2"), F.lit(True).alias("__in2"))
    j = a.join(c, key, "full_outer")
    change = (
        F.when(F.col("__in1").isNull(), F.lit("added"))
        .when(F.col("__in2").isNull(), F.lit("removed"))
        .when(~F.col("__v1").eqNullSafe(F.col("__v2")), F.lit("changed"))
    )
    return j.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def entity_version_crosscheck(entities: DataFrame, facts: DataFrame) -> DataFrame:
    """Customer versions missing from one table or differing in tax id or code."""
    key = ["entityid", "versionid_"]
    e = entities.dropDuplicates(key).select(*key, F.col("gc18").alias("entities_gc18"), F.col("cdicode").alias("entities_cdicode"), F.lit(True).alias("__e"))
    f = facts.dropDuplicates(key).select(*key, F.col("gc18").alias("facts_gc18"), F.col("cdicode").alias("facts_cdicode"), F.lit(True).alias("__f"))
    j = e.join(f, key, "full_outer")
    status = (
        F.when(F.col("__f").isNull(), F.lit("missing_in_facts"))
        .when(F.col("__e").isNull(), F.lit("missing_in_entities"))
        .when(
            ~F.col("entities_gc18").eqNullSafe(F.col("facts_gc18")) | ~F.col("entities_cdicode").eqNullSafe(F.col("facts_cdicode")),
            F.lit("differs"),
        )
    )
    return j.select(*key, status.alias("status"), "entities_gc18", "facts_gc18", "entities_cdicode", "facts_cdicode").where(
        F.col("status").isNotNull()
    )



def report_funnel(b: ReportBuild) -> DataFrame:
    """Customers and statements that survive each stage of the report.

    One global aggregate per stage (distinct counts are two-phase, so no
    stage gathers its rows in one task), seven rows in all.
    """
    statement = F.struct(*KEY)
    stages = [
        ("ratings", b.sources.ratings, None),
        ("eligible_ratings", b.eligible, None),
        ("scope", b.scope, statement),
        ("balance_version", b.chosen_versions, statement),
        ("statement_version", b.any_length_pick, statement),
        ("twelve_month_statement", b.twelve_month_pick, statement),
        ("report", b.wide.select(F.col("scope_entityid").alias("entityid"), "financialid", F.col("scope_statementid").alias("statementid")), statement),
    ]
    parts = []
    for step, (name, df, stmt) in enumerate(stages, start=1):
        parts.append(
            df.agg(
                F.count_distinct("entityid").alias("customers"),
                (F.count_distinct(stmt) if stmt is not None else F.lit(None).cast("bigint")).alias("statements"),
            ).select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "customers", "statements")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zero_filled_measures(b: ReportBuild) -> DataFrame:
    """Per zero-filled report column: rows, and rows whose 0.00 only replaces a missing value."""
    a = b.assembled
    sources = {**{out: src for out, src in MEASURE_COLUMNS.items()}, **BUCKET_COLUMNS}
    counts = a.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(src).isNull(), F.lit(1))).alias(out) for out, src in sources.items()],
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(out).alias("report_column"), F.col(out).alias("n_filled")) for out in sources]))
    return counts.select("n_rows", pairs.alias("p")).select("p.report_column", "n_rows", "p.n_filled")


def stale_customer_versions(b: ReportBuild) -> DataFrame:
    """Reported customers whose rating used an older customer master version than the latest.

    The report prints the tax id and code of the version the rating names;
    this lists where a newer master version exists and whether those values
    have changed since.  One row per customer in the report.
    """
    used = b.assembled.select("__entity", "entityversion", "ent_entityid", "gc18", "cdicode").distinct()
    latest = latest_by_max(
        b.sources.entities.select(F.col("entityid").try_cast("bigint").alias("__entity"), "versionid_", "gc18", "cdicode"),
        ["__entity"],
        ["versionid_"],
        ["versionid_", "gc18", "cdicode"],
    ).select(
        "__entity",
        F.col("versionid_").alias("latest_version"),
        F.col("gc18").alias("latest_gc18"),
        F.col("cdicode").alias("latest_cdicode"),
    )
    j = used.join(latest, "__entity", "inner").where(F.col("latest_version") > F.col("entityversion"))
    return j.select(
        F.col("ent_entityid").alias("entityid"),
        F.col("entityversion").alias("report_version"),
        "latest_version",
        (~F.col("gc18").eqNullSafe(F.col("latest_gc18"))).alias("afm_changed"),
        (~F.col("cdicode").eqNullSafe(F.col("latest_cdicode"))).alias("cdi_changed"),
    )


def rating_basis_changes(b: ReportBuild) -> DataFrame:
    """Statements a customer's chosen rating adds or drops against its previous approved rating.

    The previous rating is the next one in the rating order among the
    customer's ratings that pass every eligibility test except the
    latest-approved flag (which marks only the current one).  Both picks are
    top-1 per customer (partial before the shuffle, so a customer with very
    many scenarios is never gathered in one task); their contexts are decoded
    and the two statement sets compared with a full outer join.
    """
    chosen = latest_per_key(b.eligible.dropDuplicates(["scenarioid"]), ["entityid"], rating_order())
    approved = rating_plans.eligible_ratings(b.sources.ratings, b.params, latest_flag=False).dropDuplicates(["scenarioid"])
    earlier = approved.join(chosen.select("entityid", F.struct(*RATING_ORDER_COLUMNS).alias("__top")), "entityid", "inner").where(
        F.struct(*RATING_ORDER_COLUMNS) < F.col("__top")
    )
    previous = latest_per_key(earlier.drop("__top"), ["entityid"], rating_order())
    key = ["entityid", "financialid", "statementid"]

    def statements(ratings: DataFrame, flag: str) -> DataFrame:
        return expand_context(ratings.select(*RATING_COLUMNS)).select(*key).distinct().withColumn(flag, F.lit(True))

    both = statements(chosen, "__now").join(statements(previous, "__before"), key, "full_outer")
    with_previous = previous.select("entityid").distinct()
    change = F.when(F.col("__before").isNull(), F.lit("added")).when(F.col("__now").isNull(), F.lit("dropped"))
    return both.join(with_previous, "entityid", "left_semi").select(*key, change.alias("change")).where(F.col("change").isNotNull())
