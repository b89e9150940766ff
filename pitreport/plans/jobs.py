"""Runnable jobs: each takes a ``SparkSession`` and a source directory.

A source directory holds the raw tables as ``<table>.parquet``.  Jobs that
publish tables write them under the session's tables root (see
``pitreport.sources.sinks``).  Every job reads the whole tables it needs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitreport.accounts import BUCKETS_BY_NAME, INVENTORY, Bucket
from pitreport.functions import scale_amount
from pitreport.operators import missing_periods as gaps
from pitreport.operators import period_bounds as bounds
from pitreport.operators import history_before as before
from pitreport.operators import latest_per_key, statement_metrics
from pitreport.operators.graph import connected_components
from pitreport.operators.sizing import partitions_for
from pitreport.operators.sketch import approx_distinct_per_group, approx_quantiles, heavy_hitters
from pitreport.params import ReportParams
from pitreport.plans import checks, history, ledger, review
from pitreport.plans.pipeline import KEY, LINE_ON, ReportBuild, typed_balances
from pitreport.plans.ratings import context_quality as classify_contexts
from pitreport.sources import load as loads
from pitreport.sources.bucketed import publish_bucketed, read_bucketed
from pitreport.sources.delivery import deliver_csv, read_delivery
from pitreport.sources.read import Sources, read_source
from pitreport.sources.schemas import SCHEMAS
from pitreport.sources.sinks import RefreshResult, VersionedTable, publish_view, refresh_table, source_table, source_tag

# Example parameters of the parameterised queries.
BALANCES_MOMENT = dt.datetime(2022, 8, 5)
REBUILD_MOMENT = dt.datetime(2022, 1, 1)
RUN_DATES = (dt.date(2022, 3, 31), dt.date(2022, 8, 5))
NEW_RUN_DATE = dt.date(2022, 8, 5)
RUN_DATE_VIEW = "run_date_view"


def build(spark: SparkSession, source: str, params: ReportParams | None = None) -> ReportBuild:
    return ReportBuild(Sources.read(spark, source), params)


def _table(spark: SparkSession, name: str, source: str) -> VersionedTable:
    return source_table(spark, name, source)


# ------------------------------------------------------------------ loads
def load_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Typed ratings (entity id as bigint); bad ids published to a quarantine table."""
    res = loads.load_ratings(read_source(spark, source, "ratings"))
    typed = _table(spark, "ratings_typed", source)
    res.publish(typed, _table(spark, "ratings_quarantine", source))
    return typed.read()


def load_balances(spark: SparkSession, source: str) -> DataFrame:
    """Typed balances (amount in cents); non-numeric amounts published to a quarantine table."""
    res = loads.load_balances(read_source(spark, source, "balances"))
    typed = _table(spark, "balances_typed", source)
    res.publish(typed, _table(spark, "balances_quarantine", source))
    return typed.read()


def load_statements(spark: SparkSession, source: str) -> DataFrame:
    """Typed statements with the date key as a date; impossible keys published to a quarantine table."""
    res = loads.load_statements(read_source(spark, source, "statements"))
    typed = _table(spark, "statements_typed", source)
    res.publish(typed, _table(spark, "statements_quarantine", source))
    return typed.read()


def load_entities(spark: SparkSession, source: str) -> DataFrame:
    """Distinct typed customer versions, published as a table."""
    typed = _table(spark, "entities_typed", source)
    return typed.read(typed.publish(loads.load_entities(read_source(spark, source, "entities"))))


# ---------------------------------------------------------------- ratings
def eligible_ratings(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).eligible


def latest_ratings(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).latest


def expand_context(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).expanded


def rating_timeline(spark: SparkSession, source: str) -> DataFrame:
    return checks.rating_timeline(build(spark, source))


def rating_timeline_at_scale(spark: SparkSession, source: str) -> DataFrame:
    return history.rating_positions(read_source(spark, source, "rating_simulations"))


def rating_backtest_panel(spark: SparkSession, source: str) -> DataFrame:
    return history.rating_backtest_panel(Sources.read(spark, source))


def context_quality(spark: SparkSession, source: str) -> DataFrame:
    return classify_contexts(read_source(spark, source, "ratings"))


def shared_financial_ids(spark: SparkSession, source: str) -> DataFrame:
    return checks.shared_financial_ids(build(spark, source))


# --------------------------------------------------------------- balances
def history_before(spark: SparkSession, source: str) -> DataFrame:
    """All balance history of each scope statement loaded before its rating, raw amounts kept."""
    b = build(spark, source)
    raw = read_source(spark, source, "balances").withColumn("financialid", F.col("financialid").try_cast("int"))
    h = before(b.scope_keys, raw, ["financialid", "statementid"], "sourcepopulateddate_", "cutoff", strict=True)
    return h.select(*KEY, "versionid_", "sourcepopulateddate_", "accountid", "originrounding", "originbalance")


def asof_balance_version(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).chosen_versions.select(*KEY, "max_versionid_")


def balance_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).snapshot


def rollup_accounts(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).totals


def scale_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Every numeric balance line with its amount rounded to cents and scaled by unit code."""
    bal = typed_balances(read_source(spark, source, "balances"))
    return bal.select(
        "financialid", "statementid", "versionid_", "sourcepopulateddate_", "accountid", "originrounding",
        scale_amount(F.col("cents"), F.col("originrounding")).alias("scaled_amount"),
    )


def _bucket_job(name: str, out: str):
    def job(spark: SparkSession, source: str) -> DataFrame:
        t = build(spark, source).bucket_totals((BUCKETS_BY_NAME[name],))
        return t.select("entityid", "statementid", "financialid", F.col(name).alias(out))

    job.__name__ = out
    job.__doc__ = f"Signed {name} total per scope statement that has lines in its accounts."
    return job


inventories = _bucket_job("inventory", "inventories")
net_trade_receivables = _bucket_job("nettradereceivables", "nettradereceivables")
trade_payables = _bucket_job("tradepayables", "tradespayable")
total_banking_debt = _bucket_job("totalbankingdebt", "totalbankingdebts")
short_term_banking_debt = _bucket_job("shorttermbankingdebt", "shorttermbankingdebt")
long_term_banking_debt = _bucket_job("longtermbankingdebt", "longtermbankingdebt")
dividends_payable = _bucket_job("dividends", "dividendspayables")
interest_expense = _bucket_job("interestexpense", "interestexpense")


def inventory_per_load(spark: SparkSession, source: str) -> DataFrame:
    """Inventory total where a line reloaded at another time counts again."""
    b = build(spark, source)
    t = b.bucket_totals((Bucket("inventory", INVENTORY),), b.snapshot_per_load())
    return t.select("entityid", "statementid", "financialid", F.col("inventory").alias("inventories"))


def statement_metrics_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Bucket totals of the requested (customer, statement) pairs: here every scope pair of the first customer."""
    b = build(spark, source)
    first = b.expanded.agg(F.min_by("entityid", F.col("entityid").try_cast("bigint")).alias("entityid"))
    requested = b.expanded.join(first, "entityid", "left_semi").select("entityid", "statementid")
    return statement_metrics(b.totals, requested, ["entityid", "statementid"]).select(*b.totals.columns)


def account_coverage(spark: SparkSession, source: str) -> DataFrame:
    return checks.account_coverage(build(spark, source))


def unknown_unit_codes(spark: SparkSession, source: str) -> DataFrame:
    return checks.unknown_unit_codes(build(spark, source))


def late_balance_impact(spark: SparkSession, source: str) -> DataFrame:
    return checks.late_balance_impact(build(spark, source))


def version_order_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return checks.version_order_anomalies(read_source(spark, source, "balances"))


def reloaded_balance_rows(spark: SparkSession, source: str) -> DataFrame:
    return checks.reloaded_balance_rows(read_source(spark, source, "balances"))


def balance_restatements(spark: SparkSession, source: str) -> DataFrame:
    return history.balance_restatements(read_source(spark, source, "balances"))


def ledger_periods(spark: SparkSession, source: str) -> DataFrame:
    """From when to when each ledger version was current, published with the versions' lines for reading the ledger of any moment."""
    balances = read_source(spark, source, "balances")
    publish_bucketed(ledger.ledger_lines(balances), _table(spark, "ledger_lines", source), history.VERSION, partitions_for(balances))
    periods = _table(spark, "ledger_periods", source)
    return read_bucketed(periods, publish_bucketed(ledger.ledger_periods(balances), periods, LINE_ON))


def ledger_copy_differences(spark: SparkSession, source: str) -> DataFrame:
    return ledger.ledger_copy_differences(read_source(spark, source, "balances"), read_source(spark, source, "balances_latest"))


def balances_as_of(spark: SparkSession, source: str) -> DataFrame:
    return checks.balances_as_of(read_source(spark, source, "balances"), BALANCES_MOMENT)


def bucket_consistency(spark: SparkSession, source: str) -> DataFrame:
    return checks.bucket_consistency(build(spark, source))


def reconcile_bucket_totals(spark: SparkSession, source: str) -> DataFrame:
    return checks.reconcile_bucket_totals(build(spark, source), read_source(spark, source, "balances_latest"))


def approx_heavy_financials(spark: SparkSession, source: str) -> DataFrame:
    """Financial ids holding at least 1% of the balance history, with row counts."""
    return heavy_hitters(read_source(spark, source, "balances"), "financialid", 0.01, 0.005)


def approx_loaded_statements(spark: SparkSession, source: str) -> DataFrame:
    """Per load month: balance rows and the approximate number of distinct statements loaded."""
    bal = read_source(spark, source, "balances")
    month = F.date_format("sourcepopulateddate_", "yyyy-MM").alias("month")
    return approx_distinct_per_group(bal, month, ["financialid", "statementid"], 0.01, "est_statements")


# ------------------------------------------------------------- statements
def asof_statements(spark: SparkSession, source: str) -> DataFrame:
    p = build(spark, source).any_length_pick
    return p.select(
        "pkid_", F.col("st_entityid").alias("entityid"), "financialid", "statementid", "statementyear",
        "statementmonths", "sourcepopulateddate_", "commonsharecapital", "sharepremium", "entityversion",
    )


def twelve_month_statements(spark: SparkSession, source: str) -> DataFrame:
    p = build(spark, source).twelve_month_pick
    return p.select(
        "pkid_", F.col("st_entityid").alias("entityid"), "financialid", "statementid", "statementyear",
        "sourcepopulateddate_", "ebitda",
    )


def capital_movement(spark: SparkSession, source: str) -> DataFrame:
    c = build(spark, source).capital
    return c.select(
        F.col("st_entityid").alias("entityid"), "financialid", "statementid", "statementyear", "statementmonths",
        "chg_commonsharecapital", "chg_sharepremium", "chgcommonsharecapital_chgsharepremium",
    )


def twelve_month_pick_divergence(spark: SparkSession, source: str) -> DataFrame:
    return checks.twelve_month_pick_divergence(build(spark, source))


def date_key_checks(spark: SparkSession, source: str) -> DataFrame:
    return checks.date_key_checks(read_source(spark, source, "statements"))


def statement_revisions(spark: SparkSession, source: str) -> DataFrame:
    return checks.statement_revisions(read_source(spark, source, "statements"))


def report_exclusions(spark: SparkSession, source: str) -> DataFrame:
    return checks.report_exclusions(build(spark, source))


def entity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Customers linked through shared financial ids, with the component's smallest id and size."""
    st = read_source(spark, source, "statements")
    edges = st.select(
        F.col("entityid"), F.col("entityid").try_cast("bigint").alias("node"), F.col("financialid").try_cast("int").alias("link")
    )
    comp = connected_components(edges, "node", "link")
    names = edges.select("entityid", "node").distinct()
    return names.join(comp, "node").select("entityid", F.col("component").alias("group_id"), F.col("size").alias("group_size"))


# --------------------------------------------------------------- entities
def latest_entity_versions(spark: SparkSession, source: str) -> DataFrame:
    ent = read_source(spark, source, "entities")
    return latest_per_key(ent, ["entityid"], [F.col("versionid_").desc(), F.col("sourcepopulateddate_").desc()])


def entity_version_crosscheck(spark: SparkSession, source: str) -> DataFrame:
    return checks.entity_version_crosscheck(read_source(spark, source, "entities"), read_source(spark, source, "entity_facts"))


# ------------------------------------------------------------------ report
def credit_report(spark: SparkSession, source: str) -> DataFrame:
    """The credit report, published as a durable table replaced on each run, and read back.

    Balance lines whose amount is not a number are left out of the totals and
    published to the balance quarantine with their raw values.
    """
    quarantine = loads.load_balances(read_source(spark, source, "balances")).quarantine
    _table(spark, "credit_report_balance_quarantine", source).publish(quarantine)
    table = _table(spark, "credit_report", source)
    return table.read(table.publish(build(spark, source).report))


def compact_report(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source).compact()


def export_report(spark: SparkSession, source: str) -> DataFrame:
    """The export, published as a table whose files hold the rows in export order."""
    export = build(spark, source).export()
    table = _table(spark, "export_report", source)
    return table.read(table.publish(export)).orderBy(F.col("entityid2").asc_nulls_last(), F.col("publish_date").asc_nulls_last())


def export_file(spark: SparkSession, source: str) -> DataFrame:
    """The export delivered as CSV files with a header, in export order, and read back."""
    export = build(spark, source).export()
    path = deliver_csv(export, _table(spark, "export_file", source).path)
    return read_delivery(spark, path, export.schema)


def debt_ratios(spark: SparkSession, source: str) -> DataFrame:
    return checks.debt_ratios(build(spark, source), "zero")


def ratios_null_on_zero(spark: SparkSession, source: str) -> DataFrame:
    return checks.debt_ratios(build(spark, source), "null")


def rated_debt_to_ebitda(spark: SparkSession, source: str) -> DataFrame:
    return checks.rated_debt_to_ebitda(build(spark, source))


def ratio_fallbacks(spark: SparkSession, source: str) -> DataFrame:
    return checks.ratio_fallbacks(build(spark, source))


def missing_periods(spark: SparkSession, source: str) -> DataFrame:
    return gaps(build(spark, source).reported_years, ["entityid", "financialid"], F.col("statementyear"))


def explain_missing_periods(spark: SparkSession, source: str) -> DataFrame:
    b = build(spark, source)
    return history.explain_missing_periods(b, gaps(b.reported_years, ["entityid", "financialid"], F.col("statementyear")))


def period_bounds(spark: SparkSession, source: str) -> DataFrame:
    return bounds(build(spark, source).reported_years, ["entityid", "financialid"], F.col("statementyear"))


def peer_position(spark: SparkSession, source: str) -> DataFrame:
    return history.peer_position(build(spark, source).report)


def mixed_statement_versions(spark: SparkSession, source: str) -> DataFrame:
    return review.mixed_statement_versions(build(spark, source))


def ratios_since_rating(spark: SparkSession, source: str) -> DataFrame:
    return review.ratios_since_rating(build(spark, source))


def group_exposure(spark: SparkSession, source: str) -> DataFrame:
    return review.group_exposure(build(spark, source), entity_groups(spark, source))


def report_history(spark: SparkSession, source: str) -> DataFrame:
    """Publish every run that isn't yet a version of the report table, and read all versions with the time they held."""
    table = _table(spark, "report_history", source)
    history.publish_runs(table, Sources.read(spark, source), read_source(spark, source, "report_runs"))
    return history.published_reports(table)


def year_over_year_changes(spark: SparkSession, source: str) -> DataFrame:
    return checks.year_over_year_changes(build(spark, source).report)


def portfolio_year_summary(spark: SparkSession, source: str) -> DataFrame:
    return checks.portfolio_year_summary(build(spark, source).report)


def approx_ratio_quantiles(spark: SparkSession, source: str) -> DataFrame:
    r = build(spark, source).report
    return approx_quantiles(r, "fnc_year", "totalbankingdebttoebitda", (0.1, 0.5, 0.9))


def report_row_lookup(spark: SparkSession, source: str, label: str | None = None, publish_date: dt.date | str | None = None) -> DataFrame:
    """Report rows of one customer label ``entityid|version`` and publish date; without them, of the smallest pair in the report.

    The date may be given as eight digits.  Only the customer's own ratings are read.
    """
    if label is not None and publish_date is not None:
        day = publish_date if isinstance(publish_date, str) else f"{publish_date:%Y%m%d}"
        sources = Sources.read(spark, source)
        own = F.col("entityid").try_cast("bigint") == F.lit(label.rpartition("|")[0]).try_cast("bigint")
        r = ReportBuild(replace(sources, ratings=sources.ratings.where(own)), ReportParams()).report
        return r.where((F.col("entityid2") == label) & (F.col("publish_date") == day))
    r = build(spark, source).report
    known = r.where(F.col("entityid2").isNotNull() & F.col("publish_date").isNotNull())
    first = known.agg(F.min(F.struct("entityid2", "publish_date")).alias("k")).select("k.entityid2", "k.publish_date")
    return r.join(first, ["entityid2", "publish_date"], "left_semi").select(*r.columns)


def statement_audit(spark: SparkSession, source: str, customer: str | None = None) -> DataFrame:
    """As-of statements of any length of one customer (without one, the first in the scope) with its version."""
    if customer is None:
        b = build(spark, source)
        first = b.expanded.agg(F.min_by("entityid", F.col("entityid").try_cast("bigint")).alias("entityid"))
        pick = b.any_length_pick.join(first, "entityid", "left_semi")
    else:
        sources = Sources.read(spark, source)
        b = ReportBuild(replace(sources, ratings=sources.ratings.where(F.col("entityid") == customer)), ReportParams())
        pick = b.any_length_pick
    ent = b.entities.select("__entity", "entityversion", F.col("entityversion").alias("versionid_"), "cdicode", "gc18")
    return pick.join(ent, ["__entity", "entityversion"], "inner").select(
        "pkid_", F.col("st_entityid").alias("entityid"), "financialid", "statementid", "statementyear",
        "statementmonths", "sourcepopulateddate_", "versionid_", "cdicode", "gc18",
    )


def scheduled_credit_report(spark: SparkSession, source: str) -> DataFrame:
    """The report for the run date stored in the run parameter table, published as a table."""
    run_date = read_run_date(spark, source)
    table = _table(spark, "scheduled_credit_report", source)
    return table.read(table.publish(build(spark, source, ReportParams().for_run_date(run_date)).report))


def read_run_date(spark: SparkSession, source: str) -> dt.date:
    """The run date stored for id 1 in the run parameter table (as maintained by ``set_run_date``)."""
    row = run_parameter_table(spark, source).read().where(F.col("id_") == 1).select("ref_date").first()
    if row is None or row[0] is None:
        raise ValueError("run_parameters has no run date for id_ 1")
    return row[0]


def report_as_of_load_time(spark: SparkSession, source: str) -> DataFrame:
    return build(spark, source, ReportParams().as_of_moment(REBUILD_MOMENT)).report


def report_run_diff(spark: SparkSession, source: str) -> DataFrame:
    d1, d2 = RUN_DATES
    before = build(spark, source, ReportParams().for_run_date(d1)).report
    after = build(spark, source, ReportParams().for_run_date(d2)).report
    return checks.report_run_diff(before, after)


def report_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Customers and statements left after each report stage."""
    return checks.report_funnel(build(spark, source))


def zero_filled_measures(spark: SparkSession, source: str) -> DataFrame:
    """How many printed 0.00 values of each report column fill a missing value."""
    return checks.zero_filled_measures(build(spark, source))


def stale_customer_versions(spark: SparkSession, source: str) -> DataFrame:
    """Reported customers with a newer master version than the one their rating used."""
    return checks.stale_customer_versions(build(spark, source))


def rating_basis_changes(spark: SparkSession, source: str) -> DataFrame:
    """Statements each customer's chosen rating adds or drops against its previous eligible rating."""
    return checks.rating_basis_changes(build(spark, source))


# -------------------------------------------------------- run parameters
def run_parameter_table(spark: SparkSession, source: str) -> VersionedTable:
    """The writable run parameter table, created when missing: from the source table if there is one, else empty."""
    table = _table(spark, "run_parameters", source)
    if not table.exists():
        try:
            table.publish(read_source(spark, source, "run_parameters").select("id_", "ref_date"))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            table.create_if_missing(SCHEMAS["run_parameters"])
    return table


def set_run_date(spark: SparkSession, source: str, run_date: dt.date = NEW_RUN_DATE) -> DataFrame:
    """Replace the run parameter table with (1, run_date) and switch its view to it; one row tells whether all of it worked.

    The view is switched first, so that a table is never replaced without it.
    """
    try:
        table = run_parameter_table(spark, source)

        def show(version: str | None = None) -> DataFrame:
            return _show_run_date(spark, source, table, version)

        result = refresh_table(spark.createDataFrame([(1, run_date)], "id_ int, ref_date date"), table, show)
        if not result.status:
            show()
    except Exception as exc:  # the status row carries the error to the caller
        result = RefreshResult(False, f"{type(exc).__name__}: {exc}")
    return result.to_df(spark)


def run_date_view_name(source: str) -> str:
    """The catalog's name for the run date view over ``source``."""
    return f"{RUN_DATE_VIEW}_{source_tag(source)}"


def _show_run_date(spark: SparkSession, source: str, table: VersionedTable, version: str | None = None) -> DataFrame:
    """Switch the source's view, to which this session's short name ``run_date_view`` then refers."""
    name = run_date_view_name(source)
    shown = publish_view(spark, name, table, ["id_", "ref_date"], version)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{RUN_DATE_VIEW}` AS SELECT * FROM `{name}`")
    return shown


def run_date_view(spark: SparkSession, source: str) -> DataFrame:
    """The published view over the run parameter table."""
    return _show_run_date(spark, source, run_parameter_table(spark, source))
