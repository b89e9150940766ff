"""The credit report pipeline as one lazily built Spark plan.

``ReportBuild`` derives every intermediate of the report from the four
sources once and shares it between the report, its variants and its checks:

    ratings -> eligible -> latest per customer -> context expanded (scope)
    scope x balances   -> as-of balance version -> snapshot lines -> totals
    scope x statements -> as-of statement picks -> capital movement
    12-month pick + customer version + totals + capital -> report

Nothing is collected; every step is a DataFrame expression, so Catalyst
prunes columns, pushes the account and time filters into the scans and
reuses shared shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitreport.accounts import BUCKETS, INVENTORY, REPORT_ACCOUNTS, Bucket
from pitreport.functions import (
    MONEY,
    debt_to_ebitda,
    format_yyyymmdd,
    interest_coverage,
    is_plain_decimal,
    money,
    net_debt_to_ebitda,
    parse_date_key,
    scale_amount,
    strict_int,
    to_cents,
    zero,
)
from pitreport.operators import (
    asof_version,
    enrich,
    filter_accounts,
    history_before,
    join_version,
    latest_per_key,
    period_change,
    rollup_accounts,
    version_snapshot,
)
from pitreport.operators.sizing import broadcast_if_small
from pitreport.params import ReportParams
from pitreport.plans import ratings as rating_plans
from pitreport.sources.read import Sources
from pitreport.sources.sinks import materialize

KEY = ["entityid", "financialid", "statementid"]
LINE_ON = ["financialid", "statementid"]

# Report measures copied from the chosen statement row: (output, source).
MEASURE_COLUMNS = {
    "netfixedassets": "netfixedassets",
    "csh": "cashandequivalents",
    "totalassets": "totalassets",
    "eqty": "totequityreserves",
    "commonsharecapital": "commonsharecapital",
    "sharepremium": "sharepremium",
    "totalliabilities": "totalliabilities",
    "sales_revenue": "salesrevenues",
    "grossprofit": "grossprofit",
    "ebitda": "ebitda",
    "nt_incm": "netprofit",
    "workingcapital": "workingcapital",
    "flowsoperationalactivity": "dcfcffrmoperact",
    "flowsinvestmentactivity": "dcfcffrominvestact",
    "flowsfinancingactivity": "dcfcffromfinact",
    "grossprofitmargin": "grossprofitmargin",
    "netprofitmargin": "netprofitmargin",
    "ebitdamargin": "ebitdamargin",
    "totalliabilitiestototalequity": "debttoequity",
    "returnonassets": "returnonassets",
    "returnonequity": "returnontoteqres",
    "currentratio": "currentratio",
    "quickratio": "quickratio",
    "gdwill": "goodwill",
    "ebit": "ebit",
}

# Column order of the full report.
REPORT_COLUMNS = (
    "cdi", "afm", "entityid", "entityid2", "financialid", "statementid", "analyst", "fnc_year",
    "publish_date", "approveddate", "reference_date", "netfixedassets", "inventory",
    "nettradereceivables", "csh", "totalassets", "eqty", "commonsharecapital", "sharepremium",
    "tradepayables", "totalbankingdebt", "shorttermbankingdebt", "longtermbankingdebt",
    "totalliabilities", "sales_revenue", "grossprofit", "ebitda", "profitbeforetax", "nt_incm",
    "workingcapital", "flowsoperationalactivity", "flowsinvestmentactivity", "flowsfinancingactivity",
    "chgcommonsharecapital_chgsharepremium", "balancedividendspayable", "grossprofitmargin",
    "netprofitmargin", "ebitdamargin", "totalbankingdebttoebitda", "netbankingdebttoebitda",
    "totalliabilitiestototalequity", "returnonassets", "returnonequity", "interestcoverage",
    "currentratio", "quickratio", "gdwill", "ebit",
)

# Column order of the delivered export.
EXPORT_COLUMNS = (
    "cdi", "afm", "csh", "ebitda", "eqty", "gdwill", "nt_incm", "sales_revenue", "netfixedassets",
    "inventory", "nettradereceivables", "totalassets", "commonsharecapital", "tradepayables",
    "totalbankingdebt", "shorttermbankingdebt", "longtermbankingdebt", "totalliabilities",
    "grossprofit", "ebit", "profitbeforetax", "workingcapital", "flowsoperationalactivity",
    "flowsinvestmentactivity", "flowsfinancingactivity", "chgcommonsharecapital_chgsharepremium",
    "balancedividendspayable", "grossprofitmargin", "netprofitmargin", "ebitdamargin",
    "totalbankingdebttoebitda", "netbankingdebttoebitda", "totalliabilitiestototalequity",
    "returnonassets", "returnonequity", "interestcoverage", "currentratio", "quickratio",
    "fnc_year", "publish_date", "approveddate", "reference_date", "entityid2",
)

# Bucket columns of the report, from the roll-up: (output, bucket).
BUCKET_COLUMNS = {
    "inventory": "inventory",
    "nettradereceivables": "nettradereceivables",
    "tradepayables": "tradepayables",
    "totalbankingdebt": "totalbankingdebt",
    "shorttermbankingdebt": "shorttermbankingdebt",
    "longtermbankingdebt": "longtermbankingdebt",
    "balancedividendspayable": "dividends",
}


def typed_balances(balances: DataFrame) -> DataFrame:
    """Balance lines with numeric amounts: financial id as int, amount in cents.

    Rows whose amount text is not a plain decimal number are left out (they
    belong to the load quarantine); a NULL amount stays.
    """
    return balances.where(F.col("originbalance").isNull() | is_plain_decimal(F.col("originbalance"))).select(
        F.col("financialid").try_cast("int").alias("financialid"),
        "statementid",
        "versionid_",
        "sourcepopulateddate_",
        "accountid",
        "originrounding",
        "originbalance",
        to_cents(F.col("originbalance")).alias("cents"),
    )


def full_period(statements: DataFrame, months: int = 12) -> DataFrame:
    """Statements covering ``months`` months (applied before any version pick)."""
    return statements.where(F.col("statementmonths") == F.lit(months))


class ReportBuild:
    """All intermediates of one report run, built lazily and shared."""

    def __init__(self, sources: Sources, params: ReportParams | None = None, share: bool = True):
        self.params = params or ReportParams()
        self.sources = sources.loaded_by(self.params.as_of)
        # Compute the scope and version picks once (checkpointed when the
        # session names a checkpoint folder); off keeps the plan fully lazy.
        self.share = share

    # ----------------------------------------------------------- ratings
    @cached_property
    def eligible(self) -> DataFrame:
        return rating_plans.eligible_ratings(self.sources.ratings, self.params)

    @cached_property
    def latest(self) -> DataFrame:
        return rating_plans.latest_ratings(self.eligible)

    @cached_property
    def expanded(self) -> DataFrame:
        return rating_plans.expand_context(self.latest)

    @cached_property
    def scope(self) -> DataFrame:
        """Distinct scope statements with entity version, cutoff and approval time.

        Every branch of the report (balances, statements, customer versions)
        starts from it.  It holds one row per rated statement -- far smaller
        than the ledger -- so it is written once to the checkpoint folder
        (``checkpoint()``), which both shares it between branches and cuts
        the rating lineage.  When its counted size is small it is broadcast,
        so the ledger and statements are joined to it without a shuffle.
        """
        scope = self.expanded.select(
            *KEY, "entityversion", F.col("sourcepopulateddate_").alias("cutoff"), F.col("approveddate").alias("rating_approveddate")
        ).distinct()
        return broadcast_if_small(materialize(scope)) if self.share else scope

    @cached_property
    def scope_keys(self) -> DataFrame:
        """Scope statements with the rating's load time as cutoff.

        One customer has one chosen rating, so the cutoff (and the other
        rating columns) depend on the customer alone and the scope stays
        distinct on its key.
        """
        return self.scope.select(*KEY, "cutoff")

    # ---------------------------------------------------------- balances
    @cached_property
    def balances(self) -> DataFrame:
        return typed_balances(self.sources.balances)

    @cached_property
    def chosen_versions(self) -> DataFrame:
        """Per scope statement, the balance version loaded last strictly before the cutoff.

        Chosen over every account, before any account filter.  One row per
        scope statement; checkpointed like the scope, because both the line
        snapshot and the per-statement totals start from it and the ledger
        should be scanned for it once.
        """
        chosen = asof_version(self.scope_keys, self.balances, LINE_ON, "sourcepopulateddate_", "versionid_", "cutoff", strict=True)
        return broadcast_if_small(materialize(chosen)) if self.share else chosen

    @cached_property
    def report_lines(self) -> DataFrame:
        """Raw lines of the chosen versions in the report accounts, loaded before the cutoff."""
        lines = filter_accounts(self.balances, REPORT_ACCOUNTS)
        snap = version_snapshot(self.chosen_versions, lines, LINE_ON, "versionid_", "sourcepopulateddate_", "cutoff")
        return snap.withColumn("amount", scale_amount(F.col("cents"), F.col("originrounding")))

    @cached_property
    def snapshot(self) -> DataFrame:
        """Distinct scaled lines: a reloaded copy counts once, different amounts all count."""
        return self.report_lines.select(*KEY, "versionid_", "accountid", "amount").distinct()

    def snapshot_per_load(self) -> DataFrame:
        """Distinct scaled lines keeping the load time: a reloaded copy counts again."""
        return self.report_lines.select(*KEY, "versionid_", "accountid", "sourcepopulateddate_", "amount").distinct()

    def bucket_totals(self, buckets: tuple[Bucket, ...] = BUCKETS, lines: DataFrame | None = None) -> DataFrame:
        """Bucket totals of the statements that have lines in the buckets' accounts."""
        lines = self.snapshot if lines is None else lines
        return rollup_accounts(filter_accounts(lines, [a for b in buckets for a in b.accounts]), KEY, buckets)

    @cached_property
    def totals(self) -> DataFrame:
        """One row per chosen version with the eight bucket totals (NULL when absent)."""
        inventory = None
        if self.params.inventory_per_load:
            inventory = self.bucket_totals((Bucket("inventory", INVENTORY),), self.snapshot_per_load())
        sums = self.bucket_totals()
        if inventory is not None:
            sums = sums.drop("inventory").join(inventory, KEY, "left")
        chosen = self.chosen_versions.select(*KEY, "max_versionid_")
        return chosen.join(sums, KEY, "left").select(*KEY, *[b.name for b in BUCKETS])

    # -------------------------------------------------------- statements
    @cached_property
    def statement_candidates(self) -> DataFrame:
        """Statement versions of each scope statement loaded at or before the cutoff.

        Entity and financial ids compare as integers, statement ids as exact
        text.  Every length is kept here; the 12-month pick filters later.
        """
        st = self.sources.statements
        right = st.select(
            F.col("entityid").try_cast("bigint").alias("__entity"),
            F.col("financialid").try_cast("int").alias("financialid"),
            "statementid",
            F.col("entityid").alias("st_entityid"),
            *[c for c in st.columns if c not in ("entityid", "financialid", "statementid")],
        )
        left = self.scope.withColumn("__entity", F.col("entityid").try_cast("bigint"))
        return history_before(left, right, ["__entity", "financialid", "statementid"], "sourcepopulateddate_", "cutoff", strict=False)

    @staticmethod
    def _pick(cand: DataFrame) -> DataFrame:
        # Rows equal in pkid_ and load time are copies, so the load time decides.
        return latest_per_key(cand, ["pkid_"], [F.col("sourcepopulateddate_").desc()])

    @cached_property
    def any_length_pick(self) -> DataFrame:
        return self._pick(self.statement_candidates)

    @cached_property
    def twelve_month_pick(self) -> DataFrame:
        """The latest statement version of the report's length, filtered before the pick."""
        return self._pick(full_period(self.statement_candidates, self.params.months))

    @cached_property
    def capital(self) -> DataFrame:
        """Change in share capital and premium against the previous statement of any length."""
        order = [F.col("statementyear"), F.col("statementid").try_cast("bigint"), F.col("pkid_")]
        chg = period_change(self.any_length_pick, ["st_entityid", "financialid"], order, ["commonsharecapital", "sharepremium"])
        return chg.withColumn(
            "chgcommonsharecapital_chgsharepremium", (F.col("chg_commonsharecapital") + F.col("chg_sharepremium")).cast(MONEY)
        )

    # ------------------------------------------------------------ report
    @cached_property
    def entities(self) -> DataFrame:
        """Customer versions, one row per (customer, version)."""
        return self.sources.entities.dropDuplicates(["entityid", "versionid_"]).select(
            F.col("entityid").try_cast("bigint").alias("__entity"),
            F.col("versionid_").alias("entityversion"),
            F.col("entityid").alias("ent_entityid"),
            "cdicode",
            "gc18",
        )

    @cached_property
    def reported(self) -> DataFrame:
        """The statement version and customer version of every report row, without the ledger."""
        return join_version(self.twelve_month_pick, self.entities, ["__entity", "entityversion"])

    @cached_property
    def reported_years(self) -> DataFrame:
        """Customer, financial id and fiscal year of every report row."""
        return self.reported.select(F.col("ent_entityid").alias("entityid"), "financialid", "statementyear")

    @cached_property
    def assembled(self) -> DataFrame:
        """The 12-month picks with customer version, totals and capital change attached.

        Ratios read the raw, nullable inputs; zero-filling happens only in the
        projection of the report columns.
        """
        # The pick is already partitioned by pkid_, so the capital change joins
        # first without moving it; the customer versions are a small dimension.
        cap = self.capital.select("pkid_", "chgcommonsharecapital_chgsharepremium")
        base = enrich(self.twelve_month_pick, [cap], ["pkid_"])
        base = join_version(base, self.entities, ["__entity", "entityversion"])
        return enrich(base, [self.totals], KEY)

    def ratio_columns(self, on_zero: str | None = None) -> dict[str, Column]:
        on_zero = on_zero or self.params.on_zero
        e = to_cents(F.col("ebitda"))
        c = to_cents(F.col("cashandequivalents"))
        d = F.col("totalbankingdebt")
        i = F.col("interestexpense")
        return {
            "totalbankingdebttoebitda": debt_to_ebitda(d, e, on_zero),
            "netbankingdebttoebitda": net_debt_to_ebitda(d, c, e, on_zero),
            "interestcoverage": interest_coverage(e, i, on_zero),
        }

    @cached_property
    def wide(self) -> DataFrame:
        """Report columns plus the raw values that variants and checks need."""
        a = self.assembled
        cols: dict[str, Column] = {
            "cdi": F.coalesce(F.col("cdicode"), F.lit("")),
            "afm": F.col("gc18"),
            "entityid": F.col("ent_entityid"),
            "entityid2": F.concat_ws("|", F.col("ent_entityid"), F.col("entityversion").cast("string")),
            "financialid": F.col("financialid"),
            "statementid": strict_int(F.col("statementid"), "statement id"),
            "analyst": F.col("analyst"),
            "fnc_year": F.col("statementyear").cast("string"),
            "publish_date": format_yyyymmdd(parse_date_key(F.col("statementdatekey_"))),
            "approveddate": format_yyyymmdd(F.col("rating_approveddate")),
            "reference_date": F.lit(self.params.reference_date),
        }
        for out, src in MEASURE_COLUMNS.items():
            cols[out] = money(F.col(src))
        cols["profitbeforetax"] = to_cents(F.col("profitbeforetax"))
        for out, bucket in BUCKET_COLUMNS.items():
            cols[out] = F.coalesce(F.col(bucket), zero())
        cols["chgcommonsharecapital_chgsharepremium"] = F.col("chgcommonsharecapital_chgsharepremium")
        cols.update(self.ratio_columns())
        extras = [
            F.col("cdicode"),
            F.col("pkid_"),
            F.col("cutoff"),
            F.col("entityid").alias("scope_entityid"),
            F.col("statementid").alias("scope_statementid"),
            F.col("totalbankingdebt").alias("raw_totalbankingdebt"),
            F.col("interestexpense").alias("raw_interestexpense"),
            to_cents(F.col("ebitda")).alias("raw_ebitda"),
            to_cents(F.col("cashandequivalents")).alias("raw_cash"),
        ]
        return a.select(*[cols[c].alias(c) for c in REPORT_COLUMNS], *extras)

    @cached_property
    def report(self) -> DataFrame:
        """The full report: one row per statement identity, 48 columns."""
        return self.wide.select(*REPORT_COLUMNS)

    def compact(self) -> DataFrame:
        """Export order plus ids; raw ``cdi`` and nullable debt-to-EBITDA."""
        w = self.wide
        cols = []
        for c in EXPORT_COLUMNS:
            if c == "cdi":
                cols.append(F.col("cdicode").alias("cdi"))
            elif c == "entityid2":
                cols.append(F.col("entityid2").alias("entityid"))
            else:
                cols.append(F.col(c))
        return w.select(*cols, "financialid", "statementid")

    def export(self) -> DataFrame:
        """The delivered export: 43 columns sorted by customer label and publish date."""
        cols = [
            F.coalesce(F.col(c), zero()).alias(c) if c == "totalbankingdebttoebitda" else F.col(c) for c in EXPORT_COLUMNS
        ]
        return self.report.select(*cols).orderBy(F.col("entityid2").asc_nulls_last(), F.col("publish_date").asc_nulls_last())
