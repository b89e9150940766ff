"""The balance history kept ready for questions about any moment, and compared with its copy.

Two tables hold the ledger: *periods* tell from when to when each version of a
statement was the current one, and *lines* hold each version's figures once, with
the time they were first loaded.  Periods lie in hash buckets of the statement
and lines in those of the version, so reading the ledger of a moment, or of each
rating's own moment, moves the few chosen versions but never the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitreport.accounts import REPORT_ACCOUNTS
from pitreport.functions import MONEY, ntz, scale_amount
from pitreport.operators import filter_accounts
from pitreport.operators.compare import reconcile_by_digest
from pitreport.operators.ordered import neighbour
from pitreport.operators.sizing import partitions_for
from pitreport.plans.checks import latest_loaded_versions, version_loads
from pitreport.plans.history import VERSION, scaled_lines
from pitreport.plans.pipeline import LINE_ON, typed_balances
from pitreport.sources.sinks import materialize


def ledger_periods(balances: DataFrame) -> DataFrame:
    """From when to when (``valid_from`` < moment <= ``valid_to``) each version of a statement was the latest loaded.

    Of versions loaded at the same time, the greater id counts.  A statement may
    have been loaded any number of times: its loads are compared with their
    neighbours across slices, never gathered in one task.
    """
    loads = typed_balances(balances).groupBy(*LINE_ON, F.col("sourcepopulateddate_").alias("valid_from")).agg(F.max("versionid_").alias("versionid_"))
    starts = neighbour(loads, LINE_ON, ["valid_from"], "versionid_", "replaced").where("replaced is null or replaced != versionid_")
    return neighbour(starts.drop("replaced"), LINE_ON, ["valid_from"], "valid_from", "valid_to", later=True).select(*VERSION, "valid_from", "valid_to")


def ledger_lines(balances: DataFrame) -> DataFrame:
    """Every distinct figure of every version in report units, with the time of its first load."""
    lines = scaled_lines(balances).repartition(partitions_for(balances), *VERSION)
    return lines.groupBy(*VERSION, "accountid", "amount").agg(F.min("sourcepopulateddate_").alias("first_load"))


def _current(moment: Column) -> Column:
    return (F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (moment <= F.col("valid_to")))


def ledger_at(periods: DataFrame, lines: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ledger of every statement as it stood at ``moment``."""
    at = ntz(moment)
    return lines.where(F.col("first_load") < at).join(periods.where(_current(at)).select(*VERSION), VERSION).select(*VERSION, "accountid", "amount")


def ledger_before(scope: DataFrame, periods: DataFrame, lines: DataFrame, cutoff: str = "cutoff") -> DataFrame:
    """Per row of ``scope`` (with the statement's ids), the statement's ledger as it stood at the row's ``cutoff``."""
    chosen = scope.join(periods, LINE_ON).where(_current(F.col(cutoff))).drop("valid_from", "valid_to")
    return chosen.join(lines, VERSION).where(F.col("first_load") < F.col(cutoff)).select(*scope.columns, "versionid_", "accountid", "amount")


def ledger_copy_differences(balances: DataFrame, copy: DataFrame) -> DataFrame:
    """Figures of the report accounts on which ``copy`` and the latest version of each statement disagree.

    ``status`` is ``missing`` or ``extra`` for figures that the copy lacks or has
    alone, else ``differs``.  Statements are compared by digests first.
    """
    known = typed_balances(balances)
    latest = latest_loaded_versions(version_loads(known, LINE_ON), LINE_ON).select(*VERSION)
    figures = _figures(known, partitions_for(balances)).join(latest, VERSION)  # one version of each statement
    copied = copy.select(F.col("financialid").try_cast("int").alias("financialid"), "statementid", "versionid_", "accountid", "originrounding", F.col("originbalance").alias("cents"))
    found = reconcile_by_digest(
        _account_totals(figures), _account_totals(_figures(copied, partitions_for(copy))), LINE_ON, [*VERSION, "accountid"], ["total"], left_prefix="history_", right_prefix="copy_"
    )
    status = F.when(F.col("status") == "missing_in_right", "missing").when(F.col("status") == "missing_in_left", "extra").otherwise("differs")
    return found.select(*VERSION, "accountid", status.alias("status"), "history_total", "copy_total")


def _figures(lines: DataFrame, partitions: int) -> DataFrame:
    """Distinct scaled amounts in the report accounts, in ``partitions`` by version; absent amounts are left out."""
    figures = filter_accounts(lines.where("cents is not null"), REPORT_ACCOUNTS)
    return figures.select(*VERSION, "accountid", scale_amount(F.col("cents"), F.col("originrounding")).alias("amount")).repartition(partitions, *VERSION).distinct()


def _account_totals(figures: DataFrame) -> DataFrame:
    """Stored totals per version and account."""
    return materialize(figures.groupBy(*VERSION, "accountid").agg(F.sum("amount").cast(MONEY).alias("total")))
