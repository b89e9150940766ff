"""General DataFrame operators over versioned tables."""

from pitreport.operators.versions import (
    asof_join,
    asof_version,
    history_before,
    join_version,
    latest_by_max,
    latest_per_key,
    version_snapshot,
)
from pitreport.operators.rollup import bucket_total, enrich, filter_accounts, rollup_accounts, statement_metrics
from pitreport.operators.periods import missing_periods, period_bounds, period_change, previous_period
from pitreport.operators.compare import lookup, reconcile

__all__ = [
    "asof_join",
    "asof_version",
    "bucket_total",
    "enrich",
    "filter_accounts",
    "history_before",
    "join_version",
    "latest_by_max",
    "latest_per_key",
    "lookup",
    "missing_periods",
    "period_bounds",
    "period_change",
    "previous_period",
    "reconcile",
    "rollup_accounts",
    "statement_metrics",
    "version_snapshot",
]
