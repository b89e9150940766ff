"""Ledger account buckets and unit codes of the credit report.

These values are business configuration: which ledger accounts feed which
report total, with which sign, and what each unit code multiplies by.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Bucket:
    """A signed report total over ledger accounts."""

    name: str
    plus: tuple[str, ...]
    minus: tuple[str, ...] = ()

    @property
    def accounts(self) -> tuple[str, ...]:
        return self.plus + self.minus


# Report account lists per bucket, as the ledger codes them (exact text).
INVENTORY = ("1520", "1521", "1522", "1523")
TRADE_RECEIVABLES = ("1640", "1641", "1642", "1643", "1646")
DOUBTFUL_DEBT_ALLOWANCE = ("1650",)
TRADE_PAYABLES = ("2680", "2685", "2686", "2687")
SHORT_TERM_BANK_DEBT = ("2400", "2410", "2415", "2420", "2430", "2440", "2450", "2460", "2470")
LONG_TERM_BANK_DEBT = ("2100", "2110", "2115", "2120", "2130", "2150")
DIVIDENDS_PAYABLE = ("5950", "5960")
INTEREST_EXPENSE = ("3400",)

BUCKETS: tuple[Bucket, ...] = (
    Bucket("inventory", INVENTORY),
    Bucket("nettradereceivables", TRADE_RECEIVABLES, DOUBTFUL_DEBT_ALLOWANCE),
    Bucket("tradepayables", TRADE_PAYABLES),
    Bucket("totalbankingdebt", SHORT_TERM_BANK_DEBT + LONG_TERM_BANK_DEBT),
    Bucket("shorttermbankingdebt", SHORT_TERM_BANK_DEBT),
    Bucket("longtermbankingdebt", LONG_TERM_BANK_DEBT),
    Bucket("dividends", DIVIDENDS_PAYABLE),
    Bucket("interestexpense", INTEREST_EXPENSE),
)

BUCKETS_BY_NAME = {b.name: b for b in BUCKETS}

# The 32 distinct accounts that feed the report, ascending.
REPORT_ACCOUNTS: tuple[str, ...] = tuple(sorted({a for b in BUCKETS for a in b.accounts}))

# Bucket that names each account when accounts are listed one by one; the
# debt accounts are listed under their short- or long-term bucket.
ACCOUNT_BUCKET: dict[str, str] = {
    a: b.name for b in BUCKETS if b.name != "totalbankingdebt" for a in b.accounts
}

# Unit codes of ledger amounts and their multipliers.  Code '2' multiplies by
# 100,000 in the source system's convention.  Other codes count as zero.
UNIT_FACTORS: dict[str, int] = {"0": 1, "1": 1000, "2": 100000}
