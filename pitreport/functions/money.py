"""Exact decimal money: cents, unit scaling and guarded ratios.

Amounts stay decimal end to end.  Casting to ``decimal(19,2)`` rounds half
away from zero; values that do not fit raise under ANSI mode rather than
wrapping, as the report's own casts would.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pitreport.accounts import UNIT_FACTORS

MONEY = DecimalType(19, 2)

# Amount text accepted as a number: optional minus, digits, optional
# fraction.  No blanks, line ends, grouping separators or exponents.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def zero() -> Column:
    """0.00 as ``decimal(19,2)``; a quoted '0.00' would turn the column into a double."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def is_plain_decimal(text: Column) -> Column:
    """True when amount text is a plain decimal number (NULL stays NULL)."""
    return text.rlike(PLAIN_DECIMAL)


def to_cents(value: Column) -> Column:
    """Round to cents, half away from zero."""
    return value.cast(MONEY)


def money(value: Column, default: Column | None = None) -> Column:
    """Round to cents and replace NULL by ``default`` (0.00 unless given)."""
    return F.coalesce(to_cents(value), zero() if default is None else default)


def scale_amount(amount: Column, code: Column, factors: dict[str, int] | None = None) -> Column:
    """Round ``amount`` to cents, then multiply by the factor of its unit ``code``.

    Unknown codes, a NULL code and a NULL amount give 0.00.  Codes match as
    exact text.
    """
    factors = UNIT_FACTORS if factors is None else factors
    cents = to_cents(amount)
    scaled = None
    for unit, factor in factors.items():
        branch = (cents * F.lit(factor)).cast(MONEY)
        scaled = F.when(code == F.lit(unit), branch) if scaled is None else scaled.when(code == F.lit(unit), branch)
    return F.coalesce(scaled, zero()) if scaled is not None else zero()


def ratio(numerator: Column, denominator: Column, on_zero: str = "zero") -> Column:
    """``numerator / denominator`` rounded to cents, with a guarded zero.

    The denominator is compared after rounding to cents, so a value below
    half a cent counts as zero.  With ``on_zero="zero"`` a zero denominator
    gives 0.00; with ``"null"`` it gives NULL.  NULL operands give NULL.
    """
    d = to_cents(denominator)
    quotient = (numerator / d).cast(MONEY)
    if on_zero == "zero":
        return F.when(d == F.lit(0), zero()).otherwise(quotient)
    if on_zero == "null":
        return F.when(d == F.lit(0), F.lit(None).cast(MONEY)).otherwise(quotient)
    raise ValueError(f"on_zero must be 'zero' or 'null', not {on_zero!r}")


def debt_to_ebitda(debt: Column, ebitda: Column, on_zero: str = "zero") -> Column:
    """Banking debt over EBITDA; NULL when either is NULL (debt is not zero-filled)."""
    return ratio(debt, ebitda, on_zero)


def net_debt_to_ebitda(debt: Column, cash: Column, ebitda: Column, on_zero: str = "zero") -> Column:
    """(Debt, or 0 when absent, minus cash) over EBITDA."""
    return ratio(F.coalesce(debt, zero()) - cash, ebitda, on_zero)


def interest_coverage(ebitda: Column, interest: Column, on_zero: str = "zero") -> Column:
    """EBITDA over interest expense; a missing interest bucket counts as zero under ``on_zero="zero"``."""
    return ratio(ebitda, F.coalesce(interest, zero()) if on_zero == "zero" else interest, on_zero)
