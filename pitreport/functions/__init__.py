"""Column expressions used by the operators and the report."""

from pitreport.functions.money import (
    MONEY,
    debt_to_ebitda,
    interest_coverage,
    is_plain_decimal,
    money,
    net_debt_to_ebitda,
    ratio,
    scale_amount,
    to_cents,
    zero,
)
from pitreport.functions.dates import (
    date_key_issue,
    format_yyyymmdd,
    in_date_window,
    ntz,
    parse_date_key,
)
from pitreport.functions.context import (
    PLACEHOLDER_CONTEXTS,
    context_entity_version,
    context_financial_id,
    context_has_version,
    context_statement_tokens,
    statement_id_of_token,
    valid_context,
)
from pitreport.functions.strict import strict_int

__all__ = [
    "MONEY",
    "PLACEHOLDER_CONTEXTS",
    "context_entity_version",
    "context_financial_id",
    "context_has_version",
    "context_statement_tokens",
    "date_key_issue",
    "debt_to_ebitda",
    "interest_coverage",
    "net_debt_to_ebitda",
    "format_yyyymmdd",
    "in_date_window",
    "is_plain_decimal",
    "money",
    "ntz",
    "parse_date_key",
    "ratio",
    "scale_amount",
    "statement_id_of_token",
    "strict_int",
    "to_cents",
    "valid_context",
    "zero",
]
