"""Decoding the packed financial context of a rating.

A context looks like ``FIN:1#ENT;VER#0:#S1:1;S2:1``.  Three rules read it:

* the financial id is the text before the first ``:``;
* the entity version is the first run of characters other than ``;`` and
  ``#`` that sits directly after a ``;`` and directly before a ``#``;
* the statement list is the text after the last ``#`` whose next character
  is neither ``:`` nor ``*`` (the whole context if there is none), split on
  ``;``; each token's leading digits are one statement id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitreport.functions.strict import strict_int

# Context values that stand for "no context" in the rating system.
PLACEHOLDER_CONTEXTS = ("###", "0", "", "0:0#0;0#0:#0:0;0:0")

MIN_CONTEXT_LENGTH = 17

_VERSION = r";([^;#]*)#"
_LIST_PREFIX = r"(?s)^.*#([^:*])"
_LEADING_DIGITS = r"^([0-9]+)"


def valid_context(ctx: Column) -> Column:
    """Not NULL, not a placeholder and longer than 16 characters."""
    return ctx.isNotNull() & ~ctx.isin(*PLACEHOLDER_CONTEXTS) & (F.length(ctx) >= MIN_CONTEXT_LENGTH)


def context_financial_id(ctx: Column) -> Column:
    """Financial id as int; raises on text that is not an integer."""
    return strict_int(F.regexp_extract(ctx, r"^([^:]*)", 1), "financial id in context")


def context_has_version(ctx: Column) -> Column:
    return ctx.rlike(_VERSION)


def context_entity_version(ctx: Column) -> Column:
    """Entity version as int; NULL when absent, raises when empty or not an integer."""
    text = F.regexp_extract(ctx, _VERSION, 1)
    return F.when(
        context_has_version(ctx),
        F.when(text == F.lit(""), F.raise_error(F.concat(F.lit("empty entity version in context: "), ctx))).otherwise(
            strict_int(text, "entity version in context")
        ),
    )


def context_statement_tokens(ctx: Column) -> Column:
    """Array of the raw statement-list tokens (``;``-separated)."""
    return F.split(F.regexp_replace(ctx, _LIST_PREFIX, "$1"), ";")


def statement_id_of_token(token: Column) -> Column:
    """Leading digits of a token, leading zeros kept; NULL when there are none."""
    digits = F.regexp_extract(token, _LEADING_DIGITS, 1)
    return F.when(digits != F.lit(""), digits)
