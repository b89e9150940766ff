"""Rating selection and context decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.functions import (
    PLACEHOLDER_CONTEXTS,
    context_entity_version,
    context_financial_id,
    context_has_version,
    context_statement_tokens,
    in_date_window,
    statement_id_of_token,
    valid_context,
)
from pitreport.operators import latest_per_key
from pitreport.params import ReportParams

RATING_COLUMNS = ("entityid", "financialcontext", "approveddate", "updateddate_", "sourcepopulateddate_")

# Columns of the rating order, most significant first; all descending.
RATING_ORDER_COLUMNS = ("approveddate", "sourcepopulateddate_", "financialcontext", "updateddate_", "scenarioid")


def rating_order() -> list:
    """Newest approval first; then the later load, then the greater context in
    binary order.  The last two keys only make exact ties deterministic."""
    return [
        F.col("approveddate").desc(),
        F.col("sourcepopulateddate_").desc(),
        F.col("financialcontext").desc(),
        F.col("updateddate_").desc_nulls_last(),
        F.col("scenarioid").desc_nulls_last(),
    ]


def eligible_ratings(ratings: DataFrame, params: ReportParams, latest_flag: bool = True) -> DataFrame:
    """Ratings in the approval window that pass the flag, model and context tests.

    A NULL flag fails its test.  Model ids compare exactly (case and blanks
    matter).  The window test is a timestamp range, so it reaches the scan.
    ``latest_flag=False`` drops the latest-approved test, to reach a
    customer's earlier approved ratings.
    """
    cond = (
        in_date_window(F.col("approveddate"), params.after, params.through)
        & (F.col("isdeleted_") == F.lit(False))
        & (F.col("isprimary") == F.lit(True))
        & F.col("modelid").isin(*params.models)
        & valid_context(F.col("financialcontext"))
    )
    if latest_flag:
        cond = cond & (F.col("islatestapprovedscenario") == F.lit(True))
    return ratings.where(cond)


def latest_ratings(eligible: DataFrame) -> DataFrame:
    """One rating per customer: the latest approval (``DISTINCT ON`` entity)."""
    return latest_per_key(eligible, ["entityid"], rating_order()).select(*RATING_COLUMNS)


def expand_context(latest: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """One row per statement token of each rating's context (the scope), with the rating's ``columns``.

    The context is decoded with built-in regex functions and exploded in one
    projection; repeated tokens give repeated rows, tokens without leading
    digits give none.
    """
    ctx = F.col("financialcontext")
    tokens = latest.select(
        *columns,
        F.explode(context_statement_tokens(ctx)).alias("__token"),
        context_entity_version(ctx).alias("entityversion"),
        context_financial_id(ctx).alias("financialid"),
    )
    return (
        tokens.select(*columns, statement_id_of_token(F.col("__token")).alias("statementid"), "entityversion", "financialid")
        .where(F.col("statementid").isNotNull())
    )


def context_quality(ratings: DataFrame) -> DataFrame:
    """Classify every scenario's context and count usable and wasted tokens."""
    ctx = F.col("financialcontext")
    status = (
        F.when(ctx.isNull(), F.lit("null"))
        .when(ctx.isin(*PLACEHOLDER_CONTEXTS), F.lit("placeholder"))
        .when(F.length(ctx) <= 16, F.lit("short"))
        .when(~context_has_version(ctx), F.lit("no_version"))
        .otherwise(F.lit("ok"))
    )
    tokens = context_statement_tokens(ctx)
    digits = F.transform(tokens, lambda t: F.regexp_extract(t, r"^([0-9]+)", 1))
    good = F.filter(digits, lambda d: d != F.lit(""))
    counted = F.col("status").isin("ok", "no_version")
    return (
        ratings.dropDuplicates(["scenarioid"])
        .select("scenarioid", "financialcontext", status.alias("status"))
        .select(
            "scenarioid",
            "status",
            F.when(counted, F.size(good)).alias("n_statements"),
            F.when(counted, F.size(tokens) - F.size(good)).alias("n_bad_tokens"),
            F.when(counted, F.exists(good, lambda d: d.rlike("^0[0-9]"))).alias("zero_padded"),
        )
    )
