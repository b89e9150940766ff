"""Decoding packed contexts, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from pitreport.plans.ratings import context_quality, expand_context

CASES = [
    ("501:1#101;2#0:#47:1;8:1", 501, 2, ["47", "8"]),
    ("501:1#101;2#0:#1:1;x;;07:1", 501, 2, ["1", "07"]),
    ("501:1#101;2#0:#4:1;5:1#", 501, 2, ["4", "5"]),
    ("501:1#101;2#0:#4:1;4:1", 501, 2, ["4", "4"]),
    ("501:1#101;2#0:#*;4:1", 501, 2, ["0", "4"]),
    ("501:1#101#0:#4:1", 501, None, ["4"]),
]


def _latest(spark, ctx):
    t = dt.datetime(2022, 1, 1)
    return spark.createDataFrame(
        [("101", ctx, t, t, t)],
        "entityid string, financialcontext string, approveddate timestamp_ntz, updateddate_ timestamp_ntz, sourcepopulateddate_ timestamp_ntz",
    )


@pytest.mark.parametrize("ctx,fin,version,statements", CASES)
def test_expand(spark, ctx, fin, version, statements):
    rows = expand_context(_latest(spark, ctx)).collect()
    assert [r.statementid for r in rows] == statements
    assert {r.financialid for r in rows} == {fin}
    assert {r.entityversion for r in rows} == {version}


def test_empty_version_is_an_error(spark):
    with pytest.raises(PySparkException):
        expand_context(_latest(spark, "501:1#101;#0:#4:1")).collect()


def test_non_integer_financial_id_is_an_error(spark):
    with pytest.raises(PySparkException):
        expand_context(_latest(spark, "5x1:1#101;2#0:#4:1;5:1")).collect()


def test_context_quality_classes(spark):
    rows = [
        (1, None), (2, "###"), (3, "0:0#0;0#0:#0:0;0:0"), (4, "501:1#101;2#0"), (5, "501:1#101#0:#4:1;x;07:1"),
        (6, "501:1#101;2#0:#4:1;5:1"),
    ]
    df = spark.createDataFrame(rows, "scenarioid bigint, financialcontext string")
    got = {r.scenarioid: (r.status, r.n_statements, r.n_bad_tokens, r.zero_padded) for r in context_quality(df).collect()}
    assert got[1] == ("null", None, None, None)
    assert got[2] == ("placeholder", None, None, None)
    assert got[3] == ("placeholder", None, None, None)
    assert got[4] == ("short", None, None, None)
    assert got[5] == ("no_version", 2, 1, True)
    assert got[6] == ("ok", 2, 0, False)
