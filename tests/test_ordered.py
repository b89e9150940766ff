"""Ordered passes over large groups against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitreport.operators.ordered import last_before, sum_before


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("slices", [1, 7])
def test_last_before(spark, strict, slices):
    rng = random.Random(slices)
    keys = ["hot"] * 6 + ["a", "b", None]  # most rows share one key
    history = [(rng.choice(keys), rng.randint(0, 40), rng.randint(0, 5)) for _ in range(400)]
    asked = [(i, rng.choice(keys + ["unseen"]), rng.randint(0, 41)) for i in range(400)]
    asked += [(400 + i, "hot", 20) for i in range(100)]

    def expected(key, cutoff):
        seen = [(t, v) for k, t, v in history if k == key and key is not None and (t < cutoff or t == cutoff and not strict)]
        return max(seen, default=(None, None))[1]

    out = last_before(
        spark.createDataFrame(asked, "id long, k string, cutoff int"),
        spark.createDataFrame(history, "k string, t int, v int"),
        ["k"], "cutoff", "t", ["v"], "last", strict=strict, slices=slices,
    )
    rows = out.select("id", "k", "cutoff", F.col("last.v").alias("v")).collect()
    assert sorted(r.id for r in rows) == [a[0] for a in asked]
    assert all(r.v == expected(r.k, r.cutoff) for r in rows)


def test_thousands_of_versions_and_cutoffs_of_one_key(spark):
    history = spark.range(20_000).select(F.lit(1).alias("k"), F.col("id").alias("t"), F.col("id").alias("v"))
    asked = spark.range(20_000).select("id", F.lit(1).alias("k"), F.col("id").alias("cutoff"))
    out = last_before(asked, history, ["k"], "cutoff", "t", ["v"], "last", slices=16)
    assert out.where("last.v = cutoff - 1").count() == 19_999


@pytest.mark.parametrize("slices", [1, 9])
def test_sum_before(spark, slices):
    rng = random.Random(slices)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.randint(1, 9)) for i in range(500)]
    out = sum_before(spark.createDataFrame(rows, "k string, at int, n int"), ["k"], ["at"], "n", "before", slices).collect()
    assert len(out) == len(rows)
    assert all(r.before == sum(n for k, at, n in rows if k == r.k and at < r.at) for r in out)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "k string, t int, v int")
    assert last_before(empty, empty, ["k"], "t", "t", ["v"], "last").collect() == []
    assert sum_before(empty, ["k"], ["t"], "v", "before").collect() == []
