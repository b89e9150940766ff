"""General operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitreport.functions import parse_date_key, ratio, scale_amount
from pitreport.operators import asof_version, latest_per_key, missing_periods, reconcile
from pitreport.operators.graph import connected_components


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), rnd.randint(0, 3), rnd.randint(0, 100)) for _ in range(200)]
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t, r.v) for r in latest_per_key(df, ["k"], [F.col("t").desc(), F.col("v").desc()]).collect()}
    want = {max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])) for k in {r[0] for r in rows}}
    assert got == want


def test_asof_version_picks_latest_load_not_largest_id(spark):
    scope = spark.createDataFrame([("e1", 1, "s", dt.datetime(2022, 3, 1))], "entityid string, financialid int, statementid string, cutoff timestamp_ntz")
    hist = spark.createDataFrame(
        [
            (1, "s", 9, dt.datetime(2022, 1, 1)),
            (1, "s", 2, dt.datetime(2022, 2, 1)),
            (1, "s", 3, dt.datetime(2022, 3, 1)),  # at the cutoff: excluded
            (1, "s", 4, dt.datetime(2022, 2, 1)),  # same load time: the greater id wins
        ],
        "financialid int, statementid string, versionid_ bigint, sourcepopulateddate_ timestamp_ntz",
    )
    got = asof_version(scope, hist, ["financialid", "statementid"], "sourcepopulateddate_", "versionid_", "cutoff").collect()
    assert [r.max_versionid_ for r in got] == [4]


def test_missing_periods_brute_force(spark):
    rows = [("a", 2015), ("a", 2018), ("a", 2018), ("b", 2020), ("c", None), ("c", 2001), ("c", 2003)]
    df = spark.createDataFrame(rows, "k string, y int")
    got = sorted((r.k, r.dates) for r in missing_periods(df, ["k"], F.col("y")).collect())
    want = []
    for k in sorted({r[0] for r in rows}):
        ys = {y for kk, y in rows if kk == k and y is not None}
        want += [(k, y) for y in range(min(ys), max(ys) + 1) if y not in ys]
    assert got == sorted(want)


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        find(n)
        if link is not None:
            by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_connected_components_brute_force(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 40)) for _ in range(70)] + [(99, None), (5, 1), (5, 1)]
    df = spark.createDataFrame(edges, "n bigint, l int")
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", "l").collect()}
    assert got == _components_brute(edges)


def test_connected_components_long_chain(spark):
    # A path 1-2-3-...-12 needs several rounds (and crosses a checkpoint).
    edges = [(i, i) for i in range(1, 13)] + [(i + 1, i) for i in range(1, 12)]
    df = spark.createDataFrame(edges, "n bigint, l int")
    got = {r.n: (r.component, r.size) for r in connected_components(df, "n", "l").collect()}
    assert set(got.values()) == {(1, 12)}


@pytest.mark.parametrize(
    "n,d,mode,want",
    [
        ("201.00", "200.00", "zero", "1.01"),
        ("-201.00", "200.00", "zero", "-1.01"),
        ("151.00", "200.00", "zero", "0.76"),
        ("5.00", "0.004", "zero", "0.00"),
        ("5.00", "0.004", "null", None),
        ("5.00", None, "zero", None),
    ],
)
def test_ratio_rounding(spark, n, d, mode, want):
    df = spark.createDataFrame([(Decimal(n), None if d is None else Decimal(d))], "n decimal(19,2), d decimal(18,4)")
    got = df.select(ratio(F.col("n"), F.col("d"), mode).alias("r")).first().r
    assert got == (None if want is None else Decimal(want))


def test_scale_amount(spark):
    df = spark.createDataFrame(
        [("0.014", "2"), ("2", "1"), ("5", "3"), ("7", None), (None, "0"), ("0.005", "0"), ("-0.005", "0"), ("1.5", " 1")],
        "a string, c string",
    )
    got = [r.s for r in df.select(scale_amount(F.col("a"), F.col("c")).alias("s")).collect()]
    assert got == [Decimal(x) for x in ("1000.00", "2000.00", "0.00", "0.00", "0.00", "0.01", "-0.01", "0.00")]


def test_parse_date_key(spark):
    df = spark.createDataFrame([(20191231,), (20190230,), (2019123,), (None,), (20200229,)], "k int")
    got = [r.d for r in df.select(parse_date_key(F.col("k")).alias("d")).collect()]
    assert got == [dt.date(2019, 12, 31), None, None, None, dt.date(2020, 2, 29)]


def test_reconcile(spark):
    left = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "k int, x string, y int")
    right = spark.createDataFrame([(1, "a", None), (2, "b", 5), (4, "d", 1)], "k int, x string, y int")
    got = {r.k: r.status for r in reconcile(left, right, ["k"], ["x", "y"]).collect()}
    assert got == {2: "differs", 3: "missing_in_right", 4: "missing_in_left"}


def test_split_rank_matches_window_on_a_hot_group(spark):
    from pyspark.sql import Window

    from pitreport.operators.ranking import split_rank

    rnd = random.Random(11)
    # Group "hot" holds most rows and spans several slices; ties on t are common.
    rows = [("hot" if rnd.random() < 0.8 else f"g{rnd.randint(1, 5)}", rnd.randint(1, 30), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    rank_order = [F.col("t").desc()]
    full_order = [F.col("t").desc(), F.col("id").desc()]
    got = split_rank(df, "g", rank_order, full_order, "id", slices=7)
    w = Window.partitionBy("g")
    want = df.select(
        "*",
        F.rank().over(w.orderBy(*rank_order)).alias("rank"),
        F.count(F.lit(1)).over(w).alias("group_size"),
        F.lead("id").over(w.orderBy(*full_order)).alias("next_id"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # The hot group really is spread over several range slices.
    ranged = df.repartitionByRange(7, F.col("g"), *rank_order).withColumn("s", F.spark_partition_id())
    assert ranged.where(F.col("g") == "hot").select("s").distinct().count() > 1


def test_split_rank_loses_nothing_beyond_the_range_sample(spark):
    from pyspark.sql import Window

    from pitreport.operators.ranking import split_rank

    g = F.when(F.xxhash64("id") % 10 < 8, "hot").otherwise((F.col("id") % 50).cast("string"))
    df = spark.range(200_000).select(g.alias("g"), (F.xxhash64("id", F.lit(1)) % 5000).alias("t"), "id")
    rank_order, full_order = [F.col("t").desc()], [F.col("t").desc(), F.col("id").desc()]
    got = split_rank(df, "g", rank_order, full_order, "id", slices=7)
    w = Window.partitionBy("g")
    want = df.select(
        "*", F.rank().over(w.orderBy(*rank_order)).alias("rank"), F.count(F.lit(1)).over(w).alias("group_size"), F.lead("id").over(w.orderBy(*full_order)).alias("next_id")
    )
    assert got.count() == 200_000
    assert got.exceptAll(want).isEmpty()


def test_asof_join_inclusive_cutoff(spark):
    from pitreport.operators import asof_join

    scope = spark.createDataFrame([("k", dt.datetime(2022, 3, 1))], "key string, cutoff timestamp_ntz")
    hist = spark.createDataFrame(
        [
            ("k", "a", dt.datetime(2022, 1, 1), 1),
            ("k", "a", dt.datetime(2022, 3, 1), 2),  # exactly at the cutoff: counts
            ("k", "a", dt.datetime(2022, 3, 2), 3),  # after the cutoff
            ("k", "b", dt.datetime(2021, 5, 1), 4),
        ],
        "key string, pkid string, loaded timestamp_ntz, v int",
    )
    got = {r.pkid: r.v for r in asof_join(scope, hist, ["key"], "loaded", "cutoff", ["pkid"]).collect()}
    assert got == {"a": 2, "b": 4}
    strict = {r.pkid: r.v for r in asof_join(scope, hist, ["key"], "loaded", "cutoff", ["pkid"], strict=True).collect()}
    assert strict == {"a": 1, "b": 4}
