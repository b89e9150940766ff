"""The ledger stored by periods and lines, and comparison by digests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitreport.accounts import REPORT_ACCOUNTS
from pitreport.operators.compare import differing_groups, reconcile, reconcile_by_digest
from pitreport.operators import sizing
from pitreport.operators.ordered import neighbour
from pitreport.plans import checks, history, jobs, ledger
from pitreport.sources.bucketed import publish_bucketed, read_bucketed
from pitreport.sources.sinks import VersionedTable, source_table

BALANCES = "financialid string, statementid string, versionid_ long, sourcepopulateddate_ timestamp_ntz, accountid string, originrounding string, originbalance string"


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def stored(spark, odd):
    """The published periods and lines."""
    jobs.ledger_periods(spark, odd)
    return [read_bucketed(source_table(spark, name, odd)) for name in ("ledger_periods", "ledger_lines")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("slices", [1, 7])
def test_neighbours_are_found_across_slices(spark, slices):
    values = [("a", i, i * i) for i in range(40)] + [("b", 3, 5), ("c", 1, 1), ("c", 2, 0)]
    df = spark.createDataFrame(values, "k string, t int, v int")
    known = {(k, t): v for k, t, v in values}
    for later, step in ((False, -1), (True, 1)):
        found = neighbour(df, ["k"], ["t"], "v", "near", later=later, slices=slices)
        assert rows(found) == sorted(((k, t, v, known.get((k, t + step))) for k, t, v in values), key=str)


def test_an_older_version_can_become_current_again(spark):
    def line(version, day):
        return ("7", "1", version, dt.datetime(2022, 1, day), "1520", "0", "1")

    loads = [line(1, 1), line(2, 2), line(2, 3), line(1, 4), line(1, 4), line(3, 5), line(2, 5)]
    periods = ledger.ledger_periods(spark.createDataFrame(loads, BALANCES)).orderBy("valid_from").collect()
    assert [(p.versionid_, p.valid_from.day, p.valid_to and p.valid_to.day) for p in periods] == [(1, 1, 2), (2, 2, 4), (1, 4, 5), (3, 5, None)]


def test_the_stored_ledger_shows_any_moment(spark, odd, stored):
    for moment in (jobs.BALANCES_MOMENT, dt.datetime(2020, 6, 1), dt.datetime(2000, 1, 1)):
        expected = jobs.checks.balances_as_of(jobs.read_source(spark, odd, "balances"), moment)
        assert rows(ledger.ledger_at(*stored, moment)) == rows(expected)


def test_ratings_read_the_stored_ledger_without_moving_it(spark, odd, stored):
    b = jobs.build(spark, odd)
    seen = ledger.ledger_before(b.scope_keys, *stored).where(F.col("accountid").isin(*REPORT_ACCOUNTS))
    assert rows(seen.select(*b.snapshot.columns)) == rows(b.snapshot)
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scope = spark.createDataFrame([], b.scope_keys.schema)
        plan = ledger.ledger_before(scope, *stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 2, plan  # the ratings, then their versions


def test_buckets_are_found_by_a_catalog_that_lacks_them(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/bucketed")
    df = spark.range(100).select((F.col("id") % 7).alias("k"), "id", F.lit(dt.date(2022, 1, 1)).alias("day"))
    version = publish_bucketed(df, table, ["k"], 3)
    spark.sql(f"DROP TABLE bucketed_{version.replace('-', '_')}")  # an external table: its files stay
    again = read_bucketed(table)
    assert rows(again) == rows(df)
    assert "Exchange" not in again.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()


def test_digests_find_what_a_full_comparison_finds(spark):
    left = spark.range(1000).select((F.col("id") % 50).alias("g"), "id", (F.col("id") * 2).alias("v"))
    right = left.where("id != 3").withColumn("v", F.when(F.col("id") == 104, None).otherwise(F.col("v"))).union(spark.createDataFrame([(60, 1, 1)], "g long, id long, v long"))
    assert {r.g for r in differing_groups(left, right, ["g"]).collect()} == {3, 4, 60}
    assert rows(reconcile_by_digest(left, right, ["g"], ["g", "id"], ["v"])) == rows(reconcile(left, right, ["g", "id"], ["v"]))
    assert reconcile_by_digest(left, left, ["g"], ["g", "id"], ["v"]).count() == 0


@pytest.fixture
def many_parts(spark, monkeypatch):
    """Made-up ledger lines, and 50 partitions for them where the session would have 8."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    day = dt.datetime(2022, 1, 1)
    yield spark.createDataFrame([(str(i % 7), "1", i % 35, day + dt.timedelta(i % 35), str(1520 + i % 9), "0", str(i)) for i in range(499)], BALANCES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moves(df):
    """Keys and number of partitions of each of the plan's shuffles."""
    return [line.split("hashpartitioning(")[1].split("),")[0] for line in plan_of(df).splitlines() if "Exchange hashpartitioning(" in line]


def test_latest_versions_are_found_without_sorting_the_lines(many_parts):
    latest = checks.latest_loaded_versions(checks.version_loads(many_parts, ledger.LINE_ON), ledger.LINE_ON)
    lowest = [line for line in plan_of(latest).splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in lowest, plan_of(latest)


def test_copy_comparison_deals_out_figures_by_the_size_of_the_ledger(many_parts, monkeypatch):
    seen = []
    monkeypatch.setattr(ledger, "materialize", lambda df: seen.append(df) or df)
    ledger.ledger_copy_differences(many_parts, many_parts.withColumn("originbalance", F.col("originbalance").cast("decimal(19,4)")))
    totals = [df for df in seen if "total" in df.columns]
    assert [sum(", 50" in keys for keys in moves(df)) for df in totals] == [2, 1]  # figures and latest versions; the copy's figures


def test_the_ledger_of_a_moment_is_dealt_out_by_its_size(many_parts):
    found = checks.balances_as_of(many_parts, dt.datetime(2022, 1, 20))
    assert sum(", 50" in keys for keys in moves(found)) == 2, plan_of(found)  # amounts and chosen versions


def test_stored_lines_are_moved_once_in_parts_by_their_size(many_parts):
    found = ledger.ledger_lines(many_parts)
    assert len(moves(found)) == 1 and found.rdd.getNumPartitions() == 50


def test_restatements_move_the_ledger_and_its_totals_once(many_parts):
    found = history.balance_restatements(many_parts)
    assert len(moves(found)) == 5, plan_of(found)  # lines, totals, and three times only the versions
