"""Tables of which a change rewrites only some parts."""

from __future__ import annotations

import random

import pytest

from pitreport.sources.parted import PartedTable


def test_equals_a_dictionary_after_many_changes(spark, tmp_path):
    rng = random.Random(2)
    schema = spark.createDataFrame([], "k string, n int").schema
    table, expected = PartedTable(spark, str(tmp_path), ["k"], schema, parts=8), {}
    assert table.read().collect() == []
    for step in range(5):
        keys = [f"k{rng.randint(0, 30)}" for _ in range(6)] + ["none"]
        rows = [(k, step) for k in sorted(set(keys)) if k != "none" and rng.random() < 0.7]
        before = table.folders()
        written = table.replace(spark.createDataFrame([(k,) for k in keys], "k string"), spark.createDataFrame(rows, schema))
        assert all(table.folders()[p] == before[p] for p in before if p not in written)
        expected = {k: n for k, n in expected.items() if k not in keys} | dict(rows)
        assert dict(map(tuple, table.read().collect())) == expected
    assert table.replace(spark.createDataFrame([], "k string"), spark.createDataFrame([], schema)) == []


def test_an_interrupted_change_stays_unseen(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "k string, n int").schema
    table = PartedTable(spark, str(tmp_path), ["k"], schema, parts=4)
    keys = spark.createDataFrame([(f"k{i}",) for i in range(20)], "k string")
    table.replace(keys, keys.selectExpr("k", "1 as n"))

    def stopped():
        raise RuntimeError("stopped")

    monkeypatch.setattr("pitreport.sources.parted.time.time_ns", stopped)
    with pytest.raises(RuntimeError):
        table.replace(keys, keys.selectExpr("k", "2 as n"))
    assert {r.n for r in table.read().collect()} == {1}
