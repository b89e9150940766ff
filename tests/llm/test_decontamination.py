"""Benchmark passages against a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from pitreport.llm import decontamination
from pitreport.llm.decontamination import benchmark_hits, decontaminate

ITEMS = [(1, "Alpha beta, gamma delta"), (2, " ".join(f"q{i}" for i in range(15))), (10, "beta gamma"), (4, None), (5, " - "), (None, "nameless words"), (2, "ünder")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, size):
    w, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        p = words(passage)
        n = min(size, len(p))
        for k in range(len(p) - n + 1 if n else 0):
            for i in range(len(w) - n + 1):
                if w[i : i + n] == p[k : k + n]:
                    hit |= set(range(i, i + n))
                    items |= {str(item)} - {"None"}
    return len(w), len(hit), sorted(items)


@pytest.fixture
def docs(spark):
    rnd = random.Random(5)
    pool = ["alpha", "BETA", "gamma", "delta", "-", "ünder", *[f"q{i}" for i in range(4)]]
    texts = [None, "", "!!", "nameless, WORDS", "x " * 9000 + "beta-gamma", *[" ".join(rnd.choices(pool, k=rnd.randrange(1, 40))) for _ in range(60)]]
    texts += ["see " + " ".join(f"Q{i}" for i in range(3, 15)) + " end"] * 2
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, item string")


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, hits string")


@pytest.mark.parametrize("most", [250_000, 3])
def test_hits_equal_brute_force(spark, docs, benchmark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MAX_WINDOWS", most)
    got = {r.doc_id: r for r in benchmark_hits(docs, benchmark, size=10).collect()}
    for row in docs.collect():
        r = got[row.doc_id]
        assert (r.n_words, sum(r.hits[1::2]) - sum(r.hits[::2]), r["items"]) == brute(row.text, 10)


def test_removal(spark, docs, benchmark):
    clean = {r.doc_id for r in docs.collect() if not brute(r.text, 10)[1]}
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == clean
    cut = decontaminate(docs, benchmark, remove="span")
    assert cut.schema == docs.schema
    texts = {r.doc_id: r.text for r in cut.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == before[i] for i in clean)
    assert texts[3] == "" and texts[4] == "x " * 9000
    assert texts[max(texts)] == "see  end"


def test_no_benchmark_and_no_documents(docs, benchmark):
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
