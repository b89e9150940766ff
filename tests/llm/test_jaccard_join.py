"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitreport.llm import jaccard_join
from pitreport.llm.jaccard_join import least_shared, rarest, similar_documents, tree_join


def shingles(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute(rows, words: int, percent: int) -> dict:
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up(rnd: random.Random, groups: int) -> list[tuple[int, str | None]]:
    """Invented texts with near copies at all distances around the threshold."""
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "a " * 300]
    for _ in range(groups):
        base = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([4, 12, 30, 120, 400]))]
        for _ in range(rnd.randrange(1, 9)):
            copy = list(base)
            for _ in range(rnd.randrange(0, 2 + len(base) // 30)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(3000)}"
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,unit", [(3, 90, 2048), (5, 80, 2)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, unit):
    monkeypatch.setattr(jaccard_join, "UNIT_SETS", unit)
    rows = made_up(random.Random(words + unit), 40)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, keys int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text), (3, text), (7, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == sorted([(3, 46, 3), (3, 46, 3), (7, 46, 3), (None, 46, None), (None, 0, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_rare_shingles(percent):
    rng = np.random.default_rng(percent)
    levels = rng.integers(0, 5, 1 << 20)

    def rare(shingles):
        return shingles[rarest(levels[shingles & np.uint64(len(levels) - 1)], percent)]

    for _ in range(1500):
        n = int(rng.integers(2, 300))
        base = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2))
        keep = base[rng.permutation(len(base)) >= rng.integers(0, 1 + len(base) // 8)]
        other = np.unique(np.concatenate([keep, rng.integers(0, 2**63, int(rng.integers(0, 1 + n // 12)), dtype=np.uint64)]))
        both = len(np.intersect1d(base, other))
        if len(base) != both and 100 * both >= percent * (len(base) + len(other) - both):
            assert len(np.intersect1d(rare(base), rare(other))) >= least_shared(min(len(base), len(other)), percent)


def test_tree_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 2**63, int(rng.integers(5, 200)), dtype=np.uint64)
        sets += [np.unique(np.where(rng.random(len(base)) < 0.05, base + np.uint64(1), base)) for _ in range(6)]
    root = list(range(len(sets)))

    def join(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
        return label

    every = [(a, b) for a in root for b in root if a < b and (n := len(np.intersect1d(sets[a], sets[b]))) * 100 >= 90 * (len(sets[a]) + len(sets[b]) - n)]
    links = tree_join(sets, 90)
    assert join(links) == join(every)
    assert len(links) < len(sets)
