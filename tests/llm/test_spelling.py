"""Spelling forms against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from pitreport.llm.spelling import near_words, spelling_forms


def plain_words(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c.group().lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def edits(word, alphabet):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cut for c in alphabet} | {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in alphabet} - {word}


def plain_forms(docs):
    words = plain_words(docs)
    alphabet = {c for w in words for c in w}
    near = {w: [v for v in edits(w, alphabet) if v in words and v != w] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def found(spark, docs, schema="doc_id long, text string"):
    return [tuple(r) for r in spelling_forms(spark.createDataFrame(docs, schema).repartition(4)).collect()]


@pytest.mark.parametrize("letters", ["ab", "abcdefghij", "aé×ÿB"])
def test_equals_comparing_all_words(spark, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(60)]
    words += ["".join(rng.sample(w, 1)) + w for w in words] + [w[:3] + w[4:] for w in words]
    weights = [rng.choice([1, 1, 1, 8, 60]) for _ in words]
    docs = [(i, rng.choice([" ", ", ", "-1-"]).join(rng.choices(words, weights, k=rng.randint(0, 120)))) for i in range(300)]
    rows = found(spark, docs)
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_forms(docs)


def test_odd_texts(spark):
    long = "x" * 3000
    docs = [(1, None), (2, ""), (3, "中文 12 \U0001f600 short"), (None, "naïve Ångström " * 6), (4, f"{long} {long}y z{long} " * 6), (4, f"{long} " * 60)]
    rows = {r[0]: r for r in found(spark, docs)}
    assert {"Ångström".replace("A", "a"), long, long + "y", "z" + long} == set(rows)
    assert rows[long + "y"][1:3] == rows["z" + long][1:3] == (long, long)
    assert rows[long][4] == 2


def test_no_words(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "a b c")]) == []


def test_words_of_one_family_are_all_near_each_other(spark):
    words = [f"letter{chr(97 + i)}" for i in range(26)] + ["letter", "letterab"]
    pairs = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert len([p for p in pairs if p[0] == "letter"]) == 26
    assert len([p for p in pairs if p[0] == "letterab"]) == 2
    assert len(pairs) == 26 * 25 + 2 * 26 + 2 * 2
