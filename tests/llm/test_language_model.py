"""Backoff scores against counting word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from pitreport.llm import language_model
from pitreport.llm.language_model import score_documents


@pytest.mark.parametrize("chunk,table", [(1 << 21, 1 << 21), (20, 50)])
def test_scores_equal_brute_force(spark, monkeypatch, chunk, table):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    rnd = random.Random(4)
    texts = [None, "", " ", "the", "A b", "a B", "once only", *[" ".join(rnd.choices("the of a b c d e f g".split(), k=rnd.randrange(1, 30))) for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string").repartition(3)
    words = [(t or "").lower().split() for t in texts]
    ones, twos = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    for row in score_documents(docs).collect():
        ws = words[row.doc_id]
        own, own_pairs = Counter(ws), Counter(zip(ws, ws[1:]))
        others, want = sum(ones.values()) - len(ws), 0.0
        for i, w in enumerate(ws):
            pair = (ws[i - 1], w) if i else None
            if i and twos[pair] > own_pairs[pair]:
                want += math.log((twos[pair] - own_pairs[pair]) / (ones[ws[i - 1]] - own[ws[i - 1]]))
            else:
                want += math.log((0.4 if i else 1) * ((ones[w] - own[w]) or 0.4) / others)
        assert (row.n_words, row.log_score) == (len(ws), pytest.approx(want))
        assert (row.mean_log_score is None) == (not ws)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_longer_ngrams_equal_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", 60)
    monkeypatch.setattr(language_model, "TABLE_WORDS", 50)
    rnd = random.Random(7)
    words = [rnd.choices("abcd", k=rnd.randrange(0, 25)) for _ in range(30)] + [["new", "a", "b"]]
    count = lambda ws: Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1))
    everywhere = sum(map(count, words), Counter())
    docs = spark.createDataFrame([(i, " ".join(ws)) for i, ws in enumerate(words)], "doc_id long, text string")
    for row in score_documents(docs, order).collect():
        ws = words[row.doc_id]
        own, others = count(ws), sum(map(len, words)) - len(ws)
        elsewhere = lambda gram: everywhere[gram] - own[gram]

        def chance(gram):
            if len(gram) == 1:
                return (elsewhere(gram) or 0.4) / others
            return elsewhere(gram) / elsewhere(gram[:-1]) if elsewhere(gram) else 0.4 * chance(gram[1:])

        want = sum(math.log(chance(tuple(ws[max(0, i - order + 1) : i + 1]))) for i in range(len(ws)))
        assert row.log_score == pytest.approx(want)


def test_only_ngrams_that_others_may_have_are_looked_up(spark, monkeypatch):
    ask, sent = language_model._ask, []

    def counted(chunks, bits):
        answers = ask(chunks, bits)
        sent.append(answers.agg({"n": "sum"}).first()[0])
        return answers

    monkeypatch.setattr(language_model, "_ask", counted)
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "b a d c f e a b")], "doc_id long, text string").coalesce(1)
    assert score_documents(docs, order=3).count() == 2
    assert sent == [6, 11, 0]  # the texts share six words, but only one pair


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
