"""Encoding with pieces against the sentencepiece library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pitreport.llm.piece_encoding import Lookup, PieceEncoder, decode_pieces, encode_pieces, model_file


def ids(encoder, texts):
    return [np.frombuffer(encoded, np.int32).tolist() for encoded in encoder.encode(texts)]


@pytest.fixture(scope="module")
def model():
    return model_file()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_equals_the_library_on_random_texts(model, library):
    encoder, rng = PieceEncoder(model), random.Random(7)
    texts = []
    for _ in range(5000):
        letters = rng.choice(["ab", " a", "aeinst ", "▁ a\n", "é中\U0001f600a ", "<0x41>s/ ", "ABCdef ghi\t", "0123456789. ", "\x00\u200b\uffff\u0301 a"])
        texts.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))))
    for at in range(0, len(texts), 100):
        assert ids(encoder, texts[at : at + 100]) == library.encode(texts[at : at + 100])


def test_ordinary_words_are_encoded_as_columns(model, library, monkeypatch):
    """Made-up words; only long ones and those with letters that no piece has are taken one by one."""
    encoder, rng, alone = PieceEncoder(model), random.Random(8), []
    split = encoder.split
    monkeypatch.setattr(encoder, "split", lambda text, longest: alone.append(text) or split(text, longest))
    texts = [" ".join("".join(rng.choices("aeinorstéß.,\n", k=rng.randint(1, 14))) for _ in range(40)) for _ in range(200)]
    texts += ["word " * 50, "", "x" * 70 + " \U0001f9ff word"]
    assert ids(encoder, texts) == library.encode(texts)
    assert sorted(alone) == ["▁" + "x" * 70, "▁\U0001f9ff"]


def test_lookup_grows():
    rng, lookup = np.random.default_rng(2), Lookup(2)
    keys = np.unique(rng.integers(0, 1 << 42, 50_000))
    for some in np.array_split(rng.permutation(len(keys)), 7):
        lookup.add(keys[some], some)
    assert (lookup.get(keys) == np.arange(len(keys))).all() and lookup.used == len(keys)
    assert (lookup.get(keys[np.diff(keys, append=0) != 1] + 1) == -1).all()


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 50_000, "ab" * 50_000, "中文" * 30_000, "internationalisation " * 10_000])
def test_very_long_texts(model, library, text):
    assert ids(PieceEncoder(model), [text]) == [library.encode(text)]


def test_round_trip_of_a_table(spark, model, library):
    texts = [None, "", "One line.\n\tAnother  line.", "One line.\n\tAnother  line.", " naïve 中文 \U0001f600 ", "<s> </s>"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = [tuple(r) for r in decode_pieces(encode_pieces(docs, model), model).collect()]
    assert rows == [(i // 2, library.encode(t or ""), t or "") for i, t in enumerate(texts)]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, model), model).collect() == []
