"""Token files: exact round trips through the code and the files."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitreport.llm import token_files
from pitreport.llm.huffman import Codebook, code_lengths
from pitreport.llm.segments import segments
from pitreport.llm.storage import new_folder

TEXTS = [None, "", " ", "a", "Don't  stop\n\n now \n\tx", "<|endoftext|> é😀    \x1f y", "trailing  ", "\n \n \nfoo \nbar", "x " * 3000, "a", "1 22  333'll 's"]


@pytest.mark.parametrize("n", [1, 2, 3, 700, 50_000])
def test_codes_round_trip(n):
    rng = np.random.default_rng(n)
    symbols = (n * rng.random(5000) ** 6).astype(int)
    counts = np.bincount(symbols, minlength=n)
    lengths = code_lengths(counts)
    assert (lengths > 0).tolist() == (counts > 0).tolist() and lengths.max() <= 18
    assert n == 1 or sum(2.0 ** -int(x) for x in lengths if x) == 1
    book = Codebook(lengths)
    assert (book.decode(*book.encode(symbols), len(symbols)) == symbols).all()


def test_lengths_are_limited():
    counts = np.array([int(1.7**i) for i in range(40)])
    assert code_lengths(counts, 7).max() == 7
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_segments_encode_alone():
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    rng = np.random.default_rng(0)
    made_up = ["".join(rng.choice(list(" \n\tab'1.é 　s"), 30)) for _ in range(3000)]
    for text in [t for t in TEXTS if t] + made_up:
        parts = segments(text)
        assert "".join(parts) == text
        assert sum((tokenizer.encode(p, add_special_tokens=False).ids for p in parts), []) == tokenizer.encode(text, add_special_tokens=False).ids


def test_equal_words_are_encoded_once(monkeypatch):
    """Made-up segments: most are cut into words first, the rest are encoded whole; all have the library's ids."""
    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoder, uncut = token_files._tokenizers(json)
    whole, others = [], token_files._encode_others
    monkeypatch.setattr(token_files, "_encode_others", lambda encoder, some: whole.extend(some) or others(encoder, some))
    words, encode_words = [], token_files._encode_words
    monkeypatch.setattr(token_files, "_encode_words", lambda encoder, uncut, some: words.extend(some) or encode_words(encoder, uncut, some))
    rng = np.random.default_rng(1)
    plain = sorted({" a" + "".join(rng.choice(list("aest19.,é£ßЖ%\u0301"), rng.integers(1, 12))) for _ in range(3000)})
    rest = [" don't", " x\n\ny", " \nx", "first", " 中文", " ", "", " a\x85b"]
    segments = [" house", " house,", " house.\nThe", *plain, *rest, " house\n"]
    ids, starts, sizes = token_files._encode_segments(encoder, uncut, segments)
    assert whole == rest and len(set(words)) == len(words)
    for text, start, size in zip(segments, starts, sizes, strict=True):
        assert ids[start : start + size].tolist() == encoder.encode(text, add_special_tokens=False).ids


def test_tokens_over_borders():
    """Words that the uncut text would join to their neighbours are encoded alone."""
    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoder, uncut = token_files._tokenizers(json)
    words = [" the", "\n", "house", "\u00a0", " \u00a0", " is"]
    ids, starts, sizes = token_files._encode_words(encoder, uncut, words)
    assert [ids[a : a + n].tolist() for a, n in zip(starts, sizes)] == [encoder.encode(w, add_special_tokens=False).ids for w in words]


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_files_round_trip(spark, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(json)
    tokenizer.encode_special_tokens = True
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (95, TEXTS[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    index = token_files.write_token_files(token_files.token_ids(docs, json, end_id=2), new_folder(spark, "token-files"))
    got = sorted(map(tuple, token_files.checksums(token_files.read_token_files(index)).collect()), key=lambda r: r[1])
    start = 0
    for (doc, text, _), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), got, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark):
    tokens = spark.createDataFrame([], "doc_id long, ids binary")
    assert token_files.read_token_files(token_files.write_token_files(tokens, new_folder(spark, "token-files"))).count() == 0
