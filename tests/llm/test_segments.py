"""Cutting texts into segments, text by text and for whole columns."""

from __future__ import annotations

import random

import pyarrow as pa

from pitreport.llm.segments import segment_codes, segments


def test_columns_are_cut_like_single_texts():
    """Made-up texts of words, marks and all kinds of white space."""
    dice = random.Random(3)
    parts = ["a", "été", "don't", "12", "!?", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", " ", "　", "😀"]
    texts = ["", None, " ", "  a", "a "] + ["".join(dice.choices(parts, k=dice.randrange(12))) for _ in range(3000)] + ["x y" * 50_000]
    for column in (pa.array(texts), pa.array(texts).slice(2, 900), pa.array(texts[:2]), pa.array([], pa.string())):
        distinct, codes, ends = segment_codes(column)
        assert len(set(distinct)) == len(distinct)
        start = 0
        for text, end in zip(column.to_pylist(), ends.tolist(), strict=True):
            assert [distinct[i] for i in codes[start:end] if distinct[i]] == segments(text or "")
            start = end
