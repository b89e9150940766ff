"""Byte-pair encoding by distinct words, against the tokenizer library on whole texts."""

import pytest

from pitreport.llm import byte_pairs

# Texts made up for the test: white space of all kinds, several scripts, contractions, special-token strings.
TEXTS = [
    None, "", " ", "one", "one two  three\n\n four ", "  leading and trailing  ", "it's they'll 'tis 12 345 6,7", "κόσμε 漢字 テスト naïve 🙂🙂 🙂",
    "<|endoftext|> is text", "a\x00b \t c\r\nd", "same words same words same words", "x" * 5000 + " " + "ab " * 4000, "﻿mark",
]


@pytest.mark.parametrize("slice_words", [1 << 19, 3])
def test_ids_equal_whole_text_encoding(spark, monkeypatch, slice_words):
    monkeypatch.setattr(byte_pairs, "SLICE_WORDS", slice_words)
    file = byte_pairs.rank_file()
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(3, "one", "again"), (None, "one two", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, file), file).collect()
    whole = byte_pairs._encoder(file).encode_ordinary
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, list(r.ids), bytes(r.bytes)) for r in got), key=key) == sorted(((i, whole(t or ""), (t or "").encode()) for i, t, _ in rows), key=key)


def test_chunks_are_cut_by_size(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", 8)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(["a b c d e", "f", None])], ["doc_id", "text"])
    assert [b.column("n_words")[0].as_py() for b in byte_pairs._chunks([batch], str(tmp_path))] == [5, 1]


def test_empty_table(spark):
    file = byte_pairs.rank_file()
    assert byte_pairs.encode_documents(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0


def test_words_become_python_strings_a_part_at_a_time():
    import tracemalloc

    import pyarrow as pa

    words = pa.array([f"{i:0200d}" for i in range(200_000)])  # 40 MB of made-up words
    tracemalloc.start()
    try:
        order, part = byte_pairs._by_slice(words, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(order) == list(range(len(words))) and set(part) == set(range(5))
    assert peak < 30e6
