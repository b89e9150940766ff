"""Byte-pair encoding of a corpus in which every distinct word is encoded once.

Texts are cut into words at places no token spans.  Documents are taken in
*chunks*; a chunk's file holds its distinct words once and the documents as
word numbers.  Only the distinct words are shuffled, by hash: all chunks'
equal words meet and are encoded once, and their ids return to the chunks,
where each document's ids are put together by position.  Decoding looks the
ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.segments import PATTERN, segments
from pitreport.llm.storage import each_row, load_batch, new_folder, packed, save_batch, spread, stored, unpacked
from pitreport.llm.words import pieces

CHUNK_BYTES = 1 << 24
SLICE_WORDS = 1 << 19
PART_WORDS = 1 << 15


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A file of token ranks from ``folder`` (default: the variable TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


@lru_cache(maxsize=2)
def ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=2)
def _encoder(file: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks(file), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(file: bytes) -> list[bytes]:
    """The bytes of each token id."""
    table = [b""] * (1 + max(ranks(file).values()))
    for token, rank in ranks(file).items():
        table[rank] = token
    return table


def encode_documents(docs: DataFrame, file: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the token ids of its whole text.

    ``file`` holds the token ranks.  Null texts are empty; nothing in a text
    counts as a special token.  Repeated rows each get a row.
    """
    folder = new_folder(docs.sparkSession, "chunk-words")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    chunks = stored(rows.mapInArrow(partial(_chunks, folder=folder), "chunk string, n_words long"), "word-chunks")
    slices = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // SLICE_WORDS
    words = spread(chunks.select("chunk"), 1).mapInArrow(partial(_words, slices=slices), "slice long, chunk string, words binary")
    encoded = words.repartition("slice").sortWithinPartitions("slice").mapInArrow(partial(_encode, file=file), "chunk string, slice long, ids binary")
    return encoded.repartition("chunk").sortWithinPartitions("chunk", "slice").mapInArrow(partial(_assemble, slices=slices), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, file: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``bytes``, the text in UTF-8."""
    return encoded.mapInArrow(partial(_decode, file=file), "doc_id long, ids array<int>, bytes binary")


def _chunks(batches, folder: str):
    docs, numbers, words, size = [], [], {}, 0
    for batch in pieces(batches, 1):
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = segments(text or "")
            docs.append(doc)
            numbers.append(np.array([words.setdefault(w, len(words)) for w in found], "<u4"))
            size += len(text or "")
            if size >= CHUNK_BYTES:
                yield _chunk(folder, docs, numbers, words)
                docs, numbers, words, size = [], [], {}, 0
    if docs:
        yield _chunk(folder, docs, numbers, words)


def _chunk(folder: str, docs: list, numbers: list[np.ndarray], words: dict[str, int]) -> pa.RecordBatch:
    sizes = np.array([len(x) for x in numbers], "<u4").tobytes()
    row = [docs], [sizes], [_planes(np.concatenate(numbers))], [list(words)]
    kinds = pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.string())
    path = save_batch(folder, pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], ["doc_ids", "sizes", "numbers", "words"]))
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(words)], pa.int64())], ["chunk", "n_words"])


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all lowest bytes first; the upper ones, mostly 0, then compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _strings(words: pa.Array):
    """``words`` as lists of Python strings, a part at a time, as they take several times the array's memory; one list at least."""
    for at in range(0, max(1, len(words)), PART_WORDS):
        yield words.slice(at, PART_WORDS).to_pylist()


def _by_slice(words: pa.Array, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``words`` by slice of their hashes and then by letters, which compresses well, and the sorted slices."""
    part = np.fromiter((zlib.crc32(w.encode()) for some in _strings(words) for w in some), np.int64, len(words)) * slices >> 32
    order = pc.sort_indices(words).to_numpy()
    order = order[np.argsort(part[order], kind="stable")]
    return order, part[order]


def _words(batches, slices: int):
    """A chunk's distinct words by hash, a row for each slice; a chunk without words sends one empty row."""
    for row in each_row(batches):
        words = load_batch(row["chunk"]).column("words").flatten()
        order, part = _by_slice(words, slices)
        words = words.take(pa.array(order))
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out = [{"slice": int(part[a]), "chunk": row["chunk"], "words": packed(words.slice(a, b - a))} for a, b in zip(first, [*first[1:], len(words)])]
        out = out or [{"slice": 0, "chunk": row["chunk"], "words": packed(words)}]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("slice", pa.int64()), ("chunk", pa.string()), ("words", pa.binary())]))


def _encode(batches, file: bytes):
    """The ids of one slice's words after another; rows arrive sorted by slice."""
    encode = _encoder(file).encode_ordinary
    schema = pa.schema([("chunk", pa.string()), ("slice", pa.int64()), ("ids", pa.binary())])
    for part, rows in groupby(each_row(batches), lambda row: row["slice"]):
        chunks, lists = zip(*((row["chunk"], unpacked(row["words"])) for row in rows))
        words = pa.concat_arrays(lists).dictionary_encode()
        ids = pa.concat_arrays([pa.array(map(encode, some), pa.list_(pa.int32())) for some in _strings(words.dictionary)])
        at = 0
        for chunk, own in zip(chunks, lists):
            found = ids.take(words.indices.slice(at, len(own)))
            cell = packed(pa.array([_planes(np.diff(found.offsets.to_numpy())), _planes(found.flatten().to_numpy())], pa.binary()))
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "slice": part, "ids": cell}], schema)
            at += len(own)


def _assemble(batches, slices: int):
    """The documents of one chunk after another; ids arrive sorted by chunk and slice."""
    for chunk, rows in groupby(each_row(batches), lambda row: row["chunk"]):
        sizes, ids = zip(*(map(_numbers, unpacked(row["ids"]).to_pylist()) for row in rows))
        in_order = pa.ListArray.from_arrays(np.cumsum([0, *np.concatenate(sizes)], dtype=np.int32), np.concatenate(ids).astype(np.int32))
        docs, sizes, numbers, words = load_batch(chunk).columns
        docs, numbers, sizes = docs.flatten(), _numbers(numbers[0].as_py()), np.frombuffer(sizes[0].as_py(), "<u4")
        encoded = in_order.take(pa.array(np.argsort(_by_slice(words.flatten(), slices)[0])))
        ids, starts = encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(np.int64)
        first, length = starts[:-1], np.diff(starts)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        doc = 0
        while doc < len(docs):  # about a million words at a time
            stop = max(doc + 1, int(np.searchsorted(ends, ends[doc] + (1 << 20), "right")) - 1)
            part = numbers[ends[doc] : ends[stop]]
            n = length[part]
            end = np.cumsum(n)
            at = np.arange(int(end[-1]) if len(end) else 0) + np.repeat(first[part] - (end - n), n)
            bounds = np.concatenate([[0], end])[ends[doc : stop + 1] - ends[doc]]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[at], pa.int32()))
            yield pa.RecordBatch.from_arrays([docs.slice(doc, stop - doc), lists], ["doc_id", "ids"])
            doc = stop


def _decode(batches, file: bytes):
    table = token_bytes(file)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [b"".join(map(table.__getitem__, ids)) for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])
