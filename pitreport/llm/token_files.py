"""Token ids of a corpus in compact binary files.

Documents are encoded, put in the order of their ids and written as Huffman
codes fitted to the whole corpus.  A file holds the code lengths, then blocks
that decode on their own: document ids, token counts, bit offsets of every
512th token, code words.  An index names each block's file, place and first
token, so a reader can start at any token of the corpus.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitreport.llm.huffman import Codebook, code_lengths
from pitreport.llm.segments import in_order, segment_codes
from pitreport.llm.storage import file_system, new_file, spread, stored
from pitreport.llm.words import pieces

BLOCK_TOKENS = 1 << 20
#: So much text is encoded at a time, and each distinct word in it once.
ENCODED_BYTES = 1 << 23
MAGIC = b"TOKENS01"
NO_ID = -(1 << 63)
INDEX = "part int, block int, file string, offset long, size long, n_tokens long"


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, its token ids and ``end_id`` packed by ``pack_ids``.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file of the
    tokenizers library.  Special tokens in a text count as ordinary text; null
    texts are empty.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), "doc_id long, ids binary")


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write ``tokens`` in ascending order of ``doc_id`` (null first) under ``folder``; return the index with each block's first token."""
    counts = tokens.select("ids").mapInArrow(_count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 + max(counts.column(0).to_pylist(), default=0), np.int64)
    total[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    placed = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    index = stored(placed.mapInArrow(partial(_write, folder=folder, lengths=code_lengths(total)), INDEX), "token-index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    return index.withColumn("inside", inside).join(before, "part").select("*", (F.col("before") + F.col("inside")).alias("start")).drop("inside", "before")


def read_token_files(index: DataFrame) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (tokens before it) and ``ids``."""
    blocks = spread(stored(index.select("file", "offset", "size", "start"), "token-blocks"), 4)
    return blocks.mapInArrow(_read, "doc_id long, start long, ids binary")


def checksums(documents: DataFrame) -> DataFrame:
    """``documents`` with the number of ids and their CRC-32 in place of ``ids``."""
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


@lru_cache(maxsize=1)
def _tokenizers(text: str):
    """The tokenizer, and one that takes a whole text for one word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    both = Tokenizer.from_str(text), Tokenizer.from_str(text)
    for tokenizer in both:
        tokenizer.encode_special_tokens = True
        tokenizer.model._resize_cache(0)  # every word is encoded once, so remembering it costs more than it saves
    both[1].pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return both


def _encode(batches, tokenizer: str, end_id: int):
    (encoder, uncut), end = _tokenizers(tokenizer), struct.pack("<I", end_id)
    for batch in pieces(batches, 1, ENCODED_BYTES):
        distinct, codes, ends = segment_codes(batch.column(1))
        packed, lasts = in_order(*_encode_segments(encoder, uncut, distinct), codes, ends)
        ids = [pack_ids(packed[a:b].tobytes() + end) for a, b in zip([0, *lasts], lasts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


@lru_cache(maxsize=2)
def _token_sizes(encoder) -> np.ndarray:
    """How many bytes each token stands for; a byte-level token has one character per byte."""
    return np.array([len(encoder.id_to_token(i) or "") for i in range(encoder.get_vocab_size())], np.int64)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letters, numbers and marks of European scripts as 1, 2 and 3, and a new line as 4.

    Other white space, control characters, the apostrophe (it may split a word)
    and, as the last entry, all further characters are 0.
    """
    kinds = [{"L": 1, "N": 2, "M": 3, "P": 3, "S": 3}.get(category(chr(c))[0], 0) for c in range(0x530)]
    kinds[ord("'")], kinds[ord("\n")] = 0, 4
    return np.array([*kinds, 0], np.uint8)


def _encode_segments(encoder, uncut, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all segments, where each one's begin, and how many they are.

    Segments of a blank and known characters are cut into words here, where the
    kind of character changes, so that equal words are encoded once.
    """
    lengths = np.fromiter(map(len, segments), np.int64, len(segments))
    chars = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
    kinds = _kinds()[np.minimum(chars, 0x530)]
    kinds[1:][(chars[1:] == ord("\n")) & ((chars[:-1] == ord("\n")) | (chars[:-1] == ord(" ")))] = 0
    others = np.concatenate([[0], np.cumsum(kinds == 0)])[np.concatenate([[0], np.cumsum(lengths)])]
    simple = np.array([s[:1] == " " for s in segments], bool) & (np.diff(others) == 1) & (lengths > 1)

    inside = np.repeat(simple, lengths)
    chars, kinds = chars[inside], kinds[inside]
    after = np.append(kinds[1:], 0)[: len(kinds)]
    last = np.flatnonzero((kinds != 0) & (kinds != after))  # a blank belongs to the word after it
    bounds = np.append(0, np.cumsum(1 + (chars >= 0x80))[last]).astype(np.int32)
    text = "".join([s for s, x in zip(segments, simple.tolist()) if x]).encode()
    words = pa.StringArray.from_buffers(len(last), pa.py_buffer(bounds), pa.py_buffer(text)).dictionary_encode()
    found = _encode_words(encoder, uncut, words.dictionary.to_numpy(zero_copy_only=False).tolist())
    ids, ends = in_order(*found, words.indices.to_numpy(), np.flatnonzero(after[last] == 0) + 1)

    rest = [s for s, x in zip(segments, simple.tolist()) if not x]
    known = dict(_encode_others(encoder, rest))
    rest = [known[s] for s in rest]
    sizes = np.zeros(len(segments), np.int64)
    sizes[simple], sizes[~simple] = np.diff(ends, prepend=0), np.array([len(x) // 4 for x in rest], np.int64)
    starts = np.zeros(len(segments), np.int64)
    starts[simple], starts[~simple] = np.cumsum(sizes[simple]) - sizes[simple], len(ids) + np.cumsum(sizes[~simple]) - sizes[~simple]
    return np.concatenate([ids, np.frombuffer(b"".join(rest), "<u4")]), starts, sizes


def _encode_words(encoder, uncut, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all words, where each one's begin, and how many they are.

    Cutting a text into words takes the library longer than encoding them.  So
    many words are encoded as one, each after a blank or a new line.  If no
    token reaches over a word's borders, its ids are as if it stood alone.
    """
    ids, reached = _encode_together(uncut, [w if w[0] == " " else "\n" + w for w in words])
    size = np.array([len(w) if w.isascii() else len(w.encode()) for w in words], np.int64)
    end = np.cumsum(size + np.array([w[0] != " " for w in words], bool))
    start, stop = np.searchsorted(reached, end - size), np.searchsorted(reached, end)
    n = stop - start
    joined = np.flatnonzero((reached[start] != end - size) | (reached[stop] != end)).tolist()
    alone = [np.array(e.ids, "<u4") for e in encoder.encode_batch_fast([words[i] for i in joined], add_special_tokens=False)]
    n[joined] = [len(x) for x in alone]
    start[joined] = len(ids) + np.cumsum(n[joined]) - n[joined]
    return np.concatenate([ids, *alone]), start, n


def _encode_together(encoder, segments: list[str], together: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``segments``, ``together`` of them in one text, and how many bytes there are before each id and in all."""
    texts = ["".join(segments[at : at + together]) for at in range(0, len(segments), together)]
    ids = np.array([i for e in encoder.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], "<u4")
    return ids, np.append(0, np.cumsum(_token_sizes(encoder)[ids]))


def _encode_others(encoder, segments: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each segment with its ids.

    Segments that start with a blank and a word are encoded together, as no
    token spans two of them, and told apart by their sizes.
    """
    inner, single = [], []
    for s in segments:
        (inner if len(s) > 1 and s[0] == " " and not s[1].isspace() and not s[-1].isspace() else single).append(s)
    yield from ((s, np.array(e.ids, "<u4").tobytes()) for s, e in zip(single, encoder.encode_batch_fast(single, add_special_tokens=False)))
    ids, reached = _encode_together(encoder, inner)
    cuts = (4 * np.searchsorted(reached, np.cumsum([len(s.encode()) for s in inner]))).tolist()
    packed = ids.tobytes()
    yield from ((s, packed[a:b]) for s, a, b in zip(inner, [0, *cuts], cuts))


def pack_ids(ids: bytes) -> bytes:
    """Little-endian 32-bit numbers with all lower halves first: the upper ones, mostly 0, then compress to nothing."""
    halves = np.frombuffer(ids, "<u2").reshape(-1, 2)
    return halves.T.tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, "<u2").reshape(2, -1).T).view("<u4").ravel()


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [unpack_ids(x) for x in column.to_pylist()]


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            found = np.bincount(np.concatenate(_ids(batch.column(0).slice(at, 1000))))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["id", "n"])


def _blocks(batches):
    """Documents in order, in lists of about ``BLOCK_TOKENS`` tokens."""
    docs, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = batch.slice(at, 256)
            for doc, ids in zip(some.column(0).to_pylist(), _ids(some.column(1))):
                docs.append((NO_ID if doc is None else doc, ids))
                n += len(ids)
                if n >= BLOCK_TOKENS:
                    yield docs
                    docs, n = [], 0
    if docs:
        yield docs


def _write(batches, folder: str, lengths: np.ndarray):
    blocks = _blocks(batches)
    docs = next(blocks, None)
    if docs is None:
        return
    book, table, index = Codebook(lengths), zlib.compress(lengths.tobytes()), []
    with new_file(folder, ".tokens") as (file, out):
        out.write(MAGIC + struct.pack("<I", len(table)) + table)
        offset = len(MAGIC) + 4 + len(table)
        while docs:
            ids = np.concatenate([x for _, x in docs])
            words, lanes = book.encode(ids)
            data = b"".join([
                struct.pack("<QQQ", len(docs), len(lanes), len(words)),
                np.array([doc for doc, _ in docs], "<i8").tobytes(), np.array([len(x) for _, x in docs], "<u8").tobytes(),
                lanes.astype("<u8").tobytes(), words.astype("<u8").tobytes(),
            ])
            out.write(data)
            index.append({"part": TaskContext.get().partitionId(), "block": len(index), "file": file, "offset": offset, "size": len(data), "n_tokens": len(ids)})
            offset += len(data)
            docs = next(blocks, None)
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_pylist(index, pa.schema(list(zip(index[0], kinds))))


@lru_cache(maxsize=4)
def _codebook(table: bytes) -> Codebook:
    return Codebook(np.frombuffer(zlib.decompress(table), np.uint8))


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            store, path = file_system(row["file"])
            with store.open_input_file(path) as file:
                head = file.read_at(len(MAGIC) + 4, 0)
                book = _codebook(file.read_at(struct.unpack("<I", head[-4:])[0], len(head)))
                data = np.frombuffer(file.read_at(row["size"], row["offset"]), "<u8")
            n, lanes, _ = data[:3].astype(int)
            docs, sizes, rest = data[3 : 3 + n].view("<i8"), data[3 + n : 3 + 2 * n].astype(np.int64), data[3 + 2 * n :]
            ends = np.cumsum(sizes)
            ids = book.decode(rest[lanes:], rest[:lanes], int(ends[-1])).astype("<u4")
            columns = [
                pa.array(docs, pa.int64(), mask=docs == NO_ID), pa.array(row["start"] + ends - sizes, pa.int64()),
                pa.array([ids[b - s : b].tobytes() for b, s in zip(ends, sizes)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
