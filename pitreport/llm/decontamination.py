"""Benchmark passages in training documents.

Every run of ``size`` words of a benchmark item (or the whole item, if it is
shorter) is looked up in all documents.  The item windows are collected into
a hash set that every task receives; a set beyond ``MAX_WINDOWS`` is scanned
slice by slice, so its size never decides what fits a task.  Words are runs
of digits, letters and other non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.storage import stored
from pitreport.llm.words import NOT_ALPHANUMERIC, WordHasher, pieces, signed, windows

MAX_WINDOWS = 250_000
FILTER_BITS = 24
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_HASHER = WordHasher(NOT_ALPHANUMERIC, fold_case=True)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` and ``items``.

    ``hits`` holds the word ranges [start, end) that lie inside benchmark
    windows, flattened; ``items`` the sorted ids, as text, of the items they
    come from.  Null texts have no words.  Items without words match nothing;
    an item without an id is found but not listed.  Repeated rows each get a
    row.  Other columns of either table are not read.
    """
    state = "doc_id long, n_words long, hits array<int>, items array<string>"
    found = docs.select(
        F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"), "text",
    )
    for windows_, last in _slices(benchmark, size):
        found = found.mapInArrow(partial(_add_hits, index=_Index(windows_), keep_text=not last), state + ("" if last else ", text string"))
        found = found if last else stored(found, "benchmark-hits")
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: str = "document") -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="document"`` drops every document with a hit; ``remove="span"``
    cuts out only the words inside benchmark windows, with what stands between
    them.  Columns and their types stay as they are; rows without hits, null
    texts included, stay unchanged.
    """
    for windows_, last in _slices(benchmark, size):
        docs = docs.mapInArrow(partial(_remove, index=_Index(windows_), text=docs.columns.index("text"), spans=remove == "span"), docs.schema)
        docs = docs if last else stored(docs, "decontaminated")
    return docs


def _slices(benchmark: DataFrame, size: int):
    """The distinct item windows in tables of bounded size, each with whether it is the last."""
    schema = "size int, window long, words array<long>, item string"
    rows = stored(benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(partial(_item_windows, size=size), schema).distinct(), "benchmark-windows")
    n = max(1, -(-rows.count() // MAX_WINDOWS))
    for k in range(n):
        yield rows.where(F.pmod("window", F.lit(n)) == k).toArrow(), k == n - 1


def _item_windows(batches, size: int):
    for batch in pieces(batches, 1):
        hashes, bounds = _HASHER(batch.column(1))
        out = []
        for item, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
            n = min(size, int(b - a))
            if n:
                found, at = windows(hashes[a:b], np.array([0, b - a]), n)
                out += [{"size": n, "window": w, "words": signed(hashes[a + i : a + i + n]).tolist(), "item": item} for w, i in zip(signed(found).tolist(), at)]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("size", pa.int32()), ("window", pa.int64()), ("words", pa.list_(pa.int64())), ("item", pa.string())]))


class _Index:
    """Item windows by their number of words, for lookups of many windows at once."""

    def __init__(self, rows: pa.Table):
        self.sizes = {}
        sizes = rows.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            part = rows.filter(pa.array(sizes == size)).sort_by("window")
            keys = part.column("window").to_numpy().view(np.uint64)
            order = np.argsort(keys, kind="stable")
            words = part.column("words").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, size)[order]
            items = [part.column("item")[int(i)].as_py() for i in order]
            keys, first = np.unique(keys[order], return_index=True)
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.sizes[size] = keys, np.append(first, len(items)), words[first], items, np.packbits(seen)

    def find(self, hashes: np.ndarray, bounds: np.ndarray):
        """Yields (position, number of words, item ids) of each window found."""
        for size, (keys, first, words, items, packed) in self.sizes.items():
            seen = np.unpackbits(packed).view(bool)
            found, at = windows(hashes, bounds, size)
            maybe = np.flatnonzero(seen[found >> np.uint64(64 - FILTER_BITS)])
            slot = np.minimum(np.searchsorted(keys, found[maybe]), len(keys) - 1)
            right = keys[slot] == found[maybe]
            at, slot = at[maybe[right]], slot[right]
            same = (hashes[at[:, None] + np.arange(size)] == words[slot]).all(1)
            for i, s in zip(at[same].tolist(), slot[same].tolist()):
                yield i, size, items[first[s] : first[s + 1]]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Word counts, and for each text with hits: its (start, end) word ranges and its items."""
        hashes, bounds = _HASHER(texts)
        found: dict[int, tuple[list, set]] = {}
        for i, size, items in self.find(hashes, bounds):
            row = int(np.searchsorted(bounds, i, "right")) - 1
            ranges, names = found.setdefault(row, ([], set()))
            start = i - int(bounds[row])
            ranges.append((start, start + size))
            names.update(x for x in items if x is not None)
        return np.diff(bounds), found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _add_hits(batches, index: _Index, keep_text: bool):
    for batch in pieces(batches, 4):
        n_words, found = index.scan(batch.column(4))
        hits, items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for row, (ranges, names) in found.items():
            before = list(zip(hits[row][::2], hits[row][1::2]))
            hits[row] = [x for pair in merged(before + ranges) for x in pair]
            items[row] = sorted(names.union(items[row]))
        columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns + [batch.column(4)] * keep_text, ["doc_id", "n_words", "hits", "items"] + ["text"] * keep_text)


def _remove(batches, index: _Index, text: int, spans: bool):
    for batch in pieces(batches, text):
        _, found = index.scan(batch.column(text))
        if not found:
            yield batch
        elif spans:
            texts = batch.column(text).to_pylist()
            for row, (ranges, _) in found.items():
                texts[row] = cut_words(texts[row], merged(ranges))
            yield batch.set_column(text, batch.schema.field(text), pa.array(texts, batch.schema.field(text).type))
        else:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[list(found)] = False
            yield batch.filter(pa.array(clean))


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``ranges`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]
