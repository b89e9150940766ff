"""Scoring documents by the corpus's own n-grams (stupid backoff).

A word after others is as likely as the n-gram is frequent among the
occurrences of the words before it; an n-gram that no other document has falls
back to one word less, at a discount, and at last to the word's own frequency.  Counts leave out the document that is
scored, else nothing would ever be unseen.

The count tables are partitioned by n-gram hash.  Documents are taken in
*chunks*, whose words stay in one file each.  Length by length, a chunk sends
its distinct n-grams to the tables once, with their numbers, and gets their
totals back.  An n-gram can only occur in another document if the two shorter
ones inside it do, so the others, most of the longer ones, are never sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.storage import each_row, load_batch, new_folder, save_batch, stored
from pitreport.llm.words import WHITESPACE, WordHasher, pieces, windows

DISCOUNT = 0.4
CHUNK_WORDS = 1 << 21
TABLE_WORDS = 1 << 21
_HASHER = WordHasher(WHITESPACE, fold_case=True)


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``log_score`` (summed natural logarithms) and ``mean_log_score``.

    ``order`` is the length of the longest n-grams, 1 at least.  Words are runs
    without blanks, A-Z compared as a-z.  The first words of a text are scored
    by as many words as stand before them.  A word that no other document has
    counts as often as the discount, besides the discount of each step back.  Texts without words, null
    ones included, score 0 with a null mean.  Repeated rows count as separate
    documents.
    """
    folder = new_folder(docs.sparkSession, "chunk-words")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    chunks = stored(rows.mapInArrow(partial(_chunks, folder=folder), "chunk string, n_words long"), "word-chunks")
    total = chunks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(0, int(total // TABLE_WORDS).bit_length())
    answers = _ask(chunks, bits)
    for _ in range(1, order):
        chunks = stored(answers.mapInArrow(partial(_answered, folder=folder), "chunk string"), "answered-chunks")
        answers = _ask(chunks, bits)
    scored = answers.mapInArrow(partial(_score, total=total), "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def _ask(chunks: DataFrame, bits: int) -> DataFrame:
    """The totals of every chunk's n-grams, one word longer than those it has totals of."""
    n = max(1, chunks.count())
    grams = chunks.select("chunk").repartition(n).mapInArrow(partial(_requests, bits=bits), "slice long, chunk string, n long, keys binary, counts binary")
    tables = grams.repartition("slice").sortWithinPartitions("slice").mapInArrow(partial(_totals, bits=bits), "chunk string, slice long, n long, totals binary")
    return tables.repartition(n, "chunk").sortWithinPartitions("chunk", "slice")


def _chunks(batches, folder: str):
    docs, sizes, words, n = [], [], [], 0
    for batch in pieces(batches, 1):
        hashes, bounds = _HASHER(batch.column(1))
        docs += batch.column(0).to_pylist()
        sizes.append(np.diff(bounds))
        words.append(hashes)
        n += len(hashes)
        if n >= CHUNK_WORDS:
            yield _chunk(folder, docs, np.concatenate(sizes), np.concatenate(words))
            docs, sizes, words, n = [], [], [], 0
    if docs:
        yield _chunk(folder, docs, np.concatenate(sizes), np.concatenate(words))


def _chunk(folder: str, docs: list, sizes: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    distinct, numbers, counts = np.unique(words, return_inverse=True, return_counts=True)
    common = np.argsort(-counts)  # small numbers for common words take less space
    rank = np.empty(len(common), np.int64)
    rank[common] = np.arange(len(common))
    binary = [pa.array([x], pa.binary()) for x in (sizes.astype("<i8").tobytes(), distinct[common].tobytes(), _pack(rank[numbers]))]
    path = save_batch(folder, pa.RecordBatch.from_arrays([pa.array([docs], pa.list_(pa.int64())), *binary], ["doc_ids", "sizes", "hashes", "numbers"]))
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(words)], pa.int64())], ["chunk", "n_words"])


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then their second ones, and so on."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(cell: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(cell, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _read(chunk: str) -> tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """A chunk's document ids and bounds, the words' hashes, and the totals known so far, by length."""
    row, totals = load_batch(chunk), []
    while "totals" in row.schema.names:
        last = row.to_pylist()[0]
        totals.insert(0, _unpack(last["totals"], last["n"]))
        row = load_batch(last["chunk"])
    sizes, hashes, numbers = (row.column(name)[0].as_py() for name in ("sizes", "hashes", "numbers"))
    bounds = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, "<i8"))])
    return row.column("doc_ids").flatten(), bounds, np.frombuffer(hashes, np.uint64)[_unpack(numbers, int(bounds[-1]))], totals


def _order(keys: np.ndarray) -> np.ndarray:
    """What sorts ``keys``, equal ones staying in order.

    Sorting the keys' upper bits with the places below them is several times
    faster than sorting places by key, and seldom not enough.
    """
    low = np.uint64(len(keys).bit_length())
    places = (keys >> low << low) | np.arange(len(keys), dtype=np.uint64)
    places.sort()
    places = (places & ((np.uint64(1) << low) - np.uint64(1))).view(np.int64)
    ranked = keys[places]
    return places if (ranked[1:] >= ranked[:-1]).all() else np.argsort(keys, kind="stable")


def _starts(ranked: np.ndarray) -> np.ndarray:
    """Whether a sorted key differs from the one before."""
    return np.concatenate([np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1]])


def _candidates(words: np.ndarray, bounds: np.ndarray, size: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first places of the n-grams that other documents may have, given how often they have the ones a word shorter."""
    keys, at = windows(words, bounds, size)
    if shorter is None:
        return keys, at
    may = (shorter[at] > 0) & (shorter[at + 1] > 0)
    return keys[may], at[may]


def _elsewhere(words: np.ndarray, bounds: np.ndarray, totals: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each length, how often the n-gram from each place on occurs outside its own document."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = None
    for size, sums in enumerate(totals, 1):
        keys, at = _candidates(words, bounds, size, found)
        order = _order(keys)
        new = _starts(keys[order])
        own = np.flatnonzero(new | _starts(doc[at[order]]))
        found = np.zeros(len(words), np.int64)
        found[at[order]] = sums[np.cumsum(new) - 1] - np.repeat(*[np.diff(own, append=len(keys))] * 2)
        yield found


def _requests(batches, bits: int):
    """A chunk's distinct n-grams with their counts, a row for each slice of the count tables."""
    for row in each_row(batches):
        _, bounds, words, totals = _read(row["chunk"])
        shorter = None
        for shorter in _elsewhere(words, bounds, totals):
            pass
        keys = np.sort(_candidates(words, bounds, len(totals) + 1, shorter)[0])
        first = np.flatnonzero(_starts(keys))
        keys, counts = keys[first], np.diff(first, append=len(keys))
        part = (keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)).astype(np.int64)
        first = np.flatnonzero(_starts(part)) if len(keys) else np.zeros(1, np.int64)  # a chunk without n-grams still gets an answer
        out = []
        for a, b in zip(first, np.append(first[1:], len(keys))):
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            out.append({"slice": int(part[a]) if len(part) else 0, "chunk": row["chunk"], "n": int(b - a), "keys": _pack(steps), "counts": _pack(counts[a:b])})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("slice", pa.int64()), ("chunk", pa.string()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _totals(batches, bits: int):
    """Answers of one slice of a count table after another; rows arrive sorted by slice."""
    for _, rows in groupby(each_row(batches), lambda row: row["slice"]):
        yield _answer(list(rows), bits)


def _answer(rows: list[dict], bits: int) -> pa.RecordBatch:
    keys = np.concatenate([np.cumsum(_unpack(r["keys"], r["n"]).view(np.uint64)) for r in rows]) << np.uint64(bits)  # a slice's keys start alike
    counts = np.concatenate([_unpack(r["counts"], r["n"]) for r in rows])
    order = _order(keys)
    new = _starts(keys[order])
    sums = np.add.reduceat(counts[order], np.flatnonzero(new)) if len(keys) else counts
    totals = np.empty(len(keys), np.int64)
    totals[order] = sums[np.cumsum(new) - 1]
    ends = np.cumsum([r["n"] for r in rows])
    out = [{"chunk": r["chunk"], "slice": r["slice"], "n": r["n"], "totals": _pack(part)} for r, part in zip(rows, np.split(totals, ends[:-1]))]
    return pa.RecordBatch.from_pylist(out, pa.schema([("chunk", pa.string()), ("slice", pa.int64()), ("n", pa.int64()), ("totals", pa.binary())]))


def _by_chunk(batches) -> Iterator[tuple[str, np.ndarray]]:
    """Each chunk with the totals of its n-grams; answers arrive sorted by chunk and slice."""
    for chunk, answers in groupby(each_row(batches), lambda row: row["chunk"]):
        yield chunk, np.concatenate([_unpack(answer["totals"], answer["n"]) for answer in answers])


def _answered(batches, folder: str):
    """Keep each chunk's totals in a file that names the chunk's file before."""
    for chunk, totals in _by_chunk(batches):
        path = save_batch(folder, pa.RecordBatch.from_pylist([{"chunk": chunk, "n": len(totals), "totals": _pack(totals)}]))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["chunk"])


def _score(batches, total: int):
    """Scores of one chunk after another."""
    for chunk, last in _by_chunk(batches):
        docs, bounds, words, totals = _read(chunk)
        scores = _log_scores(_elsewhere(words, bounds, [*totals, last]), bounds, total)
        yield pa.RecordBatch.from_arrays([docs, pa.array(np.diff(bounds)), pa.array(scores)], ["doc_id", "n_words", "log_score"])


def _log_scores(elsewhere: Iterator[np.ndarray], bounds: np.ndarray, total: int) -> np.ndarray:
    """Summed log scores of documents, given for each length how often other documents have the n-gram from each place on."""
    sizes = np.diff(bounds)
    before = next(elsewhere)
    score = np.log(np.where(before > 0, before, DISCOUNT) / np.repeat(np.maximum(total - sizes, 1), sizes))
    left = np.repeat(bounds[1:], sizes) - np.arange(len(score))
    for longer, together in enumerate(elsewhere, 1):
        seen = together > 0
        score[np.flatnonzero(~seen & (left > longer)) + longer] += np.log(DISCOUNT)
        at = np.flatnonzero(seen)
        score[at + longer] = np.log(together[at] / before[at])
        before = together
    sums = np.concatenate([[0.0], np.cumsum(score)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
