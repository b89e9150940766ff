"""Word hashes for whole Arrow columns of text.

The word-based operators compare words only for equality, so their tasks
work on 64-bit word hashes.  ``WordHasher`` hashes every word of a column in
a few numpy passes over the column's bytes: a word's hash is a polynomial
over its bytes, read off a running sum.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (chr(b).isascii() and chr(b).isalnum()))

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        steps = np.full(max(size, _BLOCK + 1), np.uint64(base))
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class WordHasher:
    """Hashes the words of texts; words are runs of bytes outside ``separators``.

    With ``fold_case``, A-Z count as a-z.  Bytes above 0x7F always belong to
    words, so words of any script stay whole.
    """

    def __init__(self, separators: bytes, fold_case: bool):
        code = np.arange(256, dtype=np.uint64)
        if fold_case:
            code[ord("A") : ord("Z") + 1] += np.uint64(32)
        self.value = mix((code + np.uint64(1)) * np.uint64(_BASE))
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin and end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        word = self.in_word[data]
        edge = np.empty(len(word) + 1, dtype=bool)
        edge[0], edge[-1] = True, True
        np.not_equal(word[1:], word[:-1], out=edge[1:-1])
        edge[offsets] = True
        at = np.flatnonzero(edge)
        inside = word[at[:-1]]
        starts, ends = at[:-1][inside], at[1:][inside]
        return self._hash(data, starts, ends), np.searchsorted(starts, offsets)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        inverse = pow(_BASE, -1, 1 << 64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
            lo, hi = int(starts[i]), int(ends[j - 1])
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(self.value[data[lo:hi]] * _power_table(_BASE, hi - lo)[: hi - lo], out=total[1:])
            s, e = starts[i:j] - lo, ends[i:j] - lo
            out[i:j] = (total[e] - total[s]) * _power_table(inverse, hi - lo)[s]
            i = j
        return mix(out)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` consecutive words from every position that has them in its text.

    Returns the hashes and their positions in ``words``.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + n]
    whole = np.ones(n, dtype=bool)
    for k in range(1, size):
        last = bounds[1:] - k
        whole[last[(last >= bounds[:-1]) & (last < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def pieces(batches: Iterable[pa.RecordBatch], text: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text, to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return np.ascontiguousarray(x).view(np.int64)
