"""Canonical, length-limited Huffman codes over arrays of numbers.

Encoding and decoding are array operations.  A code stream carries the bit
offset of every ``LANE``-th symbol; decoding walks all lanes side by side,
one table lookup per step.
"""

from __future__ import annotations

import numpy as np

LONGEST = 18
LANE = 512


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each symbol (0: unused), the best for ``counts`` with none over ``longest`` bits."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(float)
    merged, own = weight, [np.ones(len(weight), dtype=bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weight, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        own.append(rank < len(weight))
    take, rank_lengths = 2 * len(weight) - 2, np.zeros(len(weight), np.uint8)
    for level in reversed(own):
        symbols = int(np.count_nonzero(level[:take]))
        rank_lengths[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[order] = rank_lengths
    return lengths


class Codebook:
    """The canonical code with given lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.longest = int(lengths.max(initial=1))
        span = np.uint64(1) << (np.uint64(self.longest) - self.lengths[order])
        first = np.concatenate([[0], np.cumsum(span)[:-1]]).astype(np.uint64) if len(order) else span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (np.uint64(self.longest) - self.lengths[order])
        self.symbols = np.zeros(1 << self.longest, np.uint32)
        self.symbols[: int(span.sum())] = np.repeat(order, span.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """64-bit words of the code stream, and the bit offset of each lane."""
        if not len(symbols):
            return np.zeros(1, np.uint64), np.zeros(0, np.uint64)
        size, code = self.lengths[symbols], self.codes[symbols]
        end = np.cumsum(size)
        start = end - size
        word, room = (start >> np.uint64(6)).astype(np.int64), np.uint64(64) - (start & np.uint64(63))
        over = size > room
        head = np.where(over, code >> np.where(over, size - room, 0).astype(np.uint64), code << np.where(over, 0, room - size).astype(np.uint64))
        out = np.zeros(int(end[-1] >> np.uint64(6)) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(head, first)
        out[word[over] + 1] |= code[over] << (np.uint64(64) - (size[over] - room[over]))
        return out, start[::LANE]

    def decode(self, words: np.ndarray, lanes: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a code stream."""
        out = np.zeros((len(lanes), LANE), np.uint32)
        at = lanes.astype(np.uint64)
        last = len(words) - 2
        for step in range(min(n, LANE)):
            word, bit = np.minimum(at >> np.uint64(6), last).astype(np.int64), at & np.uint64(63)
            view = (words[word] << bit) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit))
            found = self.symbols[view >> np.uint64(64 - self.longest)]
            out[:, step] = found
            at = at + self.lengths[found]
        return out.ravel()[:n]
