"""Cutting texts where byte-level tokenizers never join.

The split pattern of these tokenizers starts a new token at a blank that
stands between two other characters that aren't white space.  So a text can
be cut there, each distinct piece encoded once, and the ids put together.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_plain = re.compile(" ?[^ ]+").findall
_run_of_blanks = re.compile(r" (?:\s|\Z)").search
# White space as Python's \s sees it, for Arrow's regular expressions.
_BLANK_BEFORE_SPACE = r" (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|\z)"
_cut = re.compile(r"(?<=\S)(?= \S)").split


def segments(text: str) -> list[str]:
    """Pieces of ``text``, in order and without loss, that are encoded independently of each other."""
    if not text:
        return []
    return _cut(text) if _run_of_blanks(text) else _plain(text)


def segment_codes(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The segments of all texts as numbers: the distinct ones, each segment's place among them, and where each text's segments end.

    Only distinct segments become Python strings.  Null texts have none.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    irregular = pc.match_substring_regex(texts, _BLANK_BEFORE_SPACE)
    # Between single blanks the words are the segments, each but the first with its blank.
    words = pc.split_pattern(pc.if_else(irregular, "", texts), " ")
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(counts) - counts
    coded = pc.list_flatten(words).dictionary_encode()
    distinct = [" " + word for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    place = {}
    codes[first] = [place.setdefault(distinct[code][1:], len(distinct) + len(place)) for code in codes[first].tolist()]
    rows = np.flatnonzero(irregular.to_numpy(zero_copy_only=False))
    if len(rows):
        known = {s: i for i, s in enumerate(distinct)}
        cut = [segments(text) for text in texts.take(pa.array(rows)).to_pylist()]
        others = [np.array([known[s] if s in known else place.setdefault(s, len(distinct) + len(place)) for s in parts], np.int64) for parts in cut]
        # An irregular text has so far counted as one empty word.
        pieces, done = [], 0
        for row, part in zip(rows, others):
            pieces += [codes[done : first[row]], part]
            done = first[row] + 1
            counts[row] = len(part)
        codes = np.concatenate([*pieces, codes[done:]])
    distinct += place
    used = np.bincount(codes, minlength=len(distinct)) > 0
    return [s for s, u in zip(distinct, used.tolist()) if u], (np.cumsum(used) - 1)[codes], np.cumsum(counts)


def in_order(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The ids of all texts in one array, and where each text's ids end in it.

    ``codes`` and ``ends`` are as from ``segment_codes``; the ids of segment i
    are the ``sizes[i]`` ones from ``starts[i]`` on.
    """
    n = sizes[codes]
    after = np.cumsum(n)
    at = np.repeat(starts[codes] - (after - n), n)
    at += np.arange(len(at))
    return ids[at], np.concatenate([[0], after])[ends].tolist()
