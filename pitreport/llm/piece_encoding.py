"""Encoding texts with a SentencePiece BPE model, without replaying its merges.

The merges of a whole text take many passes.  Its final pieces can be found
from left to right instead: they are right exactly when every two neighbours
are what their own joined text would be merged into.  So the longest piece is
looked up at every position, each piece is tried next to the one before it,
shorter pieces follow where two don't fit, and a position from which nothing
fits is marked so that it is never tried again.  All distinct words of a batch
take these steps together, as columns.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.segments import in_order, segment_codes
from pitreport.llm.words import pieces

BLANK = "▁"
#: Stands after every word; no piece holds it.
BORDER = "\uffff"
#: So much text is encoded at a time, and each distinct word in it once; more would save time, but take more memory.
ENCODED_BYTES = 1 << 21
#: Longer words are encoded one by one.
LONGEST_WORD = 64
#: How many pairs of neighbours a task remembers.
MOST_PAIRS = 1 << 20
NEVER = float("-inf")


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model from ``folder`` (default: the variable TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class Lookup:
    """Numbers by key, for whole columns of keys from 0 on."""

    def __init__(self, bits: int = 12):
        self.bits, self.used = bits, 0
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free place where it belongs."""
        at = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)
        there = self.keys[at]
        other = np.flatnonzero((there != keys) & (there >= 0))
        while len(other):
            at[other] = (at[other] + 1) & (len(self.keys) - 1)
            there = self.keys[at[other]]
            other = other[(there != keys[other]) & (there >= 0)]
        return at

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are new."""
        self.used += len(keys)
        if 2 * self.used > len(self.keys):
            old = self.keys >= 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self.__init__((4 * self.used).bit_length())
            self.used = len(keys)
        while len(keys):
            at = self.places(keys)
            self.keys[at] = keys  # of several keys for one place, one stays
            stays = self.keys[at] == keys
            self.values[at[stays]] = values[stays]
            keys, values = keys[~stays], values[~stays]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 if there is none."""
        at = self.places(keys)
        return np.where(self.keys[at] == keys, self.values[at], -1)


class PieceEncoder:
    """The pieces of one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.processor = p = _processor(model)
        special = (p.is_control, p.is_unknown, p.is_byte, p.is_unused)
        ids = {p.id_to_piece(i): i for i in range(len(p)) if not any(test(i) for test in special)}
        self.scores = {piece: p.get_score(i) for piece, i in ids.items()}
        self.spelt = [_code(p.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        # Pieces are numbered; for each number: its text, its size, what to try when it doesn't fit, and its id.
        self.numbers, self.texts, self.sizes, self.shorter, self.codes = {}, [], [], [], []
        for piece in sorted(ids, key=len):
            if self.merged(piece) == [piece]:  # others can't occur, as their own letters are never merged into them
                prefix = next((piece[:k] for k in range(len(piece) - 1, 1, -1) if piece[:k] in self.numbers), piece[0])
                self.add(piece, self.number(prefix) if len(piece) > 1 else None, _code(ids[piece]))
        for byte in range(128):  # so that new lines and the like are found as pieces, too
            self.number(chr(byte))
        # The beginnings of pieces are numbered too: one and the next character lead to a longer one.
        begun = {"": 0}
        for piece in self.texts:
            for size in range(1, len(piece) + 1):
                begun.setdefault(piece[:size], len(begun))
        self.longer = Lookup()
        self.longer.add(np.array([begun[x[:-1]] << 21 | ord(x[-1]) for x in begun if x]), np.arange(1, len(begun)))
        self.whole = np.array([self.numbers.get(x, -1) for x in begun])
        self.columns = np.array(self.sizes), np.array([-1 if x is None else x for x in self.shorter]), np.frombuffer(b"".join(self.codes), np.int32)
        # Words can be encoded one by one if blanks are marked and no piece reaches over one between them.
        self.splits = " " not in p.normalize("a b") and not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.texts)
        self.fits: dict[int, bool] = {}
        self.pairs = Lookup()

    def add(self, piece: str, shorter: int | None, code: bytes) -> int:
        self.numbers[piece] = number = len(self.texts)
        self.texts.append(piece)
        self.sizes.append(len(piece))
        self.shorter.append(shorter)
        self.codes.append(code)
        return number

    def number(self, character: str) -> int:
        """The number of a piece; a character without a piece is spelt in bytes."""
        found = self.numbers.get(character)
        return self.add(character, None, b"".join([self.spelt[b] for b in character.encode()])) if found is None else found

    def fit(self, left: int, right: int) -> bool:
        """Whether two neighbours are what their joined text is merged into."""
        texts = [self.texts[left], self.texts[right]]
        return self.merged("".join(texts)) == texts

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, best-scored pair first and leftmost of equals; for short texts."""
        score = self.scores.get
        parts = list(text)
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def fit_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fit`` for columns of neighbours; each pair is tried once and remembered."""
        keys = left.astype(np.int64) << 21 | right
        found = self.pairs.get(keys)
        new = np.unique(keys[found < 0])
        if len(new):
            self.pairs.add(new, np.array([self.fit(key >> 21, key & 0x1FFFFF) for key in new.tolist()], np.int32))
            found = self.pairs.get(keys)
        return found > 0

    def longest(self, characters: np.ndarray) -> np.ndarray:
        """The number of the longest piece from each character on; -1 if there is none.  The last character is a border."""
        found = np.full(len(characters), -1, np.int32)
        at, begun, size = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0
        while len(at):
            begun = self.longer.get(begun << 21 | characters[at + size])
            at, begun, size = at[begun >= 0], begun[begun >= 0].astype(np.int64), size + 1
            piece = self.whole[begun]
            found[at[piece >= 0]] = piece[piece >= 0]
        return found

    def split_all(self, longest: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece from each character on, -1 inside pieces, for the words that begin ``at`` these places and end at a border."""
        sizes, shorter, _ = self.columns
        chosen, before = np.full((2, len(longest)), -1, np.int32)
        failed = np.zeros(len(longest), bool)
        last, piece = before[at], longest[at]
        while len(at):
            end = at + sizes[piece]
            fits = ~failed[end]
            tried = np.flatnonzero(fits & (last >= 0))
            fits[tried] = self.fit_all(last[tried], piece[tried])
            chosen[at[fits]] = before[end[fits]] = piece[fits]
            piece = shorter[piece]
            back = ~fits & (piece < 0)
            failed[at[back]] = True
            at = np.where(fits, end, np.where(back, at - sizes[last], at))
            chosen[at[back]] = -1
            piece = np.where(fits | back, longest[at], piece)
            at, piece = at[piece >= 0], piece[piece >= 0]
            last = before[at]
        return chosen

    def split(self, text: str, longest: list[int]) -> list[int]:
        """The numbers of the pieces of ``text``."""
        size, sizes, shorter, fits = len(text), self.sizes, self.shorter, self.fits
        if len(fits) > MOST_PAIRS:
            fits.clear()
        failed = bytearray(size + 1)
        found, last, at = [], None, 0
        while at < size:
            piece = longest[at]
            if piece < 0:
                piece = self.number(text[at])
            while piece is not None:
                if not failed[at + sizes[piece]]:
                    if last is None:
                        break
                    pair = last << 21 | piece
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.fit(last, piece)
                    if fit:
                        break
                piece = shorter[piece]
            if piece is not None:
                found.append(piece)
                at += sizes[piece]
            else:
                failed[at] = 1
                at -= sizes[found.pop()]
            last = found[-1] if found else None
        return found

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, where each one's begin, and how many they are."""
        if self.pairs.used > MOST_PAIRS:
            self.pairs = Lookup()
        lengths = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        longest = self.longest(np.frombuffer("".join([word + BORDER for word in words]).encode("utf-32-le"), "<u4").astype(np.int64))
        unknown = np.append(0, np.cumsum(longest < 0))
        plain = (lengths <= LONGEST_WORD) & (unknown[ends] == unknown[begins])
        chosen = self.split_all(longest, begins[plain & (lengths > 0)])
        before = np.append(0, np.cumsum(chosen >= 0))
        starts, sizes = before[begins], before[ends] - before[begins]
        ids = [self.columns[2][chosen[chosen >= 0]]]
        n = len(ids[0])
        for i in np.flatnonzero(~plain).tolist():
            found = self.split(words[i], longest[begins[i] : ends[i]].tolist())
            ids.append(np.frombuffer(b"".join(map(self.codes.__getitem__, found)), np.int32))
            starts[i], sizes[i] = n, len(ids[-1])
            n += len(ids[-1])
        return np.concatenate(ids), starts, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, as 32-bit numbers."""
        texts = [self.processor.normalize(text) for text in texts]
        if self.splits:
            words, codes, ends = segment_codes(pa.array([text.replace(BLANK, " ") for text in texts], pa.string()))
            words = [word.replace(" ", BLANK) for word in words]
        else:
            words, codes, ends = texts, np.arange(len(texts)), np.arange(len(texts)) + 1
        ids, ends = in_order(*self.encode_words(words), codes, ends)
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]


def _code(piece_id: int) -> bytes:
    return np.int32(piece_id).tobytes()


@lru_cache(maxsize=1)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the token ids of its whole text without begin and end.

    ``model`` holds a SentencePiece BPE model with byte fallback.  Null texts
    are empty and give no ids; repeated rows each get a row; other columns
    are left out.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_encode, model=model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``decoded``, the text that the ids stand for."""
    return encoded.mapInArrow(partial(_decode, model=model), "doc_id long, ids array<int>, decoded string")


def _encode(batches, model: bytes):
    encode = _encoder(model).encode
    for batch in pieces(batches, 1, ENCODED_BYTES):
        ids = encode([text or "" for text in batch.column(1).to_pylist()])
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])


def _decode(batches, model: bytes):
    decode = _processor(model).decode
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids, sizes = part.column(1).flatten().to_numpy().tolist(), part.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes).tolist()
            texts = pa.array([decode(ids[a:b]) if a < b else "" for a, b in zip([0, *ends], ends)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "decoded"])
