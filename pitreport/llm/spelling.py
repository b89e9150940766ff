"""Groups of spelling variants: words that differ by one letter from a far more common one.

All words form a trie whose edges are a table.  Every word is at home at the
nodes of its own letters.  There it may make one edit, which takes it to a
branch of other words, and from then on it has to match letter by letter: the
open states (word, position, node) are joined with the edge table, level by
level, until each has found a word or a dead end.  A branch with a single
word left is compared at once.

Near its root a trie branches so much that edits there would open very many
states.  So there is a second trie of the reversed words, and a word makes
edits only in its second half, seen from either side.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.llm.storage import stored
from pitreport.llm.words import pieces

FEWEST_LETTERS = 6
FEWEST_TIMES = 5
#: How much more common than a word its form must be.
MORE_COMMON = 5
#: One in so many words of a document loses a letter.
LOSSES = 199

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a") : ord("z") + 1] = True
#: The first byte of U+00C0 to U+00FF, in UTF-8; nothing else starts with it.
_ACCENTED = 0xC3


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Per word: its more common ``form``, the last such form (``root``), and how often and near what it occurs.

    Words are runs of the letters A to Z and U+00C0 to U+00FF in whole texts,
    A to Z in lower case, that have at least six letters and occur at least
    five times.  Null texts have none; repeated rows count again; other columns
    are left out.  To make variants where a corpus has few, one in 199 words of
    a document, chosen by a checksum, is read without one of its letters.
    """
    counts = docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_TIMES), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= MORE_COMMON * F.col("n"), F.col("best.near"))
    forms = words.join(best, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form.isNotNull(), -F.col("best.rank")).alias("form_n")
    )
    forms = stored(forms, "word-forms")
    roots = last_forms(forms.where(F.col("form").isNotNull()).select("word", "form"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends.  Every join doubles the steps taken."""
    reached = stored(links.select("word", F.col("form").alias("root")), "form-roots")
    while True:
        step = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of distinct words that differ by one inserted, deleted or replaced letter."""
    paths = stored(words.select("word").mapInArrow(_paths, "turned boolean, text string, at int, node long, letter string, child long, home boolean"), "word-paths")
    same = Window.partitionBy("node")
    edges = paths.groupBy("node", "letter", "child").agg(F.count("text").alias("below"), F.min("text").alias("other"))
    # A node with one word below is never reached: its branch ended further up.
    edges = edges.withColumn("at_node", F.sum("below").over(same)).where("at_node > 1").drop("at_node")
    edges = stored(edges.select("node", F.col("letter").alias("edge"), F.col("child").alias("to"), "below", "other"), "word-edges")

    home = paths.where("home").join(edges, "node").where(F.col("edge") != F.col("letter"))
    here, there = F.col("letter") != "", F.col("edge") != ""
    edits = [
        F.when(here & there, F.col("at") + 1),  # replace
        F.when(there, F.col("at")),  # insert
        F.when(here & (_letter("text", F.col("at") + 1) == F.col("edge")), F.col("at") + 2),  # delete
    ]
    moved = home.select("turned", "text", F.explode(F.array_compact(F.array(*edits))).alias("at"), (F.col("at") + 1).alias("depth"), "to", "below", "other")
    found = []
    while True:
        states = stored(moved.where((F.col("below") > 1) | (_rest("text", "at") == _rest("other", "depth"))), "word-states")
        found.append(states.where("below = 1").select("turned", "text", "other"))
        states = states.where("below > 1")
        if states.isEmpty():
            break
        on = [F.col("to") == F.col("node"), _letter("text", F.col("at")) == F.col("edge")]
        moved = states.select("turned", "text", "at", "depth", "to").join(edges.withColumnRenamed("to", "next"), on).select(
            "turned", "text", (F.col("at") + 1).alias("at"), (F.col("depth") + 1).alias("depth"), F.col("next").alias("to"), "below", "other"
        )
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    forward = [F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "other")]
    return pairs.select(forward[0].alias("word"), forward[1].alias("near")).where(F.levenshtein("word", "near") == 1).distinct()


def _letter(text: str, at: Column) -> Column:
    return F.substring(F.col(text), at + 1, F.lit(1))


def _rest(text: str, at: str) -> Column:
    return F.substring(F.col(text), F.col(at) + 1, F.length(text))


def _paths(batches):
    """The second half of every word's way through both tries, and one node more, where longer words meet it."""
    for batch in batches:
        for part in range(0, batch.num_rows, 2000):
            rows = []
            for word in batch.column(0).slice(part, 2000).to_pylist():
                for turned in (False, True):
                    text = word[::-1] if turned else word
                    home, first = (len(text) - 1) // 2, (len(text) - 2) // 2
                    path = xxhash.xxh3_64(text[:first].encode(), seed=turned)
                    node = path.intdigest()
                    for at in range(first, len(text) + 1):
                        letter = text[at : at + 1]
                        path.update(letter.encode() or b"\0")
                        child = path.intdigest()
                        rows.append((turned, text, at, node, letter, child, at >= home))
                        node = child
            kinds = [pa.bool_(), pa.string(), pa.int32(), pa.uint64(), pa.string(), pa.uint64(), pa.bool_()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            for k in (3, 5):
                columns[k] = columns[k].view(pa.int64())
            yield pa.RecordBatch.from_arrays(columns, ["turned", "text", "at", "node", "letter", "child", "home"])


def _count_words(batches):
    """How often each word of at least six letters occurs, summed up by batch."""
    for batch in pieces(batches, 1):
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if offsets[0] == offsets[-1]:
            continue
        data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        offsets = offsets - offsets[0]
        letter = _LETTER[data] | (data == _ACCENTED)
        letter[1:] |= data[:-1] == _ACCENTED
        edge = np.diff(letter, prepend=False, append=False)
        edge[offsets[(offsets > 0) & (offsets < len(data))]] |= True
        at = np.flatnonzero(edge)
        inside = letter[at[:-1]]
        starts, ends = at[:-1][inside], at[1:][inside]
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = before[ends] - before[starts] >= FEWEST_LETTERS
        starts, ends = starts[long], ends[long]
        if not len(starts):
            continue
        stops = np.cumsum(ends - starts)
        chosen = np.arange(stops[-1]) + np.repeat(starts - (stops - (ends - starts)), ends - starts)
        runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.concatenate([[0], stops])), pa.py_buffer(data[chosen])).dictionary_encode()
        words, codes = runs.dictionary.to_pylist(), runs.indices.to_numpy()
        sums = _checksums(words, codes, batch.column(0).to_pylist(), np.searchsorted(offsets, starts, "right") - 1)
        loses = sums % LOSSES == 0
        whole = np.bincount(codes[~loses], minlength=len(words))
        counts = Counter()
        for code, total in zip(codes[loses].tolist(), sums[loses].tolist()):
            word = words[code]
            cut = total % len(word)
            counts[word[:cut] + word[cut + 1 :]] += 1
        used = np.flatnonzero(whole)
        shorter = [w for w in counts if len(w) >= FEWEST_LETTERS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in used] + shorter, pa.string()), pa.array(whole[used].tolist() + [counts[w] for w in shorter], pa.int64())], ["word", "n"]
        )


def _checksums(words: list[str], codes: np.ndarray, ids: list, docs: np.ndarray) -> np.ndarray:
    """Per occurrence: the crc32 of ``<id>:<word>``, put together from those of ids and words.

    The checksum of a joined text is that of its end, combined with that of its
    beginning moved on by the end's length.
    """
    own = np.array([zlib.crc32(w.encode()) for w in words], np.uint32)
    size = np.array([len(w.encode()) for w in words])
    starts = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    sizes, which = np.unique(size, return_inverse=True)
    moved = np.zeros((len(sizes), len(ids)), np.uint32)
    for row, length in zip(moved, sizes.tolist()):
        for bit, effect in enumerate(_moved_bits(length)):
            row ^= (starts >> np.uint32(bit) & np.uint32(1)) * np.uint32(effect)
    return moved[which[codes], docs] ^ own[codes]


@lru_cache(maxsize=1 << 12)
def _moved_bits(length: int) -> list[int]:
    """What each bit of a checksum turns into after ``length`` more bytes."""
    zeros = bytes(length)
    return [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
