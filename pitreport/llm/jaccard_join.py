"""Groups of documents that share most of their word n-grams (exact Jaccard join).

Every pair of documents whose shingle sets are similar enough is linked, and
linked documents form a component.  No link is lost:

1. Documents with equal sets count as one.
2. Shingles are ordered from rare to common, by the number of distinct sets
   that have them.  These numbers come from a count table partitioned by
   hash, which the documents ask in compressed chunks.  Two similar sets share
   so many shingles that the rarest common ones are among the rarest few of
   both.  Sets connected by such shingles form a *family*.  A passage that
   many documents quote is common, so it connects none that have text of their
   own; sets that share too few rare shingles with all others are left out,
   and shingles that only one set has never leave its task.
3. Each family is joined by a *signature tree*: sets are ordered by size,
   every node holds the OR of its sets' token bitmaps and their size range,
   and a traversal of node pairs from the root down drops each pair whose
   largest possible overlap is too small.  Remaining pairs are compared
   exactly, except where links already connect them.
4. Families beyond a task's bound are cut into chunks that share two pivots;
   if links leave them in several components, all pairs of chunks are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.storage import each_row, load_batch, new_folder, packed, save_batch, spread, stored, unpacked
from pitreport.llm.words import WHITESPACE, WordHasher, mix, pieces, signed, windows
from pitreport.operators.graph import component_roots
from pitreport.operators.sizing import broadcast_if_small

UNIT_SETS = 2048
UNIT_SHINGLES = 1 << 21
FAN_OUT = 4
CHUNK_BYTES = 1 << 22
TABLE_SHINGLES = 1 << 20
FEWEST_SHARED = 4


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs without blanks, A-Z compared as a-z.  A document's set holds
    its distinct runs of ``words`` words; a shorter document is one shingle.
    Two documents link when the intersection is at least ``percent`` % of the
    union.  ``component_id`` is the smallest id reachable by links.

    Texts that are null or without words have no shingles and link with
    nothing.  Repeated rows each get a row; rows with one id count as one
    document.  A null id links with nothing and stays null.  Only the two
    named columns are read.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    folder = new_folder(docs.sparkSession, "shingled-texts")
    keyed = stored(
        own.mapInArrow(partial(_summaries, words=words, folder=folder), "id long, n_shingles long, set_a long, set_b long, chunk string, place int"),
        "shingle-sets",
    )
    same = ["n_shingles", "set_a", "set_b"]
    first = F.min(F.struct("id", "chunk", "place")).alias("first")
    sets = stored(
        keyed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(first).select(*same, F.col("first.id").alias("rep"), "first.chunk", "first.place"),
        "distinct-sets",
    )
    links = _links(own, sets, words, percent)
    roots = component_roots(links)
    labels = sets.join(roots, sets["rep"] == roots["node"], "left").select(*same, F.coalesce("root", "rep").alias("root"))
    return (
        keyed.select("id", *same)
        .join(labels, same, "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that ``similar_documents`` groups with a smaller ``doc_id``.

    Rows with null ids and rows without words stay, and so do rows repeated
    with the id that stays.
    """
    found = similar_documents(docs, words, percent)
    repeats = stored(found.where("component_id < doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(docs.columns)


def _links(own: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough (a, b) links between distinct sets to connect each component."""
    members = component_roots(_meetings(_rare_shingles(sets, words, percent), percent)).select(F.col("node").alias("rep"), F.col("root").alias("family"))
    members = stored(members.join(sets.select("rep", "n_shingles"), "rep"), "families")
    families = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / UNIT_SETS, F.sum("n_shingles") / UNIT_SHINGLES)).cast("int").alias("chunks"), F.max("rep").alias("last")
    )
    members = members.join(families, "family").withColumn("chunk", F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int"))
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)

    pivot = F.col("rep").isin(F.col("family"), F.col("last"))
    units = members.select("rep", "family", F.explode(F.when(pivot, all_chunks).otherwise(F.array("chunk"))).alias("unit"), F.col("rep").alias("root"))
    links = stored(_join_units(units, own, words, percent), "links")
    large = members.where("chunks > 1")
    if large.isEmpty():
        return links

    roots = component_roots(links).select(F.col("node").alias("rep"), "root")
    large = large.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    mixed = large.groupBy("family").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("family")
    pairs = large.join(mixed, "family").withColumn("other", F.explode(all_chunks)).where("other != chunk")
    unit = (F.least("chunk", "other") * F.col("chunks") + F.greatest("chunk", "other")).alias("unit")
    return links.union(_join_units(pairs.select("rep", "family", unit, "root"), own, words, percent))


def _rare_shingles(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``rep``, ``n_shingles`` and ``keys``, the rarest shingles that other sets have too, of every set with enough of them."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = int(total // TABLE_SHINGLES).bit_length()
    chunks = stored(sets.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "rep"))).alias("members")), "set-chunks")
    asked = spread(chunks, 1).mapInArrow(partial(_questions, words=words, bits=bits), "slice int, chunk string, keys binary, counts binary")
    answers = asked.repartition(1 << bits, "slice").sortWithinPartitions("slice").mapInArrow(_answers, "chunk string, slice int, levels binary")
    by_chunk = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("slice", "levels"))).alias("answers"))
    rare = spread(stored(chunks.join(by_chunk, "chunk"), "shingle-levels"), 1).mapInArrow(
        partial(_rare_keys, words=words, bits=bits, percent=percent), "rep long, n_shingles long, keys array<long>"
    )
    return stored(rare, "rare-shingles")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """(rep, lo) links that put all similar sets into one family.

    A set without enough shared shingles for any partner is left out.  Where
    only two sets have a shingle, they must have enough such shingles, or
    another one that more sets have, which links them as well.
    """
    partner = F.floor(F.col("n_shingles") * percent / 100)
    needs = (F.floor(partner * percent / 2000) + least_shared(0, percent)).alias("needs")
    postings = sets.select("rep", needs, F.explode("keys").alias("key")).repartition("key")
    repeated = postings.groupBy("key").count().where("count > 1").select("key")
    shared = stored(postings.join(repeated, "key"), "shared-shingles")
    able = shared.groupBy("rep").agg(F.count(F.lit(1)).alias("n"), F.max("needs").alias("needs")).where("n >= needs").select("rep")
    shared = shared.join(able, "rep")
    blocks = shared.groupBy("key").agg(F.min("rep").alias("lo"), F.max("rep").alias("hi"), F.count(F.lit(1)).alias("n"), F.max("needs").alias("least")).where("lo < hi")
    pairs = blocks.where("n = 2").groupBy(F.col("hi").alias("rep"), "lo").agg(F.count(F.lit(1)).alias("n"), F.max("least").alias("least"))
    groups = shared.join(blocks.where("n > 2").select("key", "lo"), "key").where("rep > lo")
    return pairs.where("n >= least").select("rep", "lo").union(groups.select("rep", "lo"))


def _join_units(units: DataFrame, own: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside each (family, unit), between documents whose ``root`` differs."""
    wanted = units.groupBy(F.col("rep").alias("id")).agg(F.collect_list(F.struct("family", "unit", "root")).alias("units"))
    rows = own.join(broadcast_if_small(stored(wanted, "join-units")), "id").mapInArrow(
        partial(_contents, words=words), "family long, unit int, root long, rep long, shingles binary"
    )
    placed = rows.repartition("family", "unit").sortWithinPartitions("family", "unit")
    return placed.mapInArrow(partial(_tree_links, percent=percent), "a long, b long")


def rarest(levels: np.ndarray, percent: int) -> np.ndarray:
    """The places of a sorted set's rarest shingles, given how common each is.

    Similar sets share at least ``percent`` % of the larger one, so only the
    remaining places can come before the rarest shingle they share.  The
    places added to those make similar, unequal sets have at least
    ``least_shared`` of the smaller one's size in common here.
    """
    order = np.argsort(levels, kind="stable")
    return order[: len(levels) * (100 - percent) // 100 + least_shared(len(levels), percent)]


def least_shared(size: int, percent: int) -> int:
    """How many rare shingles two similar, unequal sets must share if the smaller one has ``size``.

    It never exceeds what they share at all: n of n + 1 shingles are at least
    ``percent`` % only from some n on, and larger sets share ``percent`` %.
    """
    return max(1, min(FEWEST_SHARED, percent // max(1, 100 - percent))) + size * percent // 2000


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, hashed about a megabyte at a time to bound memory."""
    for part in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], 0, 1 << 20):
        hashes, bounds = _HASHER(part.column(0))
        shingles, at = windows(hashes, bounds, words)
        cut = np.searchsorted(at, bounds)
        for i in range(part.num_rows):
            n = bounds[i + 1] - bounds[i]
            if 0 < n < words:
                yield windows(hashes[bounds[i] : bounds[i + 1]], np.array([0, n]), int(n))[0] + np.uint64(n)
            else:
                yield np.unique(shingles[cut[i] : cut[i + 1]])


_HASHER = WordHasher(WHITESPACE, fold_case=True)


def _summaries(batches, words: int, folder: str):
    """Size and checksums of each text's set, and where its text is kept."""
    for batch in pieces(batches, 1, CHUNK_BYTES):
        sets = list(_shingle_sets(batch.column(1), words))
        chunk = save_batch(folder, batch.select([1]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64))),
                pa.array(signed(np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64))),
                pa.array([chunk] * len(sets)),
                pa.array(np.arange(len(sets), dtype=np.int32)),
            ],
            ["id", "n_shingles", "set_a", "set_b", "chunk", "place"],
        )


def _chunk_sets(row: dict, words: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sets of a chunk's members, and all their shingles cut to the ``bits`` of the slice and 32 more.

    Shingles that are equal when cut only seem more common than they are.
    """
    texts = load_batch(row["chunk"]).column(0).take(pa.array([m["place"] for m in row["members"]]))
    sets = list(_shingle_sets(texts, words))
    return sets, np.concatenate(sets) >> np.uint64(32 - bits)


def _questions(batches, words: int, bits: int):
    """A chunk's distinct shingles and how many of its sets have each, a row for each slice of the count table."""
    schema = pa.schema([("slice", pa.int32()), ("chunk", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])
    for row in each_row(batches):
        keys, counts = np.unique(_chunk_sets(row, words, bits)[1], return_counts=True)
        part = keys >> np.uint64(32)
        first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        out = [
            {"slice": int(part[a]), "chunk": row["chunk"], "keys": _pack_sorted(keys[a:b].astype("<u4")), "counts": packed(pa.array(counts[a:b].astype(np.uint32)))}
            for a, b in zip(first, np.append(first[1:], len(keys)))
        ]
        yield pa.RecordBatch.from_pylist(out, schema)


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Differences of sorted numbers, high bytes first, as these are mostly 0."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return packed(pa.array(steps.astype(">u4").view(np.uint8).reshape(-1, 4).T.ravel()))


def _unpack_sorted(cell: bytes) -> np.ndarray:
    planes = unpacked(cell).to_numpy().reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u4").ravel(), dtype=np.uint32)


def _answers(batches):
    """How common each shingle asked for is: 0 if one set has it, else eight times the binary logarithm of their number."""
    schema = pa.schema([("chunk", pa.string()), ("slice", pa.int32()), ("levels", pa.binary())])
    for part, rows in groupby(each_row(batches), lambda row: row["slice"]):
        chunks, keys, counts = zip(*((r["chunk"], _unpack_sorted(r["keys"]), unpacked(r["counts"]).to_numpy()) for r in rows))
        _, number = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(number, weights=np.concatenate(counts))
        levels = np.minimum(255, np.rint(8 * np.log2(total))).astype(np.uint8)[number]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        yield pa.RecordBatch.from_pylist([{"chunk": c, "slice": part, "levels": packed(pa.array(x))} for c, x in zip(chunks, np.split(levels, ends))], schema)


def _rare_keys(batches, words: int, bits: int, percent: int):
    for row in each_row(batches):
        sets, cut = _chunk_sets(row, words, bits)
        levels = np.concatenate([unpacked(a["levels"]).to_numpy() for a in row["answers"]])[np.unique(cut, return_inverse=True)[1]]
        reps, sizes, keys, start = [], [], [], 0
        for member, shingles in zip(row["members"], sets):
            own = levels[start : start + len(shingles)]
            start += len(shingles)
            few = rarest(own, percent)
            few = few[own[few] > 0]
            if len(few) >= least_shared(len(shingles) * percent // 100, percent):
                reps.append(member["rep"])
                sizes.append(len(shingles))
                keys.append(shingles[few])
        if reps:
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(np.concatenate(keys))))
            yield pa.RecordBatch.from_arrays([pa.array(reps, pa.int64()), pa.array(sizes, pa.int64()), lists], ["rep", "n_shingles", "keys"])


def _contents(batches, words: int):
    for batch in pieces(batches, 1):
        sets = pa.array([s.tobytes() for s in _shingle_sets(batch.column(1), words)], pa.binary())
        units = batch.column(2)
        row = pc.list_parent_indices(units)
        columns = [*pc.list_flatten(units).flatten(), batch.column(0).take(row), sets.take(row)]
        yield pa.RecordBatch.from_arrays(columns, ["family", "unit", "root", "rep", "shingles"])


def _units(batches):
    """The rows of each (family, unit) in turn; rows arrive sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        family, unit = table.column(0).to_numpy(), table.column(1).to_numpy()
        start = 0
        for end in np.flatnonzero((family[1:] != family[:-1]) | (unit[1:] != unit[:-1])) + 1:
            yield table.slice(start, end - start)
            start = end
        rest = table.slice(start)
    if rest is not None and rest.num_rows:
        yield rest


def _tree_links(batches, percent: int):
    found: list[tuple[int, int]] = []
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for rows in _units(batches):
        roots, ids = rows.column(2).to_numpy(), rows.column(3).to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column(4).to_pylist()]
        found += ((ids[i], ids[j]) for i, j in tree_join(sets, percent, roots))
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema)
            found = []
    yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema)


def tree_join(sets: list[np.ndarray], percent: int, roots: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that connect each component of them.

    ``sets`` are sorted arrays of distinct hashes; those with equal ``roots``
    are connected already.  Returns index pairs.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][:4].tolist()))
    sets = [sets[i] for i in order]
    levels = _tree(sets)
    left = right = np.zeros(1, np.int64)
    for depth, level in enumerate(levels):
        if depth:
            left, right = _children(left, right, len(level[1]))
        if depth == len(levels) - 1:
            left, right = left[left < right], right[left < right]
        keep = _may_overlap(level, left, right, percent)
        left, right = left[keep], right[keep]

    root = np.arange(len(sets)) if roots is None else roots[order]
    differ = root[left] != root[right]
    left, right = left[differ], right[differ]
    links = []
    while len(left):
        _, tried = np.unique(right, return_index=True)
        for i, j in zip(left[tried].tolist(), right[tried].tolist()):
            if root[i] != root[j] and _similar(sets[i], sets[j], percent):
                links.append((order[i], order[j]))
                root[root == root[j]] = root[i]
        unknown = root[left] != root[right]
        unknown[tried] = False
        left, right = left[unknown], right[unknown]
    return links


def _tree(sets: list[np.ndarray]) -> list[tuple]:
    """Levels from the root to the single sets: token bitmaps, smallest and largest size, most tokens without a bit of their own."""
    size = np.array([len(s) for s in sets], np.int64)
    bits = min(1 << 14, max(256, 1 << int(size.max() * 2 - 1).bit_length()))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, s in zip(maps, sets):
        mask = np.zeros(bits, dtype=bool)
        mask[s & np.uint64(bits - 1)] = True
        row[:] = np.packbits(mask).view(np.uint64)
    extra = size - np.bitwise_count(maps).sum(1, dtype=np.int64)
    levels = [(maps, size, size, extra)]
    while len(levels[0][1]) > 1:
        maps, low, high, extra = levels[0]
        at = np.arange(0, len(low), FAN_OUT)
        levels.insert(0, (np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))
    return levels


def _children(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    step = np.arange(FAN_OUT)
    a = (left[:, None, None] * FAN_OUT + step[None, :, None] + 0 * step).ravel()
    b = (right[:, None, None] * FAN_OUT + step[None, None, :] + 0 * step[:, None]).ravel()
    real = (a <= b) & (b < n)
    return a[real], b[real]


def _may_overlap(level: tuple, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether two nodes can hold sets that are similar enough."""
    maps, low, high, extra = level
    keep = (100 * high[left] >= percent * low[right]) & (100 * high[right] >= percent * low[left])
    step = max(1, (1 << 21) // maps.shape[1])
    for at in range(0, len(left), step):
        i, j = left[at : at + step], right[at : at + step]
        most = np.bitwise_count(maps[i] & maps[j]).sum(1, dtype=np.int64) + np.minimum(extra[i], extra[j])
        keep[at : at + step] &= (100 + percent) * most >= percent * (low[i] + low[j])
    return keep


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)
