"""Keeping the documents that look like good text, by importance resampling.

Two generative models over hashed word n-grams (single words and pairs) are
counted: one of documents labelled good, one of all documents.  A document's
log importance weight is the log ratio of its probability under the two.
Gumbel noise on the weights turns a top-k choice into sampling without
replacement in proportion to the weights.  ``k`` follows from held-out good
documents: it is the number of documents that score at least as high as all
but a share ``tolerance`` of them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.words import WHITESPACE, WordHasher, mix, pieces, windows

BUCKETS = 1 << 18
MAX_LABELLED = 200_000
SMOOTHING = 20.0
_HASHER = WordHasher(WHITESPACE, fold_case=False)


def quality_scores(docs: DataFrame, labels: DataFrame, tolerance: float = 0.002, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``log_weight``, ``score`` (with noise) and ``kept``.

    Null and empty texts weigh nothing (log weight 0) and are judged by their
    noise alone.  Repeated rows get equal results.  Without labelled good
    documents nothing is known against any document and all are kept.
    """
    model = fit(docs, labels, tolerance, max_labelled)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(partial(_score, model=model), "doc_id long, log_weight double, score double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame, tolerance: float = 0.002, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` that ``quality_scores`` keeps, with all their columns."""
    model = fit(docs, labels, tolerance, max_labelled)
    columns = docs.columns.index("doc_id"), docs.columns.index("text")
    return docs.mapInArrow(partial(_filter, model=model, columns=columns), docs.schema)


def fit(docs: DataFrame, labels: DataFrame, tolerance: float, max_labelled: int) -> tuple[np.ndarray, float]:
    """The log ratio of each n-gram bucket, and the least score that is kept.

    At most ``max_labelled`` good documents are used, picked by a hash of their
    id; a fifth of them is held out to set the threshold.
    """
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").cast("long").alias("id")).distinct()
    bounded = good.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    bounded = F.broadcast(bounded.withColumn("fits", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) > 0))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    counts = (
        rows.join(bounded, "id", "left")
        .select("id", "text", F.coalesce("fits", F.lit(False)).alias("fits"))
        .mapInArrow(_count, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    ratio = log_ratios(*(counts.column(i).to_numpy() for i in range(3)))
    held_out = rows.join(bounded.where("not fits"), "id").select("id", "text")
    scores = held_out.mapInArrow(partial(_score, model=(ratio, 0.0)), "doc_id long, log_weight double, score double, kept boolean")
    least = scores.agg(F.percentile_approx("score", tolerance, 100_000)).first()[0]
    return ratio, -np.inf if least is None else least


def log_ratios(bucket: np.ndarray, raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """log(target / raw) frequency per bucket; buckets with few counts are drawn towards 0."""
    out = np.zeros(BUCKETS)
    expected = raw * (target.sum() / max(1, raw.sum()))
    out[bucket] = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    return out if target.sum() else np.zeros(BUCKETS)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and where each text's begin and end."""
    words, bounds = _HASHER(texts)
    pairs, at = windows(words, bounds, 2)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (words >> shift).astype(np.int64), bounds, (pairs >> shift).astype(np.int64), np.searchsorted(at, bounds)


def _count(batches):
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in pieces(batches, 1):
        fits = batch.column(2).to_numpy(zero_copy_only=False)
        words, bounds, pairs, pair_bounds = _features(batch.column(1))
        for buckets, ends in ((words, bounds), (pairs, pair_bounds)):
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[np.repeat(fits, np.diff(ends))], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def _weights(ids: pa.Array, texts: pa.Array, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log importance weights, and the same with noise that depends on the id alone."""
    words, bounds, pairs, pair_bounds = _features(texts)
    weight = np.zeros(len(texts))
    for buckets, ends in ((words, bounds), (pairs, pair_bounds)):
        total = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
        weight += total[ends[1:]] - total[ends[:-1]]
    keys = ids.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    uniform = ((mix(keys + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
    return weight, weight - np.log(-np.log(uniform))


def _score(batches, model: tuple[np.ndarray, float]):
    ratio, least = model
    for batch in pieces(batches, 1):
        weight, score = _weights(batch.column(0), batch.column(1), ratio)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(weight), pa.array(score), pa.array(score >= least)], ["doc_id", "log_weight", "score", "kept"]
        )


def _filter(batches, model: tuple[np.ndarray, float], columns: tuple[int, int]):
    ratio, least = model
    for batch in pieces(batches, columns[1]):
        yield batch.filter(pa.array(_weights(batch.column(columns[0]), batch.column(columns[1]), ratio)[1] >= least))
