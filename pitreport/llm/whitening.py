"""Whitening of embeddings: principal components of equal variance.

The leading components come from subspace iteration.  Between two rounds a
Chebyshev polynomial of the covariance matrix, evaluated by its recurrence,
damps all directions below the smallest value that the subspace has found.
Each step multiplies the covariance with a narrow matrix in one distributed
pass over the centred vectors, so the matrix itself is never built.  QR and a
Rayleigh-Ritz step follow, until every component's residual is negligible.

Entries are rounded to 64ths first, which makes counts, sums and distances
exact, and repeated vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.storage import stored

DEGREE = 8
BLOCK_VECTORS = 1 << 14
FAN_IN = 64
NEGLIGIBLE = 1e-13
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Per row and component: the row's whitened value, and how well all of it fits.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Rows are left out if the
    embedding is null or empty, has a null, NaN, infinite or as good as infinite
    entry (beyond 2^46), or isn't as long as most are.  Repeated rows each get their own rows.  There are fewer
    components if the vectors have fewer entries or vary in fewer directions,
    and none if all are equal.  ``deviation`` is null beyond a long.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > 2.0**46)))
    width = usable.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    usable = usable.where(F.size("embedding") == width[0])
    distinct = usable.select("embedding").mapInArrow(_keys, "vector binary").distinct()
    fit = stored(distinct.mapInArrow(_blocks, "vectors binary"), "distinct-vectors")

    n, *sums = map(int, _total(fit, partial(_count, width=width[0]), np.int64))
    mean = np.array([s / n for s in sums])
    trace = float(_total(fit, partial(_squares, mean=mean), float)[0]) / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return _total(fit, partial(_product, mean=mean, q=q), float).reshape(q.shape) / n

    values, axes = leading_axes(covariance_times, width[0], components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    scaled = axes / np.sqrt(values)
    spread = _total(fit, partial(_spread, mean=mean, axes=scaled), float).reshape(len(values), len(values)) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    finish = partial(_whitened, n=n, sums=sums, mean=mean, axes=scaled, explained=values / trace, error=error)
    return usable.mapInArrow(finish, SCHEMA)


def leading_axes(times: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their eigenvectors (columns) of a symmetric matrix without negative ones.

    ``times`` multiplies the matrix with a narrow one.  Values that are zero
    up to rounding are left out.
    """
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * count))))[0]
    product, best = times(q), np.inf
    while True:
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, q, product = values[::-1], q @ turn[:, ::-1], product @ turn[:, ::-1]
        error = np.linalg.norm(product - q * values, axis=0)[:count].max()
        # Residuals stop shrinking at the rounding error of the passes.
        if error <= NEGLIGIBLE * values[0] or error <= 1e-10 * values[0] and error > best / 2:
            kept = values[:count] > 1e-12 * values[0]
            return values[:count][kept], q[:, :count][:, kept]
        best = min(best, error)
        half = values[-1] / 2
        if half > 1e-12 * values[0]:  # damp everything between 0 and the smallest value
            before, now = q, (product - half * q) / half
            for _ in range(DEGREE - 1):
                before, now = now, 2 * (times(now) - half * now) / half - before
        else:
            now = product
        q = np.linalg.qr(now)[0]
        product = times(q)


def _rounded(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(64 * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)).astype(np.int64)


def _keys(batches):
    for batch in batches:
        if batch.num_rows:
            x = _rounded(batch.column(0), len(batch.column(0)[0]))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], ["vector"])


def _blocks(batches):
    """Vectors put together, to be read as one array."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(batch.column(0).slice(at, BLOCK_VECTORS).to_pylist())], pa.binary())], ["vectors"])


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part`` over all blocks.  Tasks send one array each; many are added up by a second stage."""
    sums = fit.mapInArrow(partial(_sum, part=part, kind=kind), "total binary")
    if sums.rdd.getNumPartitions() > FAN_IN:
        sums = sums.repartition(FAN_IN).mapInArrow(partial(_sum, part=None, kind=kind), "total binary")
    return np.sum([np.frombuffer(row[0], kind) for row in sums.collect()], axis=0)


def _sum(batches, part, kind):
    total = None
    for batch in batches:
        for cell in batch.column(0):
            values = np.frombuffer(cell.as_py(), kind) if part is None else part(np.frombuffer(cell.as_py(), np.int64)).ravel()
            total = values if total is None else total + values
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])


def _count(block: np.ndarray, width: int) -> np.ndarray:
    x = block.reshape(-1, width)
    return np.concatenate([[len(x)], x.sum(0)])


def _centred(block: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return block.reshape(-1, len(mean)) - mean


def _squares(block: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.square(_centred(block, mean)).sum(keepdims=True)


def _product(block: np.ndarray, mean: np.ndarray, q: np.ndarray) -> np.ndarray:
    x = _centred(block, mean)
    return x.T @ (x @ q)


def _spread(block: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    w = _centred(block, mean) @ axes
    return w.T @ w


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the entries of (n * x - sums)^2, without rounding."""
    floor = [s // n for s in sums]
    rest = [s - n * f for s, f in zip(sums, floor)]
    x = x - np.array(floor)
    if float(np.abs(x).max()) * max(n, float(np.abs(x).max())) * x.shape[1] >= 2**62:
        x = x.astype(object)
    squares, mixed, last = (x * x).sum(1), (x * np.array(rest)).sum(1), sum(r * r for r in rest)
    exact = (n * n * int(a) - 2 * n * int(b) + last for a, b in zip(squares, mixed))
    return [d if d < 2**63 else None for d in exact]


def _whitened(batches, n: int, sums: list[int], mean: np.ndarray, axes: np.ndarray, explained: np.ndarray, error: float):
    k = axes.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _rounded(batch.column(1), len(mean))
        each = pa.array(np.repeat(np.arange(len(x)), k))
        columns = [
            batch.column(0).cast(pa.int64()).take(each),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(x) * k, n)),
            pa.array(_deviations(x, n, sums), pa.int64()).take(each),
            pa.array(((x - mean) @ axes).ravel()),
            pa.array(np.tile(explained, len(x))),
            pa.array(np.full(len(x) * k, error)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
