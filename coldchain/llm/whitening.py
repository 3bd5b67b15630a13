"""Whitening of embeddings: coordinates along the leading principal components, each of variance one.

Entries become whole numbers first, so sums and distances from the mean are exact. Tasks add up
sums, then products of centred entries; only these totals, whose size depends on the dimension and
not on the rows, reach the driver. There the covariance is brought to tridiagonal form by
Householder reflections, its leading eigenvalues are bracketed by Sturm counts, and inverse
iteration gives the components, kept orthogonal to each other where eigenvalues lie close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 8
#: An entry c counts as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this aren't whole numbers of their own in double precision.
_LARGEST = float(1 << 52)
#: Eigenvalues closer than this share of the largest are a cluster.
_CLOSE = 1e-3


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal q of a symmetric matrix v = q t q'."""
    a, d = v.copy(), len(v)
    q = np.eye(d)
    for k in range(d - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.sqrt(x @ x), x[0])
        size = x @ x
        if size == 0:
            continue
        a[k + 1 :, k:] -= np.outer(x, 2 / size * (x @ a[k + 1 :, k:]))
        a[k:, k + 1 :] -= np.outer(2 / size * (a[k:, k + 1 :] @ x), x)
        q[:, k + 1 :] -= np.outer(2 / size * (q[:, k + 1 :] @ x), x)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The number of negative pivots of t - x is the number of eigenvalues below x (Sturm).
    """
    d = len(diagonal)
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(np.abs(low[0]), np.abs(high[0]))
    above = np.arange(count)  # eigenvalues larger than the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = np.zeros(count, dtype=int)
        pivot = np.ones(count)
        for i in range(d):
            pivot = diagonal[i] - middle - (off[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        larger = d - below > above
        low, high = np.where(larger, middle, low), np.where(larger, high, middle)


def components(v: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions without variance, up to rounding, are left out.
    """
    diagonal, off, q = tridiagonal(v)
    values = leading_eigenvalues(diagonal, off, min(count, len(v)))
    rounding = np.finfo(float).eps * len(v) * max(np.trace(v), 0)
    values = values[values > 8 * rounding]
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found = np.zeros((len(v), len(values)))
    random = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = found[:, [j for j in range(i) if values[j] - value < _CLOSE * values[0]]]
        x = random.standard_normal(len(v))
        shifted = t - (value + rounding * (1 + i)) * np.eye(len(v))
        for _ in range(5):
            for _ in range(2):
                x -= near @ (near.T @ x)
            x = np.linalg.solve(shifted, x / np.sqrt(x @ x))
        for _ in range(2):
            x -= near @ (near.T @ x)
            x /= np.sqrt(x @ x)
        found[:, i] = x
    return values, q @ found


def _whole_numbers(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows with usable vectors and their entries as whole numbers, one matrix per length."""
    rows: dict[int, list[int]] = {}
    entries: dict[int, list[np.ndarray]] = {}
    for i, vector in enumerate(column):
        if not vector.is_valid or vector.values.null_count or not len(vector.values):
            continue
        x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if (np.abs(x) < _LARGEST / SCALE).all():  # false for NaN too
            rows.setdefault(len(x), []).append(i)
            entries.setdefault(len(x), []).append(x)
    return [(np.array(rows[d]), np.floor(SCALE * np.array(entries[d])).astype(np.int64) + SHIFT) for d in rows]


def _totals(df: DataFrame, vector: str, add: Callable[[np.ndarray], np.ndarray], length: int | None = None) -> dict[int, np.ndarray]:
    """Sums over all rows of what ``add`` makes of a matrix of vectors, by length of the vectors.

    ``add`` returns a flat array. Each task adds up its rows, Spark the tasks' sums.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _whole_numbers(batch.column(0)):
                if length in (None, x.shape[1]):
                    sums[x.shape[1]] = sums.get(x.shape[1], 0) + add(x)
        for d, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), d)), pa.array(np.arange(len(total))), pa.array(total)], ["d", "at", "total"])

    kind = "long" if length is None else "double"
    parts = df.select(vector).mapInArrow(task, f"d long, at long, total {kind}")
    exact = F.col("total").cast("decimal(38,0)") if length is None else F.col("total")
    rows = parts.groupBy("d", "at").agg(F.sum(exact).alias("total")).collect()  # as many as the dimension asks for
    out: dict[int, np.ndarray] = {}
    for d in {r.d for r in rows}:
        out[d] = np.array([r.total for r in sorted((r for r in rows if r.d == d), key=lambda r: r.at)])
    return out


def _covariance(df: DataFrame, vector: str, length: int, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance (divisor n) of the ``size`` columns that ``centred`` makes of the vectors."""
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return (y.T @ y)[upper]

    out = np.zeros((size, size))
    out[upper] = _totals(df, vector, products, length)[length] / n
    return out + np.triu(out, 1).T


def whiten(df: DataFrame, key: str, vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector along up to ``count`` leading components.

    Returns one row per vector and component: ``key``, component (from 1, by falling variance),
    n (vectors used), deviation (exact squared distance of n times the vector from the sum of all),
    whitened, explained (the component's share of all variance) and identity_error (largest entry by
    which the covariance of the whitened coordinates differs from the identity).

    Left out are vectors that are NULL or empty, hold NULL, NaN, infinite or extreme entries (beyond
    2**42), or have another length than most (of equally common lengths, the longest counts). Repeated
    rows count each. Components without variance are left out, so equal vectors give no rows at all.
    Other columns are ignored.
    """
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), *T._parse_datatype_string(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double").fields])
    sums = _totals(df, vector, lambda x: np.concatenate(([len(x)], x.sum(axis=0))))
    if not sums:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    d = max(sums, key=lambda d: (sums[d][0], d))
    n, total = int(sums[d][0]), [int(s) for s in sums[d][1:]]
    whole = np.array([s // n for s in total], dtype=np.int64)
    part = np.array([s % n / n for s in total])  # the mean is whole + part

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    v = _covariance(df, vector, d, n, centred, d)
    values, axes = components(v, count)
    if not len(values):
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    axes = axes / np.sqrt(values)
    error = float(np.abs(_covariance(df, vector, d, n, lambda x: centred(x) @ axes, len(values)) - np.eye(len(values))).max())
    explained, k = values / np.trace(v), len(values)
    rest = np.array([s % n for s in total], dtype=np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _whole_numbers(batch.column(1)):
                if x.shape[1] != d:
                    continue
                away = x - whole  # n * x - total = n * away - rest
                fits = d * (n * (float(np.abs(away).max()) + 1)) ** 2 < 2**62
                away = n * (away if fits else away.astype(object)) - rest
                deviation = [Decimal(int(s)) for s in (away * away).sum(axis=1)]
                each = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array((centred(x) @ axes).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error)),
                ], schema.names)

    return df.select(F.col(key).alias("key"), vector).mapInArrow(project, schema).withColumnRenamed("key", key)
