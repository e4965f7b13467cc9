"""Whitening of vectors: uncorrelated components of variance 1, from exact sums.

The covariance of two dimensions follows from three variances, because
var(x + y) = var(x) + var(y) + 2 cov(x, y). So only squares are summed: one per
dimension and one per sum of two dimensions. The vectors hold whole numbers,
and centred on the nearest whole number to the mean their squares stay small
and exact; what the true mean lies off that number is set right afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.vectors import stack, usable

#: Vectors squared at a time; with entries within 2**24 of the mean their sums fit 64 bits.
BLOCK = 4096
#: Directions with less than this share of the largest variance have none of their own.
SMALLEST = 1e-12


def _sums(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], dimensions: int, kind: str) -> np.ndarray:
    """What ``work`` returns for blocks of vectors, added up place by place over all tasks."""
    exact = kind == "decimal(38,0)"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = stack(batch["vector"][start:start + BLOCK].tolist(), dimensions, np.int64)
                # Python's whole numbers have no limit.
                total = total + work(rows).astype(object if exact else np.float64)
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "part": [str(x) for x in total] if exact else total})

    parts = vectors.select("vector").mapInPandas(partial, f"place int, part {'string' if exact else kind}")
    rows = parts.groupBy("place").agg(F.sum(F.col("part").cast(kind)).alias("total")).collect()
    return np.array([int(r["total"]) if exact else r["total"] for r in sorted(rows)], object if exact else np.float64)


def _pairs(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(dimensions, 1)


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions."""
    made = [np.einsum("ij,ij->j", centred, centred)]
    for i in range(centred.shape[1] - 1):
        both = centred[:, i + 1:] + centred[:, i:i + 1]
        made.append(np.einsum("ij,ij->j", both, both))
    return np.concatenate(made)


def covariance(squares: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix from exact sums of squares around whole numbers.

    ``rest`` is each dimension's sum of the centred values. Every entry is
    computed as a fraction and rounded once.
    """
    dimensions = len(rest)
    first, second = _pairs(dimensions)
    spread = lambda total, off: n * total - off * off
    own = [spread(q, r) for q, r in zip(squares, rest)]
    out = np.diag([float(Fraction(v, n * n)) for v in own])
    for i, j, total in zip(first.tolist(), second.tolist(), squares[dimensions:]):
        cross = spread(total, rest[i] + rest[j]) - own[i] - own[j]
        out[i, j] = out[j, i] = float(Fraction(cross, 2 * n * n))
    return out


def whiten(items: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 32) -> DataFrame:
    """Every vector's ``whitened`` components, strongest first, fitted on all vectors.

    Vectors hold whole numbers. Beside ``key`` and ``whitened`` each row has
    ``n`` (vectors fitted), ``deviation`` (the sum over dimensions of
    (n * x - sum of x) squared, exact), ``explained`` (each component's share of
    the whole variance) and ``identity_error``: how far the covariance of the
    whitened values is from the identity, at its worst entry.

    Null vectors and vectors with null or non-finite entries are left out; of
    vectors of different lengths the shorter are filled up with zeros. Directions
    without variance have no component, so equal vectors have empty arrays.
    Repeated rows and null keys stay and count each time.
    """
    clean = items.filter(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kind = clean.schema["key"].dataType.simpleString()
    n, dimensions = clean.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = _sums(clean, lambda x: x.sum(axis=0), dimensions, "decimal(38,0)")
    middle = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle)], object)
    squares = _sums(clean, lambda x: _squares(x - middle), dimensions, "decimal(38,0)")
    values, vectors = np.linalg.eigh(covariance(squares, rest, n) if n else np.zeros((0, 0)))
    trace, strongest = values.sum(), values.max(initial=0.0)
    kept = [i for i in np.argsort(-values, kind="stable") if values[i] > SMALLEST * strongest][:components]
    turn = vectors[:, kept] / np.sqrt(values[kept])
    shift = rest.astype(np.float64) / max(n, 1)

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - middle - shift) @ turn

    def products(rows: np.ndarray) -> np.ndarray:
        white = project(rows)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = 0.0
    if kept:
        total = _sums(clean, products, dimensions, "double") / n
        mean, square = total[:len(kept)], total[len(kept):].reshape(len(kept), -1)
        error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(kept))).max())
    offset = sum(int(r) ** 2 for r in rest)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = stack(batch["vector"].tolist(), dimensions, np.int64)
            own = rows - middle
            far = n * n * np.einsum("ij,ij->i", own, own).astype(object) - 2 * n * (own.astype(object) @ rest) + offset
            yield pd.DataFrame({"key": batch["key"], "deviation": [str(x) for x in far], "whitened": list(project(rows))})

    explained = F.lit([float(values[i] / trace) for i in kept]) if kept else F.array().cast("array<double>")
    white = clean.mapInPandas(apply, f"key {kind}, deviation string, whitened array<double>")
    return white.select(F.col("key").alias(key), "whitened", F.lit(n).cast("long").alias("n"),
                        F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"),
                        explained.alias("explained"), F.lit(error).alias("identity_error"))
