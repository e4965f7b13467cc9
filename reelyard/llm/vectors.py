"""What the jobs on embedding vectors share."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True unless the vector is null or holds null, NaN or infinite entries."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: str, scale: float) -> Column:
    """Whole numbers floor(scale * x) for every entry x of the vector."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def stack(vectors: Sequence, dimensions: int, kind=np.float64) -> np.ndarray:
    """One row per vector; missing entries of shorter vectors are 0."""
    out = np.zeros((len(vectors), dimensions), kind)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out
