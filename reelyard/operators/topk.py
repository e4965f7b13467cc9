"""Ranking helpers: global top-k and top-k within each key.

Per-key ranking uses ``row_number() <= k`` with a literal k, which Spark plans
as a WindowGroupLimit: each map task keeps only its first k rows per key
before the shuffle, so a key holding a third of all rows still reaches its
final task as at most k rows per upstream partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.numbering import number_rows


def check_limit(limit: int, low: int, high: int, name: str = "limit") -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {limit!r}")
    return limit


def clamp_limit(limit: int, low: int, high: int) -> int:
    return max(low, min(high, int(limit)))


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key, by ``order`` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall with ranks 1..k.

    ``orderBy().limit()`` becomes TakeOrderedAndProject (each task keeps k
    rows); the rank is then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them into one task."""
    return number_rows(df, order=order, out=rank_col, start=1).withColumn(rank_col, F.col(rank_col).cast("int"))
