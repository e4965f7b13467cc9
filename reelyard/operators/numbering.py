"""Gapless row numbers without sorting or counting in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.session import cut_lineage


def number_rows(df: DataFrame, keys: Sequence[str] = (), order: Sequence | None = None,
                out: str = "row_number", start: int = 0) -> DataFrame:
    """``df`` with ``start``, ``start`` + 1, ... in ``out``, separately per group of ``keys``.

    With ``order`` the numbers follow that order; without, any order. The rows
    are materialised once, so that the partition each row lies in stays the
    same: each partition then numbers its own rows, shifted by the number of
    rows of its group in earlier partitions. A group of any size, or the whole
    table, is thus numbered by many tasks. Null keys form a group.
    """
    if order is not None:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(df.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    group = [*keys, "_part"]
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(*group).agg(F.count("*").alias("_rows"))
              .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select("_shift", *(F.col(c).alias(f"_of_{i}") for i, c in enumerate(group))))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(group)))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("_at"))
    return (placed.withColumn("_inside", inside).join(shifts, same)
            .withColumn(out, F.col("_shift") + F.col("_inside") + F.lit(start - 1))
            .drop("_part", "_at", "_inside", "_shift", *(f"_of_{i}" for i in range(len(group)))))
