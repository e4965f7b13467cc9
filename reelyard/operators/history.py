"""What a row's key held before it: running values over histories that many tasks share.

Rows are spread by key and time, so the history of a very frequent key lies in
several neighbouring partitions. Each partition works out its own part; a key
that began in an earlier partition also gets what those parts ended with. At
most one key per partition does, so that correction is small at any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.session import cut_lineage


def with_earlier(rows: DataFrame, keys: Sequence[str], order: str, last: Mapping[str, Column] | None = None,
                 total: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with values that the earlier rows of their key had.

    ``last`` names columns for the latest value that isn't null, ``total`` for
    the sum (0 without earlier rows; as decimal(38,0)). ``order`` should tell
    the rows of a key apart; a null comes first. Keys must not be null.
    """
    last, total = dict(last or {}), dict(total or {})
    sources = {f"__{name}": value for name, value in (last | total).items()}
    spread = rows.withColumns(sources).repartitionByRange(*keys, order)
    placed = cut_lineage(spread.withColumn("__part", F.spark_partition_id()))
    group = [*keys, "__part"]
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    add = lambda name, window: F.sum(F.col(name)).over(window)
    latest = lambda name, window: F.last(name, ignorenulls=True).over(window)
    ends = placed.groupBy(*group).agg(
        *[F.max_by(f"__{name}", F.when(F.col(f"__{name}").isNotNull(), F.struct(order))).alias(f"__{name}") for name in last],
        *[F.sum(f"__{name}").alias(f"__{name}") for name in total])
    carried = ends.select(*group, F.count("*").over(parts_before).alias("__parts"),
                          *[latest(f"__{name}", parts_before).alias(f"__before_{name}") for name in last],
                          *[add(f"__{name}", parts_before).alias(f"__before_{name}") for name in total])
    # A partition continues at most one key, so there are no more rows here than partitions.
    carried = F.broadcast(carried.filter("__parts > 0").drop("__parts"))
    inside = placed.withColumns({name: latest(f"__{name}", before) for name in last}
                                | {name: add(f"__{name}", before) for name in total})
    zero = F.lit(0).cast("decimal(38,0)")
    return inside.join(carried, group, "left").select(
        *[c for c in rows.columns if c not in sources],
        *[F.coalesce(name, f"__before_{name}").alias(name) for name in last],
        *[(F.coalesce(name, zero) + F.coalesce(f"__before_{name}", zero)).cast("decimal(38,0)").alias(name) for name in total])
