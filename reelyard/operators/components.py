"""Connected components by alternating stars.

Every round links each node's larger neighbours, and then its smaller ones, to
the smallest node it knows. Long chains fold up quickly, so the number of
rounds grows with the logarithm of the longest chain and no limit is needed.
Each round is checkpointed; neither nodes nor links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """One round; links run from the larger node ``a`` to the smaller node ``b``."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    large = (both.filter("other > node").join(smallest, "node").filter("other != least")
             .select(F.col("other").alias("a"), F.col("least").alias("b")))
    roots = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(roots, "a").filter("b != root").select("b", "root")
    return roots.union(small).toDF("a", "b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node``, ``component`` (the smallest node reachable) for every node that has a link.

    Nulls and links of a node to itself are ignored; repeated links do no harm.
    """
    current = cut_lineage(links.filter(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before, now = None, _state(current)
    while now != before:
        current = cut_lineage(_stars(current))
        before, now = now, _state(current)
    roots = current.select("b").distinct()
    return current.union(roots.select("b", "b")).toDF("node", "component")


def connected_components(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """Component (the smallest item id in it) of items that share keys: columns item, component.

    ``edges`` holds one row per (item, key) link; items are numeric ids.
    """
    pairs = edges.select(F.col(item).alias("item"), F.col(key).alias("key"))
    first = pairs.groupBy("key").agg(F.min("item").alias("first"))
    groups = linked_groups(pairs.join(first, "key"), "item", "first")
    return (pairs.select("item").distinct().join(groups, F.col("item") == F.col("node"), "left")
            .select(F.col("item").alias(item), F.coalesce("component", "item").alias("component")))
