"""Placing documents in shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. A key descends level by level: every
child draws a number from the key and the child's name, scaled by the child's
weight, and the lowest draw wins. A subtree's weight is the sum of its shards'
weights, so a key lands in each shard in proportion to its weight, at the cost
of one draw per child on the path instead of one per shard.

Draws of other subtrees do not change when a weight does, so keys only move
into or out of the subtrees on the path to a changed shard. A shard added as a
region of its own takes keys from everywhere, and no key moves otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.numbering import number_rows

Weights = tuple[tuple[tuple[float, ...], ...], ...]


@dataclass(frozen=True)
class HashTree:
    """Shard weights by region and rack; shards are numbered in that order from 0."""

    regions: Weights

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> HashTree:
        """``regions`` regions of ``racks`` racks with ``shards`` shards each, all of weight 1."""
        return cls((((1.0,) * shards,) * racks,) * regions)

    def with_shard(self, weight: float = 1.0) -> HashTree:
        """One more shard, in a new region, numbered after all others: it only takes keys."""
        return HashTree((*self.regions, ((weight,),)))

    def with_weight(self, shard: int, weight: float) -> HashTree:
        """The same tree with another weight for one shard."""
        number = -1
        regions = []
        for region in self.regions:
            racks = []
            for rack in region:
                shards = []
                for old in rack:
                    number += 1
                    shards.append(weight if number == shard else old)
                racks.append(tuple(shards))
            regions.append(tuple(racks))
        return HashTree(tuple(regions))

    def shard_of(self, key: Column) -> Column:
        """The number of the shard that ``key`` belongs to; null keys share one shard."""
        region_weights = [sum(map(sum, region)) for region in self.regions]
        region = _draw(key, "region", F.lit(0), F.array(*map(F.lit, region_weights)))
        rack_weights = F.get(_table([[sum(rack) for rack in r] for r in self.regions]), region)
        rack = _draw(key, "rack", region, rack_weights)
        shard_weights = F.get(F.get(_table(self.regions), region), rack)
        shard = _draw(key, "shard", region * 65_536 + rack, shard_weights)
        first, firsts = 0, []
        for racks in self.regions:
            firsts.append([])
            for shards in racks:
                firsts[-1].append(first)
                first += len(shards)
        return (F.get(F.get(_table(firsts), region), rack) + shard).cast("int")


def _table(values) -> Column:
    return F.array(*(_table(v) if isinstance(v, (tuple, list)) else F.lit(v) for v in values))


def _draw(key: Column, level: str, parent: Column, weights: Column) -> Column:
    """Index of the child with the lowest weighted draw; children of weight 0 never win."""

    def ticket(weight: Column, child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), parent.cast("int"), child), 11)
        uniform = (bits + 0.5) / F.lit(float(1 << 53))
        return F.struct(F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf"))).alias("draw"),
                        child.alias("child"))

    return F.array_min(F.transform(weights, ticket))["child"]


def assign_shards(docs: DataFrame, tree: HashTree, key: str = "doc_id", out: str = "shard") -> DataFrame:
    """``docs`` with each row's shard; equal keys go to the same shard, whatever else the rows hold."""
    return docs.withColumn(out, tree.shard_of(F.col(key)))


def with_slots(placed: DataFrame, shard: str = "shard", out: str = "slot") -> DataFrame:
    """``placed`` with gapless positions from 0 in every shard, however large one is."""
    return number_rows(placed, [shard], out=out)
