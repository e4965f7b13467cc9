"""Exact search for the vectors with the highest inner products, by two cover trees.

Vectors are packed into blocks, near ones together, and each block becomes a
cover tree: a node is a ball around one of its vectors, and its children are
balls of half the radius. Queries get trees of their own. Every block of
queries meets every block of items; a pair of nodes is left out when no vector
of the one ball can score, with any query of the other, as high as the worst of
the best scores that these queries already have. What remains is multiplied.

Nothing is approximate: every item is either scored or proven too low.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.vectors import stack, usable
from reelyard.session import cut_lineage

#: Vectors in a tree, and blocks of items in a partition.
BLOCK, BLOCKS = 4096, 16
#: Nodes of so few items, or queries, aren't split.
LEAF, QUERY_LEAF = 64, 4
#: Balls of half the radius that a node is split into; the vectors outside them all form one more child.
CHILDREN = 24
#: Items that place the others, so that a block holds near ones.
PIVOTS = 128
LOWEST = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """Balls over vectors; every node covers the rows ``first`` to ``last`` in the tree's own order."""

    keys: np.ndarray
    points: np.ndarray
    leaf: int
    centres: list = field(default_factory=list)
    radii: list = field(default_factory=list)
    spans: list = field(default_factory=list)
    children: list = field(default_factory=list)

    @classmethod
    def of(cls, keys: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> CoverTree:
        tree = cls(keys, points, leaf)
        order: list[int] = []
        tree._grow(np.arange(len(keys)), order)
        tree.keys, tree.points = keys[order], points[order]
        tree.centres, tree.radii, tree.spans = map(np.array, (tree.centres, tree.radii, tree.spans))
        return tree

    def _grow(self, rows: np.ndarray, order: list[int]) -> int:
        """Add a node for ``rows``; the first of them is its centre."""
        node, start = len(self.centres), len(order)
        away = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        self.centres.append(self.points[rows[0]])
        self.radii.append(away.max())
        self.spans.append((0, 0))
        self.children.append([])
        if len(rows) <= self.leaf or not away.any():
            order.extend(rows.tolist())
        else:
            near = away <= self.radii[node] / 2
            while len(rows) and len(self.children[node]) < CHILDREN:
                self.children[node].append(self._grow(rows[near], order))
                rows = rows[~near]
                if len(rows):
                    near = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1) <= self.radii[node] / 2
            if len(rows):
                self.children[node].append(self._leaf(rows, order))
        self.spans[node] = (start, len(order))
        return node

    def _leaf(self, rows: np.ndarray, order: list[int]) -> int:
        """One ball around the mean of vectors that lie far from each other."""
        centre = self.points[rows].mean(axis=0)
        self.centres.append(centre)
        self.radii.append(np.linalg.norm(self.points[rows] - centre, axis=1).max())
        self.spans.append((len(order), len(order) + len(rows)))
        self.children.append([])
        order.extend(rows.tolist())
        return len(self.centres) - 1


class Best:
    """The k best items so far of every query in a tree; equal scores go to the smaller key."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.keys), k), LOWEST)
        self.keys = np.full((len(queries.keys), k), np.iinfo(np.int64).max)

    def offer(self, start: int, end: int, keys: np.ndarray, points: np.ndarray) -> None:
        """Score all the given items for the queries from ``start`` to ``end``."""
        own = self.queries.keys[start:end]
        # Whole numbers below 2**53 are exact as doubles, and so are their sums; larger ones are rounded.
        made = np.clip(self.queries.points[start:end] @ points.T, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
        made[own[:, None] == keys] = LOWEST
        limit = self.scores[start:end, -1]
        if len(keys) > self.k:
            limit = np.maximum(limit, np.partition(made, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((made >= limit[:, None]) & (made > LOWEST))
        for row in np.unique(rows):
            new = columns[rows == row]
            scores = np.concatenate([self.scores[start + row], made[row, new]])
            found = np.concatenate([self.keys[start + row], keys[new]])
            order = np.lexsort((found, -scores.astype(np.float64)))[:self.k]
            self.scores[start + row], self.keys[start + row] = scores[order], found[order]

    def search(self, items: CoverTree) -> None:
        """Compare nodes of both trees, from the roots down."""
        open_pairs = [(0, np.zeros(1, np.int64))]
        while open_pairs:
            node, others = open_pairs.pop()
            start, end = self.queries.spans[node]
            bounds = self._bounds(node, items, others)
            # The most promising nodes come first; what they yield rules out more of the others.
            order = np.argsort(-bounds)
            others = others[order[bounds[order] >= self.scores[start:end, -1].min()]]
            split = [items.children[o] or [o] for o in others.tolist()]
            finer = np.array([c for children in split for c in children], np.int64)
            if not len(finer):
                continue
            if self.queries.children[node]:
                open_pairs += [(child, finer) for child in self.queries.children[node]]
            elif len(finer) > len(others):
                open_pairs.append((node, finer))
            else:
                now = -(-len(others) // 4)
                places = np.concatenate([np.arange(*items.spans[o]) for o in others[:now]])
                self.offer(start, end, items.keys[places], items.points[places])
                open_pairs.append((node, others[now:]))

    def _bounds(self, node: int, items: CoverTree, others: np.ndarray) -> np.ndarray:
        """The highest inner product that two vectors of the balls can have, rounded up."""
        centre, radius = self.queries.centres[node], self.queries.radii[node]
        centres, radii = items.centres[others], items.radii[others]
        highest = (centres @ centre + np.linalg.norm(centre) * radii + np.linalg.norm(centres, axis=1) * radius
                   + radius * radii)
        return highest + 1 + 1e-9 * np.abs(highest)


def _blocks(frame: DataFrame, dimensions: int, leaf: int) -> DataFrame:
    """Vectors packed into trees of up to ``BLOCK``, in the order in which they lie."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch])
            while len(held) >= BLOCK:
                yield tree(held[:BLOCK])
                held = held[BLOCK:]
        if len(held):
            yield tree(held)

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        made = CoverTree.of(rows["key"].to_numpy(np.int64), stack(rows["vector"].tolist(), dimensions), leaf)
        return pd.DataFrame({"tree": [pickle.dumps(made)]})

    return cut_lineage(frame.select("key", "vector").mapInPandas(pack, "tree binary"))


def top_k(queries: DataFrame, items: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` items with the highest inner product for every query: ``query_id``, ``rank``, ``key``, ``score``.

    Vectors hold whole numbers, and scores are exact up to 2**53. Equal scores
    rank by the smaller key; an item with the query's own key is no answer.
    Keys are integers. Rows with a null key, a null vector or a null or
    non-finite entry take no part; of vectors of different lengths the shorter
    are filled up with zeros. With fewer than ``k`` other items all are
    returned, and without items nothing. Repeated rows are separate items.
    """
    clean = lambda frame: (frame.filter(F.col(key).isNotNull() & usable(vector))
                           .select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")))
    queries, items = clean(queries), clean(items)
    rows, dimensions = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, longest = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max(dimensions or 0, longest or 0)
    sample = items.orderBy(F.xxhash64("key", "vector")).limit(PIVOTS).collect()
    pivots = stack([r["vector"] for r in sample], dimensions)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        points = stack(vectors.tolist(), dimensions)
        return pd.Series(np.argmax(points @ pivots.T - (pivots ** 2).sum(axis=1) / 2, axis=1) if len(pivots) else 0,
                         index=vectors.index, dtype="int32")

    def near_together(frame: DataFrame, parts: int) -> DataFrame:
        # A crowded pivot is cut by the key's hash, so every partition holds about as many rows.
        order = ("pivot", "mixed")
        return (frame.withColumns({"pivot": nearest("vector"), "mixed": F.xxhash64("key")})
                .repartitionByRange(parts, *order).sortWithinPartitions(*order).coalesce(parts))

    # One block of queries and a few blocks of items make a task; a small table still keeps all cores busy.
    query_parts, item_blocks = max(1, -(-asked // BLOCK)), max(1, -(-rows // BLOCK))
    item_parts = max(-(-item_blocks // BLOCKS), min(item_blocks, items.sparkSession.sparkContext.defaultParallelism))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, Best] = {}
        for batch in batches:
            for asked, tree in zip(batch["asked"], batch["tree"]):
                if asked not in found:
                    found[asked] = Best(pickle.loads(asked), k)
                found[asked].search(pickle.loads(tree))
        for best in found.values():
            held = best.scores > LOWEST
            yield pd.DataFrame({"query_id": np.repeat(best.queries.keys, held.sum(axis=1)),
                                key: best.keys[held], "score": best.scores[held]})

    pairs = (_blocks(near_together(queries, query_parts), dimensions, QUERY_LEAF).withColumnRenamed("tree", "asked")
             .crossJoin(_blocks(near_together(items, item_parts), dimensions, LEAF)))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key))
    return (pairs.mapInPandas(search, f"query_id long, {key} long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
