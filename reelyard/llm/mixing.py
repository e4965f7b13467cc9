"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words by its weight, at most a set multiple of
what it has. That gives every document of a source the same expected number of
copies, usually a fraction. Rounding each document on its own would let the
totals drift. Dependent rounding instead takes two documents with fractional
copies and moves words from one to the other, in a random direction with the
odds that keep both expectations, until one has a whole number of copies. The
words taken from a source are thereby exact up to the last document.

Documents are paired inside bounded blocks. The one fractional document left
in each block goes on to the next level of a reduction tree, where those are
paired again, until one is left per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.numbering import number_rows
from reelyard.session import cut_lineage

#: Documents that one task pairs with each other.
BLOCK_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source: ``source_size``, and ``target``, its share of all sizes by weight.

    ``sizes`` has columns ``source`` and ``size``. Sources in code-point order,
    null last, take ``weights`` in turn, repeating. No target is above ``most``
    times the source's size; the excess is shared again by weight among the
    others. One row per source is all that is sorted.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = cut_lineage(totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place)))
    limit = F.col("source_size") * float(most)
    level, capped = 0.0, -1
    while True:
        # Sources whose share at this level passes their limit stay at the limit; the level rises for the rest.
        full = F.col("weight") * F.lit(level) >= limit
        total, used, open_weight, now = weighted.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).cast("double"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count(F.when(full, 1))).first()
        if now == capped or not open_weight:
            return weighted.withColumn("target", F.least(F.col("weight") * F.lit(level), limit)).drop("weight")
        level, capped = (total - used) / open_weight, now


def round_block(expected: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Whole copies per document, and the index of the one still fractional (-1: none).

    The sum of copies times sizes stays what it was, but for that document.
    """
    whole = np.floor(expected)
    part = expected - whole
    held = -1
    draws = rng.random(len(part))
    for i in np.flatnonzero(part > 1e-9):
        if sizes[i] == 0:
            part[i] = draws[i] < part[i]
        elif held < 0:
            held = i
        else:
            a, b = sizes[held], sizes[i]
            gain = min((1 - part[held]) * a, part[i] * b)
            loss = min(part[held] * a, (1 - part[i]) * b)
            moved = gain if draws[i] * (gain + loss) < loss else -loss
            part[held] += moved / a
            part[i] -= moved / b
            done = [k for k in (held, i) if not 1e-9 < part[k] < 1 - 1e-9]
            for k in done:
                part[k] = round(part[k])
            held = next((k for k in (held, i) if k not in done), -1)
    return whole + part, int(held)


def mix(items: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Columns ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row.

    Null and negative sizes count as 0; a source without words has target 0 and
    its rows get no copies. No row gets more than ``most`` copies. The result
    depends on the rows alone, not on how they are stored.
    """
    rows = items.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    # Documents of similar length share a block, the longest first.
    mixed_up = F.xxhash64(F.col("key").cast("string"), "source")
    numbered = cut_lineage(number_rows(rows, ["source"], [F.col("size").desc(), mixed_up, F.col("key")], out="place"))
    targets = source_targets(numbered.select("source", "size"), weights, most).withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (numbered.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumns({"copies": expected, "open": F.lit(True)}))
    schema, columns = level.schema, level.columns

    def pair_up(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        seed = crc32(f"{block['source'][0]}/{block['place'][0]}".encode("utf-8", "replace"))
        copies, held = round_block(block["copies"].to_numpy(float), block["size"].to_numpy(float),
                                   np.random.default_rng(seed))
        return block.assign(copies=copies, open=block.index == held)[columns]

    decided, span = [], BLOCK_ROWS
    while True:
        done = cut_lineage(level.groupBy("source", F.floor(F.col("place") / span)).applyInPandas(pair_up, schema))
        decided.append(done.filter(~F.col("open")))
        level = done.filter("open")
        left = level.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if left <= 1:
            # The last document of a source takes the nearest whole number: at most half its length is off.
            decided.append(level.withColumn("copies", F.round("copies")))
            break
        span *= BLOCK_ROWS
    return reduce(DataFrame.union, decided).select(
        F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target",
        F.col("copies").cast("int").alias("copies"))
