"""Near-duplicate groups by SimHash with a byte-position inverted index.

Every text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the hashes of the text's word shingles. Two fingerprints that differ
in at most three bits differ in at most three of their eight bytes, so they
share at least five bytes at the same positions.

An index of single bytes would put a 256th of the corpus into every posting
list, so each posting holds the bytes at several positions at once. The
position sets are chosen so that any five positions contain one of them, which
makes the search exact: every pair that shares five bytes meets in a posting.
For the pairs that meet, the shared positional bytes are tallied, pairs below
the guaranteed count are dropped, and the bit distance of the rest is checked.

Equal fingerprints are merged before the search, and a posting list with many
members is split over several tasks, so neither exact copies nor large groups
of near copies pile up in one place. Each task links the members it found
connected to the smallest of them, and never returns all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.components import linked_groups
from reelyard.session import cut_lineage

HASH_SEED = 42
BYTES = 8
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _index_positions() -> list[tuple[int, ...]]:
    """Sets of four byte positions such that any five of the eight positions contain one.

    Greedy cover: take the set that covers most of the fives not yet covered.
    """
    open_fives = {frozenset(c) for c in combinations(range(BYTES), 5)}
    chosen = []
    while open_fives:
        best = max(combinations(range(BYTES), 4), key=lambda s: sum(five.issuperset(s) for five in open_fives))
        chosen.append(best)
        open_fives = {five for five in open_fives if not five.issuperset(best)}
    return chosen


INDEX_POSITIONS = _index_positions()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text over word shingles, ASCII letters lower-cased; 0 without words.

    Words are what ASCII white space separates. A text with fewer words than a
    shingle has one shingle, the whole word sequence.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    columns = np.frombuffer(digests, np.uint8).reshape(-1, BYTES)
    counts = np.stack([np.bincount(columns[:, i], minlength=256) for i in range(BYTES)]) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(columns)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the 16 lower-case hex digits of each whole text's SimHash (all zeros without words)."""

    @F.pandas_udf("string")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([f"{fingerprint(t, shingle_words):016x}" for t in texts], dtype=object)

    return docs.withColumn(out, hashed(F.col(text)))


#: Members of a posting that one task compares with each other.
BLOCK = 2048


def _stars(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between two blocks of one posting: each member to the smallest one it is connected with."""
    same = left is right
    values = left if same else np.concatenate([left, right])
    offset = 0 if same else len(left)
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    needed = BYTES - max_bits
    for start in range(0, len(left), 64):
        differing = left[start:start + 64, None] ^ right[None, :]
        shared = (differing.view(np.uint8).reshape(*differing.shape, BYTES) == 0).sum(axis=2, dtype=np.uint8)
        near = (shared >= needed) & (np.bitwise_count(differing.view(np.uint64)) <= max_bits)
        for a, b in np.argwhere(near).tolist():
            x, y = root(start + a), root(offset + b)
            if x != y:
                small, large = (x, y) if values[x] < values[y] else (y, x)
                parent[large] = small
    return [(int(values[i]), int(values[root(i)])) for i in range(len(values)) if parent[i] != i]


def near_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``codes`` has one row per distinct fingerprint in the long column ``code``.
    Two fingerprints are connected by the returned links exactly if a chain of
    steps of at most ``max_bits`` (up to three) leads from one to the other.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index is exact for distances of 0 to 3 bits")
    masks = [sum(0xFF << (8 * p) for p in positions) for positions in INDEX_POSITIONS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).cast("byte").alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)))
    postings = codes.select("code", F.explode(keys).alias("key")).select("key.part", "key.value", "code")
    sizes = postings.groupBy("part", "value").agg(F.count("*").alias("members")).filter("members > 1")
    met = (postings.join(sizes, ["part", "value"])
           .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
           .withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))
           # A member of block i goes to every pair of blocks that i belongs to.
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("part", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "block", "code"))
    group = ["part", "value", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch])
            found, waiting = _compare_groups(rows, group, max_bits)
            yield found
        if waiting is not None:
            yield _compare_groups(waiting, group, max_bits, last=True)[0]

    return met.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a long, b long").distinct()


def _compare_groups(rows: pd.DataFrame, group: list[str], max_bits: int, last: bool = False):
    """Links within the groups of sorted ``rows``, and the rows of the last group, which may go on."""
    keys = rows[group].to_numpy(np.int64)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    ends = [*cuts.tolist(), *([len(rows)] if last else [])]
    codes, blocks = rows["code"].to_numpy(np.int64), rows["block"].to_numpy()
    links, start = [], 0
    for end in ends:
        low, high = keys[start, 2:]
        left = right = codes[start:end]
        if low != high:
            left, right = left[blocks[start:end] == low], left[blocks[start:end] == high]
        links += _stars(left, right, max_bits)
        start = end
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64"), rows.iloc[start:]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Columns ``key``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over fingerprints
    at most ``max_bits`` bits apart, the row's own included. Null, empty and
    blank texts share the fingerprint zero and are linked like any others.
    Repeated rows come back as often as they came in. A row with a null key
    belongs to its group; the component is null only if all its keys are.
    """
    codes = cut_lineage(fingerprints(docs.select(key, text), text, "_hex", shingle_words)
                        .select(F.col(key).alias("_key"), "_hex",
                                F.conv("_hex", 16, -10).cast("long").alias("code")))
    firsts = codes.groupBy("code").agg(F.min("_key").alias("first"))
    groups = linked_groups(near_links(firsts.select("code"), max_bits))
    grouped = firsts.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("component", "code").alias("root"))
    components = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (codes.join(grouped.select("code", "root"), "code").join(components, "root")
            .select(F.col("_key").alias(key), F.col("_hex").alias("fingerprint"), "component_id"))
