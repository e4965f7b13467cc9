"""Document fingerprints from closed syncmers.

A closed syncmer is a run of K bytes whose smallest inner run of S bytes (by
hash) lies at either end. Whether a run is chosen depends on its own bytes
alone, so an unchanged passage keeps its anchors however the text around it is
edited. A fingerprint keeps, for each of a fixed number of hash slots, the
anchor with the smallest hash and its place in the text, so two texts can be
compared slot by slot: an anchor matches if it is the same and has moved about
as far as most of the others, so a passage is found at any depth of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.session import new_folder

#: Bytes of an anchor and of its inner runs: a quarter of all positions become anchors.
K, S = 12, 5
SLOTS = 128
#: A slot is four hex digits: 10 bits of the anchor's hash and 6 of its place. Slots without an anchor show this.
EMPTY = "----"
#: Places are offsets in steps of so many bytes, counted round a circle of PLACES; the difference of two places is then
#: the same wherever a passage lies. Anchors match if they moved up to NEAR steps more or less than the others.
STEP, PLACES, NEAR = 256, 64, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the closed syncmers; a shorter text is one anchor, none if empty."""
    if len(data) < K:
        whole = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")
        return np.full(min(1, len(data)), whole, np.uint64), np.zeros(min(1, len(data)), np.int64)
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    count = len(codes) - S + 1
    inner = codes[:count].copy()
    for i in range(1, S):
        inner *= np.uint64(257)
        inner += codes[i:i + count]
    inner = _mixed(inner)
    window = K - S + 1
    smallest, width = inner, 1
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    chosen = np.flatnonzero((inner[:len(smallest)] == smallest) | (inner[window - 1:] == smallest))
    middle = (K - S) // 2
    hashes = inner[chosen] * np.uint64(3) + inner[chosen + middle] * np.uint64(5) + inner[chosen + K - S]
    return _mixed(hashes), chosen


def sketch(text: str) -> np.ndarray:
    """Per slot the anchor bits and place as one number from 0 to 65,535, or -1."""
    data = text.encode("utf-8", "replace")
    hashes, places = anchors(data)
    # Of equal anchors the first in the text counts.
    order = np.argsort(hashes, kind="stable")
    keys = (hashes[order] & ~np.uint64(63)) | (places[order] // STEP % PLACES).astype(np.uint64)
    starts = np.searchsorted(keys, _SLOT_STARTS)
    found = keys[np.minimum(starts, len(keys) - 1)] if len(keys) else np.zeros(SLOTS, np.uint64)
    filled = (starts < len(keys)) & ((found >> np.uint64(57)) == _SLOT_NUMBERS)
    return np.where(filled, (found & np.uint64(0xFFFF)).astype(np.int64), -1)


_SLOT_NUMBERS = np.arange(SLOTS, dtype=np.uint64)
_SLOT_STARTS = _SLOT_NUMBERS << np.uint64(57)


def written(slots: np.ndarray) -> str:
    """The fingerprint as text, four characters per slot."""
    if slots.min() >= 0:
        return slots.astype(">u2").tobytes().hex()
    return "".join(EMPTY if v < 0 else f"{v:04x}" for v in slots.tolist())


def read(fingerprint: str) -> np.ndarray:
    parts = (fingerprint[i:i + 4] for i in range(0, len(fingerprint), 4))
    return np.array([-1 if p == EMPTY else int(p, 16) for p in parts], np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of anchors that two texts have in common at places equally far apart, from 0 to 1.

    The share of agreeing slots estimates common anchors over all distinct
    ones; it is restated as common anchors over the average number of anchors,
    so texts that share half of their content score about one half. Two empty
    texts are alike.
    """
    used = int(((a >= 0) | (b >= 0)).sum())
    if not used:
        return 1.0
    same = (a >= 0) & (b >= 0) & (a >> 6 == b >> 6)
    moved = np.bincount((b[same] - a[same]) % PLACES, minlength=PLACES)
    around = np.concatenate([moved[-NEAR:], moved, moved[:NEAR]])
    share = int(np.convolve(around, np.ones(2 * NEAR + 1, np.int64), "valid").max()) / used
    return 2 * share / (1 + share)


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; null counts as empty, equal texts are equal."""

    @F.pandas_udf("string")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([written(sketch(t or "")) for t in texts], dtype=object)

    return docs.withColumn(out, sketched(F.col(text)))


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of the ``following`` text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(key, text: str, slots: np.ndarray, following: str, next_slots: np.ndarray) -> tuple:
    edited = half_replaced(text, following)
    edited_slots = sketch(edited)
    return (key, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), written(slots),
            written(edited_slots), likeness(slots, edited_slots), likeness(slots, next_slots))


def edit_trial(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text against itself with its last half replaced.

    The replacement is the beginning of the next document by ascending ``key``
    (null keys first, equal keys by text hash; after the last comes the first).
    Returns ``key``, ``n_chars``, ``edited_sha256``, both fingerprints,
    ``near_edited`` and ``near_next``, the likeness to the next document.

    Texts are sorted by range once. Each task compares neighbours as they pass;
    only the first and the last text of every partition are kept to compare
    across the partition borders.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    fields = RESULT + ", part int, first_text string, last_text string"
    width = len(RESULT.split(","))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        first = held = None
        for batch in batches:
            found = []
            for number, current in zip(batch["key"].astype(object), batch["text"]):
                number = None if pd.isna(number) else int(number)
                slots = sketch(current)
                if held is None:
                    first = current
                else:
                    found.append(_compared(*held, current, slots) + (None, None, None))
                held = (number, current, slots)
            if found:
                yield _table(found, fields)
        if held is not None:
            yield _table([(held[0], *(None,) * (width - 1), part, first, held[1])], fields)

    stored = new_folder(docs.sparkSession, "fingerprints")
    compared = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(neighbours, fields)
    # Hex digits carry four bits in eight; this compression halves them on disk.
    compared.write.option("compression", "zstd").parquet(stored)
    done = docs.sparkSession.read.parquet(stored)
    borders = done.filter("part IS NOT NULL").select("key", "part", "first_text", "last_text")
    # One short row per partition is put in order; the texts follow by join.
    parts = borders.select("part")
    turn = Window.orderBy("part")
    following = parts.select(F.col("part").alias("part"), F.coalesce(
        F.lead("part").over(turn), F.min("part").over(Window.partitionBy())).alias("next_part"))
    met = (borders.select("key", "part", "last_text").join(following, "part")
           .join(borders.select(F.col("part").alias("next_part"), F.col("first_text").alias("following")), "next_part")
           .select("key", "last_text", "following"))

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _table([_compared(None if pd.isna(k) else int(k), t, sketch(t), n, sketch(n)) for k, t, n in
                          zip(batch["key"].astype(object), batch["last_text"], batch["following"])], RESULT)

    inside = done.filter("part IS NULL").drop("part", "first_text", "last_text")
    return inside.union(met.mapInPandas(across, RESULT)).withColumnRenamed("key", key)


def _table(rows: list[tuple], fields: str) -> pd.DataFrame:
    names = [field.split()[0] for field in fields.split(",")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    for name, kind in (field.split() for field in fields.split(",")):
        if kind in ("long", "int"):
            frame[name] = frame[name].astype("Int64")
        elif kind == "double":
            frame[name] = frame[name].astype("float64")
    return frame
