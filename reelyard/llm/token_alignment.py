"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut the same bytes into tokens, so every token is an interval.
All intervals are sorted by where they start; where a start reaches the largest
end so far, no token crosses, and a new group begins. Inside a group every token
of the first tokenizer is linked with every token of the second.

Neither vocabulary has a token that runs on after a word into the next space.
Texts are therefore cut there, and each worker remembers the alignment of the
parts it has seen: frequent words are aligned once, not once per occurrence.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.session import cut_lineage, new_folder

WHITE = r" \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space after a character that isn't white space, unless the text ends there.
CUT = re.compile(f"(?<=[^{WHITE}]) (?=.)", re.DOTALL)
#: Parts that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Characters aligned at a time.
BLOCK_CHARS = 3_000_000
#: An id pair is stored as first id * 2**20 + second id.
ID_BITS = 20
#: So many id pairs at most can each make up a share of 1 / FREQUENT of all rows; these are broadcast.
FREQUENT = 100_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: printable Latin-1 as itself, the others from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def coalesce(starts_a, ends_a, starts_b, ends_b) -> tuple[np.ndarray, np.ndarray]:
    """The group of every interval of a and of b; groups are numbered from 0 by position."""
    start, end = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[:len(starts_a)], group[len(starts_a):]


def _ids_of_groups(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often each occurs there."""
    both, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return both >> ID_BITS, both & (1 << ID_BITS) - 1, times


def link_ids(group_a, ids_a, group_b, ids_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs of each group: group, pair, and the number of links between the two ids."""
    at_a, a, times_a = _ids_of_groups(group_a, ids_a)
    at_b, b, times_b = _ids_of_groups(group_b, ids_b)
    partners = np.bincount(at_b, minlength=int(at_a.max(initial=-1)) + 1)
    each = partners[at_a]
    left = np.repeat(np.arange(len(a)), each)
    inside = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each)
    right = (np.cumsum(partners) - partners)[at_a[left]] + inside
    return at_a[left], a[left] << ID_BITS | b[right], times_a[left] * times_b[right]


class Aligner:
    """The two tokenizers of one worker process, and the parts of texts aligned so far."""

    def __init__(self, first: bytes, second: bytes):
        self.first = tokenizers.Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        spelling = _byte_of_character()
        # Special tokens are never produced, so characters outside the spelling don't matter.
        names = {i: token for token, i in self.first.get_vocab().items()}
        self.bytes_a = [bytes(spelling.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, int] = {}
        self.spelled: list[str] = []
        self.sizes = np.zeros((0, len(COUNTS)), np.int64)
        self.pairs, self.links, self.n_pairs = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, parts: list[str]) -> None:
        """Align new parts. A part that either tokenizer changes has no groups."""
        texts = [f" {part}" for part in parts]
        coded = [x.ids for x in self.first.encode_batch(texts, add_special_tokens=False)]
        pieces = self.second.encode(parts, num_threads=1)
        for i, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            if not data == b"".join(map(self.bytes_a.__getitem__, coded[i])) == b"".join(
                    map(self.bytes_b.__getitem__, pieces[i])):
                coded[i], pieces[i] = [], []
        sides = []
        for ids, sizes in ((coded, self.sizes_a), (pieces, self.sizes_b)):
            flat = np.array(list(chain.from_iterable(ids)), np.int64)
            ends = np.cumsum(sizes[flat])
            sides.append((flat, ends - sizes[flat], ends))
        (a, starts_a, ends_a), (b, starts_b, ends_b) = sides
        group_a, group_b = coalesce(starts_a, ends_a, starts_b, ends_b)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(parts)) for ids in (coded, pieces))
        part_of = np.zeros(int(group_a.max(initial=-1)) + 1, np.int64)
        part_of[group_a] = np.repeat(np.arange(len(parts)), n_a)
        at, pairs, links = link_ids(group_a, a, group_b, b)
        count = lambda places, weights=None: np.bincount(places, weights, len(parts)).astype(np.int64)
        sizes = np.stack([n_a, n_b, count(part_of), count(part_of[at], links)], axis=1)
        self.spelled += _spell(group_a, a, group_b, b, part_of, len(parts))
        for part in parts:
            self.parts[part] = len(self.parts)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.n_pairs = np.concatenate([self.n_pairs, count(part_of[at])])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

    def align(self, texts: Sequence[str | None]) -> tuple[np.ndarray, list[str], tuple]:
        """Counts per text, groups per text, and the linked id pairs: pairs per text, the pairs, links of each."""
        split = [CUT.split(text) if text else [] for text in texts]
        if len(self.parts) > REMEMBERED:
            self._forget()
        new = [part for part in dict.fromkeys(chain.from_iterable(split)) if part not in self.parts]
        if new:
            self._learn(new)
        found = [list(map(self.parts.__getitem__, parts)) for parts in split]
        # A text that either tokenizer changes anywhere has no tokens at all.
        found = [places if all(map(self.spelled.__getitem__, places)) else [] for places in found]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.array(list(chain.from_iterable(found)), np.int64)
        owner = np.repeat(np.arange(len(found)), lengths)
        counts = np.zeros((len(found), len(COUNTS)), np.int64)
        for i in range(len(COUNTS)):
            counts[:, i] = np.bincount(owner, self.sizes[flat, i], len(found))
        groups = [";".join(map(self.spelled.__getitem__, places)) for places in found]
        return counts, groups, self._linked(owner, flat, len(found))

    def _linked(self, owner: np.ndarray, flat: np.ndarray, texts: int) -> tuple:
        """Distinct id pairs of every text and their links, from those of its parts."""
        size = len(self.parts) + 1
        both, times = np.unique(owner * size + flat, return_counts=True)
        owner, flat = both // size, both % size
        each = self.n_pairs[flat]
        first = (np.cumsum(self.n_pairs) - self.n_pairs)[flat]
        places = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())
        key = np.repeat(owner, each) << 2 * ID_BITS | self.pairs[places]
        links = self.links[places] * np.repeat(times, each)
        order = np.argsort(key, kind="stable")
        key = key[order]
        begins = np.flatnonzero(np.diff(key, prepend=-1))
        key, links = key[begins], np.add.reduceat(links[order], begins) if len(begins) else links
        return np.bincount(key >> 2 * ID_BITS, minlength=texts), key & (1 << 2 * ID_BITS) - 1, links


def _spell(group_a, a, group_b, b, part_of, parts: int) -> list[str]:
    """The groups of every part as text: ``a1,a2|b1;a3|b2,b3``."""
    group = np.concatenate([group_a, group_b])
    second = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((second, group))
    group, second, ids = group[order], second[order], np.concatenate([a, b])[order].tolist()
    last = np.diff(group, append=-1) != 0
    marks = np.where(last, ";", np.where(np.diff(second, append=0) > 0, "|", ",")).tolist()
    words = [f"{i}{mark}" for i, mark in zip(ids, marks)]
    ends = np.cumsum(np.bincount(part_of[group], minlength=parts)).tolist()
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Whole texts, together until they hold ``BLOCK_CHARS`` characters."""
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None,
                 second: str | None = None, digests: bool = False, pairs: bool = False) -> DataFrame:
    """The alignment of every whole text: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``.

    ``groups`` lists the ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``, or,
    with ``digests``, is the SHA-256 of that list. ``pairs`` adds the distinct
    linked id pairs and how many links each has. ``first`` is the path of a
    byte-level vocabulary (JSON), ``second`` that of a SentencePiece model;
    both default to files in the folder that TOKENIZER_DIR names.

    The first tokenizer reads a space before the text, which the second adds
    itself. Null and empty texts, and texts that a tokenizer changes, have no
    tokens: zeros and an empty ``groups``. Repeated rows and null keys stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (_read(first, "byte_bpe_50k.json"), _read(second, "piece_bpe_32k.model")))
    kind = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    fields = f"key {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string"
    fields += ", pairs array<long>, links array<long>" if pairs else ""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner(*shared.value)
        # Nothing here refers to itself; searching all remembered parts for such cycles would cost a tenth of the time.
        gc.disable()
        try:
            yield from map(pa.RecordBatch.from_pydict, columns_of(aligner, batches))
        finally:
            gc.enable()

    def columns_of(aligner: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            start = 0
            for texts in _blocks(batch.column("text").to_pylist()):
                counts, groups, (each, ids, links) = aligner.align(texts)
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = {"key": batch.column("key").slice(start, len(texts))}
                columns |= {name: counts[:, i] for i, name in enumerate(COUNTS)} | {"groups": groups}
                if pairs:
                    ends = np.concatenate([[0], np.cumsum(each)]).astype(np.int32)
                    columns |= {"pairs": pa.ListArray.from_arrays(ends, ids), "links": pa.ListArray.from_arrays(ends, links)}
                yield columns
                start += len(texts)

    aligned = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(align, fields)
    return aligned.withColumnRenamed("key", key)


def link_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", first: str | None = None,
                    second: str | None = None) -> DataFrame:
    """How well the links of each text agree with the whole corpus.

    An id pair counts once for every text that holds it linked. Beside the
    columns of ``align_tokens`` (``groups`` as digests) each row has ``n_best``,
    the number of links whose pair has the highest count of its first id (ties
    included), and ``count_sum``, the sum of the counts of all its links.
    Texts without tokens have zeros.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "aligned")
    (align_tokens(docs, key, text, first, second, digests=True, pairs=True).withColumnRenamed(key, "key")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder))
    stored = spark.read.parquet(folder)
    linked = (stored.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x"))
              .select("row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links")))
    counted = linked.groupBy("pair").agg(F.count("*").alias("texts"))
    of_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counted = cut_lineage(counted.withColumn("best", F.col("texts") == F.max("texts").over(of_first)))
    rows = counted.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    # At most FREQUENT pairs pass, whatever the size of the corpus. No other pair can fill a task of the join.
    frequent = F.col("texts") * FREQUENT >= rows
    common = F.broadcast(counted.filter(frequent))
    sums = (F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("texts")).alias("count_sum"))
    rare = linked.join(common, "pair", "left_anti").join(counted.filter(~frequent), "pair")
    scores = linked.join(common, "pair").groupBy("row").agg(*sums).union(rare.groupBy("row").agg(*sums))
    scores = scores.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (stored.drop("pairs", "links").join(scores, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]).withColumnRenamed("key", key))
