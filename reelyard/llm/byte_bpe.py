"""Byte-level BPE encoding and decoding with recursive queries in each partition.

A text is cut into pieces by the vocabulary's split pattern, and every piece is
encoded on its own. Pieces repeat, so a worker encodes each new piece once: an
embedded database holds one row per token position, joins neighbouring tokens
with the merge table, and a recursive query contracts the leftmost pair of the
lowest rank in every piece until no pair is left. Decoding joins the ids of
whole texts with the vocabulary and puts them together by an ordered
aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the 50k byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One row per token position, placed by piece number (upper half) and position in the piece (lower half). A step
#: contracts one pair in every open piece: it rewrites the left token and drops the right one. Pieces without a pair
#: are closed and leave the recursion.
ENCODE_SQL = """
WITH RECURSIVE state(place, token, open) AS (
    SELECT piece::BIGINT * 4294967296 + pos, token, true FROM pieces
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT place, token, before, place >> 32 AS piece,
               merged::BIGINT * 4294967296 + (place & 4294967295) AS choice
        FROM (SELECT place, token, lag(place) OVER near AS before,
                     CASE WHEN lead(place) OVER near >> 32 = place >> 32 THEN lead(token) OVER near END AS following
              FROM state WHERE open WINDOW near AS (ORDER BY place)) AS tokens
        LEFT JOIN merges ON first_token = token AND second_token = following),
    best AS (SELECT piece, min(choice) AS choice FROM pairs GROUP BY piece)
    SELECT place, CASE WHEN pairs.choice = best.choice THEN (best.choice >> 32)::INTEGER ELSE token END,
           best.choice IS NOT NULL
    FROM pairs JOIN best USING (piece)
    WHERE best.choice IS NULL OR before IS NULL
       OR before <> piece * 4294967296 + (best.choice & 4294967295)))
SELECT (place >> 32)::INTEGER AS piece, token FROM state WHERE NOT open ORDER BY place
"""

#: Vocabulary entries are hex text here, since strings aggregate and byte strings do not.
DECODE_SQL = """
SELECT string_agg(spelling, '' ORDER BY pos) AS spelled
FROM ids LEFT JOIN vocabulary USING (token) GROUP BY part ORDER BY part
"""

#: Pieces that a worker remembers before it forgets all but those in the texts at hand.
REMEMBERED = 400_000
#: Bytes of new pieces, or of ids, that one query takes; longer ids are decoded in parts.
QUERY_BYTES = 1_000_000


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as file:
        return file.read()


class ByteBPE:
    """Encoder and decoder of one worker process; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._store("merges", first_token=first, second_token=second, merged=merged)
        tokens = np.fromiter(ranks.values(), np.int32, len(ranks))
        self._store("vocabulary", token=tokens, spelling=[token.hex() for token in ranks])
        self.known = np.zeros(int(tokens.max()) + 1, bool)
        self.known[tokens] = True
        self.encoded: dict[str, bytes] = {}

    def _store(self, name: str, **columns) -> None:
        self.database.register("incoming", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.database.unregister("incoming")

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of every whole text; none for null or empty."""
        split = [self.pattern.findall(text or "") for text in texts]
        if len(self.encoded) > REMEMBERED:
            self.encoded = {piece: self.encoded[piece] for piece in set(chain.from_iterable(split)) & self.encoded.keys()}
        new = sorted(set(filterfalse(self.encoded.__contains__, chain.from_iterable(split))))
        for batch in _batches((piece, piece.encode("utf-8", "replace")) for piece in new):
            self._encode_pieces(batch)
        return [b"".join(map(self.encoded.__getitem__, pieces)) for pieces in split]

    def _encode_pieces(self, batch: list[tuple[str, bytes]]) -> None:
        number, position = _positions([len(data) for _, data in batch])
        start = self.single[np.frombuffer(b"".join(data for _, data in batch), np.uint8)]
        self._store("pieces", piece=number, pos=position, token=start)
        found = self.database.execute(ENCODE_SQL).fetchnumpy()
        ends = np.cumsum(np.bincount(found["piece"], minlength=len(batch))) * 4
        ids = np.asarray(found["token"]).astype("<u4").tobytes()
        begin = 0
        for (piece, _), end in zip(batch, ends.tolist()):
            self.encoded[piece] = ids[begin:end]
            begin = end

    def decode(self, encoded: Sequence[bytes | None]) -> list[bytes]:
        """The bytes that every sequence of ids stands for; an id outside the vocabulary is an error."""
        spelled: list[list[bytes]] = [[] for _ in encoded]
        parts = ((row, ids[start:start + QUERY_BYTES]) for row, ids in enumerate(encoded)
                 for start in range(0, len(ids or b""), QUERY_BYTES))
        for batch in _batches(parts):
            tokens = np.frombuffer(b"".join(ids for _, ids in batch), "<u4")
            if tokens.max() >= len(self.known) or not self.known[tokens].all():
                raise ValueError("an id is not in the vocabulary")
            number, position = _positions([len(ids) // 4 for _, ids in batch])
            self._store("ids", part=number, pos=position, token=tokens.astype(np.int32))
            for (row, _), (text,) in zip(batch, self.database.execute(DECODE_SQL).fetchall()):
                spelled[row].append(bytes.fromhex(text))
        return [b"".join(parts) for parts in spelled]


def _batches(parts: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Pairs of an owner and its bytes, together until they hold ``QUERY_BYTES``."""
    batch, size = [], 0
    for owner, data in parts:
        batch.append((owner, data))
        size += len(data)
        if size >= QUERY_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _positions(lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Group number and position inside the group for groups of the given lengths."""
    sizes = np.array(lengths, np.int64)
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), position


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBPE:
    """The codec of this worker process for a vocabulary."""
    return ByteBPE(rank_file)


def default_ranks() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _by_batch(frame: DataFrame, column: str, ranks: str | None, kind: str,
              work: Callable[[ByteBPE, list], list | pd.DataFrame]) -> Column:
    """A column of ``kind`` that each worker's codec makes from batches of ``column``."""
    shared = frame.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))
    table = kind.startswith("struct")

    def convert(values: pd.Series) -> pd.Series | pd.DataFrame:
        made = work(codec(shared.value), values.tolist())
        return made if table else pd.Series(made, dtype=object)

    if table:
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            yield from map(convert, batches)
    else:
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from map(convert, batches)
    return F.pandas_udf(run, kind)(F.col(column))


def encode(docs: DataFrame, text: str = "text", ids: str = "token_ids", ranks: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (an empty value, not null). An existing
    column of that name is replaced; all others stay as they are.
    """
    return docs.withColumn(ids, _by_batch(docs, text, ranks, "binary", ByteBPE.encode))


def decode(docs: DataFrame, ids: str = "token_ids", out: str = "decoded", ranks: str | None = None) -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for (empty for null or no ids)."""
    return docs.withColumn(out, _by_batch(docs, ids, ranks, "binary", ByteBPE.decode))


def _round_trip(bpe: ByteBPE, texts: list) -> pd.DataFrame:
    """Ids and digests, a few texts at a time so that ids and bytes of long texts need little room."""
    rows = []
    for start in range(0, len(texts), 500):
        encoded = bpe.encode(texts[start:start + 500])
        rows += [(len(ids) // 4, ids, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
                 for ids, text in zip(encoded, bpe.decode(encoded))]
    return pd.DataFrame(rows, columns=["n_tokens", "token_ids", "ids_sha256", "decoded_sha256"])


def round_trip(docs: DataFrame, text: str = "text", with_ids: bool = True, ranks: str | None = None) -> DataFrame:
    """``docs`` encoded and decoded again in one pass, so that one worker serves both directions.

    Adds ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` (of the bytes decoded
    from the ids) and, if wanted, ``token_ids``.
    """
    fields = ["n_tokens", *(["token_ids"] if with_ids else []), "ids_sha256", "decoded_sha256"]
    kinds = {"n_tokens": "long", "token_ids": "binary"}
    kind = f"struct<{','.join(f'{f}:{kinds.get(f, 'string')}' for f in fields)}>"
    coded = _by_batch(docs, text, ranks, kind, lambda bpe, texts: _round_trip(bpe, texts)[fields])
    return docs.withColumn("_coded", coded).withColumns({f: F.col("_coded")[f] for f in fields}).drop("_coded")
