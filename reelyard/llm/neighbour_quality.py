"""Document quality by a vote of the most similar labelled documents.

Every text becomes a vector of how often each three-character pattern of
character kinds occurs (letters of either case, digits, breaks, punctuation,
symbols) and how many of its words are repeats, and of how often each hashed
word occurs. Latent-semantic projections, fitted on a bounded sample of
labelled texts, pack layout and words into a few dozen numbers each. There is
one vote by layout and one by words; their odds are multiplied, so a vote that
tells nothing changes nothing. The labelled vectors are broadcast; each partition multiplies its
documents against all of them in blocks, and every labelled document votes
with a weight that falls steeply with its angle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.samples import fit_on_sample

PATTERNS = 16 ** 3
#: Shares of distinct words below which a text counts as repetitive, one term each.
REPETITION_STEPS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
REPETITION_WEIGHT = 3.0
LAYOUT = PATTERNS + len(REPETITION_STEPS)
#: Slots that lower-cased words are hashed to.
WORDS = 1 << 12
#: Documents multiplied with the labelled vectors at a time.
BLOCK = 256


def _character_kinds() -> np.ndarray:
    """A kind from 0 to 15 for every byte."""
    kinds = np.zeros(256, np.int16)
    for byte in range(128):
        char = chr(byte)
        if "a" <= char <= "z":
            kinds[byte] = 0
        elif "A" <= char <= "Z":
            kinds[byte] = 1
        elif "0" <= char <= "9":
            kinds[byte] = 2
        elif char == "\n":
            kinds[byte] = 3
        elif char.isspace():
            kinds[byte] = 4
        elif char in ".,;:":
            kinds[byte] = 5
        elif char in "!?":
            kinds[byte] = 6
        elif char in "'\"-()[]{}":
            kinds[byte] = 7
        else:
            kinds[byte] = 8 + byte % 8
    return kinds


KINDS = _character_kinds()


def features(texts: Sequence[str | None]) -> np.ndarray:
    """One row of pattern, repetition and word terms per whole text; all zero for null or empty."""
    out = np.zeros((len(texts), LAYOUT + WORDS), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode("utf-8", "replace")
        kinds = KINDS[np.frombuffer(data, np.uint8)]
        if len(kinds) >= 3:
            patterns = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
            row[:PATTERNS] = np.log1p(np.bincount(patterns, minlength=PATTERNS) * (1000 / len(kinds)))
        words = data.split()
        if words:
            distinct = len(set(words)) / len(words)
            row[PATTERNS:LAYOUT] = [REPETITION_WEIGHT * (distinct < step) for step in REPETITION_STEPS]
            hashes = np.fromiter(map(crc32, data.lower().split()), np.int64, len(words))
            row[LAYOUT:] = np.log1p(np.bincount(hashes % WORDS, minlength=WORDS) * (1000 / len(words)))
    return out


def packed(text: str | None) -> bytes:
    """The terms of a text that aren't zero: their places (16 bits each), then their values."""
    row = features([text])[0]
    places = np.flatnonzero(row)
    return places.astype(np.uint16).tobytes() + row[places].tobytes()


def unpacked(rows: Sequence[bytes]) -> np.ndarray:
    out = np.zeros((len(rows), LAYOUT + WORDS), np.float32)
    for row, data in zip(out, rows):
        count = len(data) // 6
        row[np.frombuffer(data, np.uint16, count)] = np.frombuffer(data[2 * count:], np.float32)
    return out


@dataclass
class NeighbourVote:
    """The projections of layout and words, and the labelled vectors with their labels."""

    projections: tuple[np.ndarray, np.ndarray]
    vectors: tuple[np.ndarray, np.ndarray]
    labels: np.ndarray
    prior: float
    steepness: int = 32

    def votes(self, rows: np.ndarray, part: int) -> np.ndarray:
        """Share of the weighted votes for label 1; the overall share where nothing is similar."""
        similar = _unit(rows @ self.projections[part]) @ self.vectors[part].T
        weights = np.maximum(similar, 0).astype(np.float64) ** self.steepness
        # A thousandth of one full vote for the prior decides only where no neighbour is close.
        return (weights @ self.labels + 1e-3 * self.prior) / (weights.sum(axis=1) + 1e-3)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of label 1 from both votes; the overall share where nothing is similar."""
        out = np.empty(len(texts))
        if not 0 < self.prior < 1 or not len(self.labels):
            out[:] = self.prior
            return out
        for start in range(0, len(texts), BLOCK):
            rows = features(texts[start:start + BLOCK])
            odds = _log_odds(self.votes(rows[:, :LAYOUT], 0)) + _log_odds(self.votes(rows[:, LAYOUT:], 1))
            out[start:start + BLOCK] = 1 / (1 + np.exp(_log_odds(self.prior) - odds))
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _log_odds(share):
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _main_directions(blocks: Callable[[], Iterator[np.ndarray]], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """A projection that weighs terms by rarity and keeps the main directions, and the projected rows.

    ``blocks`` yields the rows, some at a time, as often as it is called.
    """
    count, held = 0, 0
    for rows in blocks():
        count, held = count + len(rows), held + np.count_nonzero(rows, axis=0)
    rarity = (np.log((1 + count) / (1 + held)) + 0.1).astype(np.float32)

    def weighted() -> Iterator[np.ndarray]:
        for rows in blocks():
            yield _unit(rows * rarity)

    used = np.count_nonzero(held)
    projection = np.zeros((len(rarity), min(dimensions, max(1, used))), np.float32)
    if used:
        # Repeated multiplication turns random directions into the main ones; a full decomposition would need more room.
        directions = np.random.default_rng(7).normal(size=(len(rarity), min(2 * dimensions, used))).astype(np.float32)
        for _ in range(12):
            directions = np.linalg.qr(sum(rows.T @ (rows @ directions) for rows in weighted()))[0]
        turn = np.linalg.svd(np.concatenate([rows @ directions for rows in weighted()]), full_matrices=False)[2]
        projection = directions @ turn[:projection.shape[1]].T
    return rarity[:, None] * projection, np.concatenate([rows @ projection for rows in weighted()])


def fit(rows: Sequence[bytes], labels: Sequence[int], dimensions: int = 32) -> NeighbourVote:
    """Find the main directions of layout and of words in the packed terms of the sample."""
    marks = np.asarray(labels, np.float64)

    def part(columns: slice) -> Callable[[], Iterator[np.ndarray]]:
        return lambda: (unpacked(rows[start:start + BLOCK])[:, columns] for start in range(0, max(1, len(rows)), BLOCK))

    layout, layout_vectors = _main_directions(part(slice(LAYOUT)), dimensions)
    words, word_vectors = _main_directions(part(slice(LAYOUT, None)), dimensions)
    prior = float(marks.mean()) if len(marks) else 0.5
    return NeighbourVote((layout, words), (_unit(layout_vectors), _unit(word_vectors)), marks, prior)


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   label: str = "quality", sample_rows: int = 4_000) -> DataFrame:
    """Every row of ``docs`` with ``quality_score`` between 0 and 1 (higher: label 1 is likelier).

    ``labels`` holds the rows the vote may use; at most ``sample_rows`` of them
    (a documented bound, chosen by a hash of the key) are kept as neighbours.
    Null and empty texts resemble nothing and get the share of label 1 among
    the neighbours, or 0.5 if there are none. A column of ``docs`` named
    ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        fit_on_sample(docs, labels, key, text, label, sample_rows, packed, fit))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn("quality_score", score(F.col(text)))
