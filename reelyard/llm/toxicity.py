"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds one weight per word, so it cannot tell an insult aimed at
someone from the same word in harmless company. A factorisation machine also
gives each term a short vector and adds the product of the vectors of every
two terms in a text, so it learns that certain words are toxic together.

The model is fitted on a bounded sample of labelled rows and then scores every
whole text where the text lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.samples import fit_on_sample

#: Terms are runs of ASCII letters and digits (lower-cased) and of non-ASCII characters.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32
                   for b in range(256))

#: Texts scored at a time.
BLOCK = 256
#: Byte lengths of the word beginnings that are terms of their own.
BEGINNINGS = (4, 5)


def hashed_terms(text: str | None, buckets: int) -> np.ndarray:
    """The distinct hashed terms of a whole text; none for null or empty.

    Each word counts, and so do its first four and five bytes: inflected and
    compound forms of an insult share their beginning.
    """
    words = set((text or "").encode("utf-8", "replace").translate(TERM_BYTES).split())
    hashes = list(map(crc32, words))
    for length in BEGINNINGS:
        hashes.extend(crc32(w, length) for w in {w[:length] for w in words})
    return np.unique(np.array(hashes, np.int64) % buckets)


@dataclass
class FactorisationMachine:
    """Bias, one weight and one short vector per known term; the last slot stands for all unknown terms."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        flat, starts = _flat([self.slots[terms] for terms in documents])
        return self.bias + _margins(self.weights, self.vectors, flat, starts)[0]

    def scores(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(documents), -30, 30)))


def _flat(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All slots in one array, each document ending in slot 0 (zero weight) so that none is empty."""
    ends = np.zeros(1, np.int64)
    lengths = np.fromiter((len(d) + 1 for d in documents), np.int64, len(documents))
    flat = np.concatenate([x for d in documents for x in (d, ends)]) if documents else ends[:0]
    return flat, np.cumsum(lengths) - lengths


def _margins(weights, vectors, flat, starts):
    if not len(starts):
        return np.zeros(0), np.zeros((0, vectors.shape[1]))
    chosen = vectors[flat]
    sums = np.add.reduceat(chosen, starts)
    squares = np.add.reduceat(chosen * chosen, starts)
    return np.add.reduceat(weights[flat], starts) + 0.5 * (sums * sums - squares).sum(axis=1), sums


def _far(toxic, counts, share, deviations: float) -> np.ndarray:
    """Where the number of toxic texts is that many standard deviations from what ``share`` lets expect."""
    return np.abs(toxic - counts * share) >= deviations * np.sqrt(counts * share * (1 - share))


def _telling_terms(documents: Sequence[np.ndarray], y: np.ndarray, buckets: int, min_documents: int,
                   min_deviations: float, pair_deviations: float, leading: int) -> np.ndarray:
    """Terms that tell toxic texts from clean ones, by themselves or beside another term."""
    lengths = np.fromiter((len(d) for d in documents), np.int64, len(documents))
    counts, toxic = (np.zeros(buckets, np.int64) for _ in range(2))
    for terms, mark in zip(documents, y):
        counts[terms] += 1
        toxic[terms] += int(mark)
    mean = y.mean() if len(y) else 0.0
    if not 0 < mean < 1:
        return np.zeros(0, np.int64)
    often = counts >= min_documents
    telling = often & _far(toxic, counts, mean, min_deviations)
    # Beside a term that leans towards toxic texts, another may decide although its own share is the average.
    lean = np.where(often, (toxic - counts * mean) / np.sqrt(np.maximum(counts, 1)), 0)
    first = np.argsort(-lean, kind="stable")[:leading]
    first = first[lean[first] > 0]
    place = np.full(buckets, -1, np.int32)
    place[first] = np.arange(len(first))
    places = [found[found >= 0] for found in (place[terms] for terms in documents)]
    holders = np.repeat(np.arange(len(documents), dtype=np.int32), [len(found) for found in places])
    holders = holders[np.argsort(np.concatenate([*places, np.zeros(0, np.int32)]), kind="stable")]
    for term, texts in zip(first, np.split(holders, np.cumsum(counts[first])[:-1])):
        marks = y[texts]
        # One text of the average kind is added, so that no share is 0 or 1.
        share = (marks.sum() + mean) / (len(texts) + 1)
        beside = np.concatenate([documents[i] for i in texts])
        together = np.bincount(beside, minlength=buckets)
        toxic_together = np.bincount(beside, np.repeat(marks, lengths[texts]), buckets)
        partners = (together >= min_documents) & _far(toxic_together, together, share, pair_deviations)
        partners[term] = False
        if partners.any():
            telling |= partners
            telling[term] = True
    return np.flatnonzero(telling)


def fit(documents: Sequence[np.ndarray], labels: Sequence[int], buckets: int, factors: int = 4,
        min_documents: int = 5, min_deviations: float = 4.0, pair_deviations: float = 6.0, leading: int = 1000,
        steps: int = 1500, rate: float = 0.1, shrink: float = 5e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss.

    A term takes part only if at least ``min_documents`` labelled documents
    hold it and it tells something: its share of toxic ones lies
    ``min_deviations`` standard deviations from the overall share, or, among
    the documents that hold one of the ``leading`` terms most typical of toxic
    texts, ``pair_deviations`` from the share there. The second way admits
    words that are as common in clean texts and matter only beside an insult;
    the thousands of chance words in a long text add nothing. After every step
    weights also move towards zero by ``shrink`` times their step size.
    """
    y = np.asarray(labels, np.float64)
    mean = y.mean() if len(y) else 0.0
    known = _telling_terms(documents, y, buckets, min_documents, min_deviations, pair_deviations, leading)
    slots = np.zeros(buckets, np.int64)
    slots[known] = np.arange(1, len(known) + 1)
    rng = np.random.default_rng(seed)
    weights = np.zeros(len(known) + 1)
    vectors = rng.normal(0, 0.01, (len(known) + 1, factors))
    vectors[0] = 0
    share = np.clip(mean, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    known_terms = [d[d > 0] for d in (slots[terms] for terms in documents)]
    seen_w, seen_v, seen_b = np.full(len(weights), 1e-2), np.full(vectors.shape, 1e-2), 1e-2
    batches = max(1, len(y) // 128)
    for _ in range(-(-steps // batches) if len(known) else 0):
        for batch in np.array_split(rng.permutation(len(y)), batches):
            flat, starts = _flat([known_terms[i] for i in batch])
            margins, sums = _margins(weights, vectors, flat, starts)
            error = (1 / (1 + np.exp(-np.clip(bias + margins, -30, 30))) - y[batch]) / len(batch)
            lengths = np.diff(np.append(starts, len(flat)))
            each = np.repeat(error, lengths)
            slope_w = np.bincount(flat, each, len(weights))
            pull = each[:, None] * (np.repeat(sums, lengths, axis=0) - vectors[flat])
            slope_v = np.stack([np.bincount(flat, pull[:, f], len(weights)) for f in range(factors)], axis=1)
            slope_w[0], slope_v[0] = 0, 0
            seen_w += slope_w ** 2
            seen_v += slope_v ** 2
            seen_b += error.sum() ** 2
            step_w, step_v = rate / np.sqrt(seen_w), rate / np.sqrt(seen_v)
            weights -= step_w * slope_w
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step_w * shrink, 0)
            vectors -= step_v * slope_v
            vectors = np.sign(vectors) * np.maximum(np.abs(vectors) - step_v * shrink, 0)
            bias -= rate / np.sqrt(seen_b) * error.sum()
    return FactorisationMachine(slots, bias, weights, vectors)


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                    label: str = "toxic", sample_rows: int = 12_000, buckets: int = 1 << 18) -> DataFrame:
    """Every row of ``docs`` with ``toxicity`` between 0 and 1 (higher: toxic is likelier).

    ``labels`` holds the rows the model may learn from; at most ``sample_rows``
    of them (a documented bound, chosen by a hash of the key) reach the fit.
    Null and empty texts get the model's bias, null labels are ignored, and
    without any label every score is the same small number. A column of
    ``docs`` named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_on_sample(
        docs, labels, key, text, label, sample_rows, lambda text: hashed_terms(text, buckets).astype(np.int32).tobytes(),
        lambda terms, marks: fit([np.frombuffer(t, np.int32) for t in terms], marks, buckets)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        for texts in batches:
            # A few texts at a time, so that the terms of long ones need little room.
            scores = [machine.scores([hashed_terms(t, buckets) for t in texts[start:start + BLOCK]])
                      for start in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn("toxicity", score(F.col(text)))
