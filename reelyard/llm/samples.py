"""Small models fitted on bounded samples of labelled rows, in one task of the cluster."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fit_on_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int,
                  terms: Callable[[str], bytes], fit: Callable[[list[bytes], np.ndarray], Model],
                  max_bytes: int = 200_000_000) -> Model:
    """``fit`` of the terms and labels (0 or 1) of at most ``rows`` labelled texts, in a repeatable order.

    Rows are chosen by a hash of their key before any text moves. Their terms
    are taken where the texts lie and meet in one task; only the model reaches
    the driver. ``max_bytes`` bounds the terms held at once: a text whose terms
    no longer fit is left out, and the next ones are still tried. Rows without a
    key, a text or a 0/1 label teach nothing; a key that is labelled more than
    once counts once, with its highest label.
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(F.col("_key").cast("string")), "_key").limit(rows))

    @F.pandas_udf("binary")
    def taken(texts: pd.Series) -> pd.Series:
        return pd.Series([terms(t) for t in texts], index=texts.index, dtype=object)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, marks, size = [], [], 0
        for batch in batches:
            for data, mark in zip(batch["terms"], batch["label"]):
                if size + len(data) <= max_bytes:
                    size += len(data)
                    found.append(data)
                    marks.append(mark)
        yield pd.DataFrame({"model": [pickle.dumps(fit(found, np.array(marks, np.int64)))]})

    texts = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sample = texts.join(F.broadcast(chosen), "_key").select(
        F.xxhash64(F.col("_key").cast("string")).alias("order"), F.xxhash64("_text").alias("then"),
        taken("_text").alias("terms"), F.col("_label").alias("label"))
    # At most ``rows`` rows meet here.
    model = sample.repartition(1).sortWithinPartitions("order", "then").mapInPandas(learn, "model binary").first()
    return pickle.loads(model["model"]) if model is not None else fit([], np.zeros(0, np.int64))
