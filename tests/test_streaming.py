"""Streams equal their batch forms, across a stop and restart, with late and repeated rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from reelyard.operators.engagement import engagement_counts
from reelyard.operators.feeds import activity_log
from reelyard.operators.ledger import wallet_balances
from reelyard.plans.common import tables
from reelyard.streaming import activities, engagement, ledger

FAR = "9999-01-01T00:00:00Z"


def _split(spark, location, name, folder, parts=4):
    """Write the table as ``parts`` files in shuffled order; return their paths in arrival order."""
    staging = f"{folder}/staging/{name}"
    spark.read.parquet(os.path.join(location, f"{name}.parquet")).repartition(parts, F.rand(3)).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _deliver(files, target, start, stop, prefix="part"):
    """Place files [start, stop) in the watched folder (an arrival); a new prefix redelivers them."""
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files[start:stop], start):
        os.link(f, os.path.join(target, f"{prefix}-{i:03d}.parquet"))


def _same(a, b):
    def rows(df):
        return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())
    got, expected = rows(a), rows(b.select(*a.columns))
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_engagement_stream_runs_from_a_session_without_rocksdb(spark, sf001, scratch_dir):
    plain = spark.newSession()
    plain.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    likes = _split(spark, sf001, "likes", scratch_dir, parts=1)
    comments = _split(spark, sf001, "comments", scratch_dir, parts=1)
    _deliver(likes, f"{scratch_dir}/in/likes", 0, 1)
    _deliver(comments, f"{scratch_dir}/in/comments", 0, 1)
    got = engagement.run_engagement_counts(plain, f"{scratch_dir}/in/likes", f"{scratch_dir}/in/comments",
                                           f"{scratch_dir}/state")
    assert got.count() > 0
    assert plain.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")
