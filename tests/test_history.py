"""Running values against a plain scan, with one key spread over many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelyard.operators.history import with_earlier


@pytest.fixture()
def many_partitions(spark):
    """Keeps Spark from merging small partitions, as it would not on large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_earlier_values_equal_a_scan(spark, many_partitions):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}", i, rng.choice([None, i]), rng.randrange(-9, 9))
            for i in rng.sample(range(5000), 2000)]
    frame = spark.createDataFrame(rows, "key string, at long, value long, delta long").repartition(7)
    got = with_earlier(frame, ["key"], "at", {"was": F.col("value")}, {"sum": F.col("delta").cast("decimal(38,0)")})
    expected, latest, sums = [], {}, {}
    for key, at, value, delta in sorted(rows, key=lambda r: r[1]):
        expected.append((key, at, value, delta, latest.get(key), sums.get(key, 0)))
        latest[key] = latest.get(key) if value is None else value
        sums[key] = sums.get(key, 0) + delta
    assert got.columns == ["key", "at", "value", "delta", "was", "sum"]
    assert sorted((*r[:5], int(r[5])) for r in got.collect()) == sorted(expected, key=lambda r: r[:2])
    hot = frame.filter("key = 'hot'").repartitionByRange("key", "at").select(F.spark_partition_id()).distinct()
    assert hot.count() > 1
