"""Pages as of a moment, overdrafts and suggestions against reference SQL that compares everything with everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelyard.operators import suggestions
from reelyard.operators.ledger import overdrafts
from reelyard.plans import feeds, ledger
from tests.compare import assert_same, duck, read_sql

JOBS = {"login_pages": feeds.login_pages, "follow_suggestions": feeds.follow_suggestions,
        "wallet_overdrafts": ledger.wallet_overdrafts}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, name, folder):
    location = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, location), duck(location), read_sql(name))


def test_a_busy_wallet_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        entries = spark.range(6_000).selectExpr(
            "cast(id AS string) AS id", "if(id % 3 = 0, concat('w', id % 40), 'treasury') AS owner", "'USDC' AS mint",
            "cast(if(id = 100, 500, if(id % 2 = 0, -3, 2)) AS decimal(38,0)) AS delta",
            "timestamp_seconds(id DIV 5) AS created_at")
        got = {r.owner: r for r in overdrafts(entries.repartition(5)).collect()}
        balance, seen = {}, {}
        by_time = entries.groupBy("owner", "created_at").agg(F.sum("delta").alias("delta")).orderBy("created_at").collect()
        for r in by_time:
            balance[r.owner] = balance.get(r.owner, 0) + r.delta
            seen.setdefault(r.owner, []).append((balance[r.owner], r.created_at))
        expected = {o: (min(t for b, t in rows if b < 0), *min(rows), rows[-1][0]) for o, rows in seen.items() if min(rows)[0] < 0}
        assert {o: (r.first_overdrawn_at, r.lowest_balance, r.lowest_at, r.balance) for o, r in got.items()} == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_followers_of_a_hub_are_cut_into_parts(spark, data_root, monkeypatch):
    location = f"{data_root}/sf0.01"
    monkeypatch.setattr(suggestions, "FOLLOWERS_PER_PART", 3)
    assert_same(feeds.follow_suggestions(spark, location), duck(location), read_sql("follow_suggestions"))
