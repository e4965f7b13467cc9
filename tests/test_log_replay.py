"""The whole request log against a replay of one request after another."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelyard.functions.text import initcap_words
from reelyard.operators import log_replay
from reelyard.operators import requests as rq
from reelyard.plans import commit
from reelyard.plans.common import tables
from tests.replay_model import Site

NAMES = ("api_requests", "users", "creators", "wallet_owners", "follows", "posts", "videos", "likes", "comments", "tokens",
         "token_orders")
#: A made-up chain in which each request needs what an earlier one made, and a few that come too early or too late.
CHAIN = [
    ("post", {"handle": "newcomer", "title": "too early"}),
    ("upsert_user", {"handle": "newcomer", "displayName": "New"}),
    ("upsert_user", {"handle": "newcomer", "displayName": "New"}),
    ("ensure_user", {"handle": "newcomer"}),
    ("post", {"handle": "newcomer", "title": "in time"}),
    ("launch", {"wallet": "w" * 32, "handle": "Chained", "symbol": "CH", "initialSupply": "1000"}),
    ("upsert_creator", {"userId": "USER", "handle": "chained", "wallet": "w" * 32}),
    ("launch", {"wallet": "w" * 32, "handle": "Chained", "symbol": "CH", "initialSupply": "1000"}),
    ("upsert_creator", {"userId": "USER", "handle": "renamed", "wallet": "w" * 32}),
    ("launch", {"wallet": "w" * 32, "handle": "Chained", "symbol": "CH", "initialSupply": "1000"}),
    ("quote", {"mint": "MINT", "side": "buy", "amount": 5}),
    ("order", {"mint": "MINT", "side": "buy", "amountIn": "50", "payer": "p" * 32}),
    ("bind_wallet", {"owner": "p" * 32, "userId": "USER"}),
    ("bind_wallet", {"owner": "p" * 32, "userId": "USER"}),
]


def chain(spark, user: str):
    """The chain as a log that starts after all stored requests; MINT is the token of its second launch."""
    start = "2026-07-03 00:00:00"
    mint = spark.range(1).select(log_replay.ledger.launch_mint(F.lit("Chained"), F.expr(f"timestamp'{start}' + INTERVAL 7 SECONDS"))).first()[0]
    rows = [(10 ** 9 + i, i, route, json.dumps(body).replace("USER", user).replace("MINT", mint)) for i, (route, body) in enumerate(CHAIN)]
    return spark.createDataFrame(rows, "request_id long, second int, route string, body string").selectExpr(
        "request_id", f"timestamp'{start}' + make_interval(0, 0, 0, 0, 0, 0, second) AS received_at", "route", "body")


def one_by_one(t):
    site = Site({name: [r.asDict() for r in t[name].collect()] for name in NAMES[1:]})
    log = rq.judged(t["api_requests"]).select("request_id", "received_at", "route", "body", "reasons", initcap_words(
        F.get_json_object("body", "$.handle")).alias("capitalised")).collect()
    outcomes = {}
    for r in sorted(log, key=lambda r: (r.received_at, r.request_id)):
        valid = not r.reasons
        outcomes[r.request_id] = site.apply(r.route, json.loads(r.body), r.request_id, r.received_at, r.capitalised) if valid else (False, False)
    return site, outcomes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_equals_one_request_after_another(spark, data_root, folder):
    t = tables(spark, f"{data_root}/{folder}", *NAMES)
    user = t["users"].filter("handle = 'system'").first()["id"]
    t["api_requests"] = t["api_requests"].unionByName(chain(spark, user))
    site, expected = one_by_one(t)
    done = log_replay.replay_log(t)
    got = done.outcomes.collect()
    assert {r.request_id: (r.accepted, r.changed) for r in got} == expected and len(got) == len(expected)
    assert [expected[10 ** 9 + i] for i in range(len(CHAIN))] == [
        (False, False), (True, True), (True, False), (True, True), (True, True), (False, False), (True, True), (True, True),
        (True, True), (False, False), (True, False), (True, True), (True, True), (True, False)]
    assert all(bool(r.reasons) != r.accepted for r in got)
    states = done.states
    assert {(r.follower_id, r.followee_id) for r in states["follows"].collect()} == site.follows
    assert {(r.object_id, r.user_id) for r in states["likes"].filter("object_type = 'video'").collect()} == site.likes
    named = lambda u: (u["display_name"], u["avatar_url"], u["bio"])
    assert {r.handle: named(r) for r in states["users"].collect()} == {h: named(u) for h, u in site.users.items()}
    assert {r.owner: r.user_id for r in states["wallet_owners"].collect()} == site.wallets
    assert {r.mint for r in states["tokens"].collect()} == set(site.tokens)
    held = lambda c: (str(c["user_id"]), c["handle"], c["wallet"])
    assert sorted(map(held, (r.asDict() for r in states["creators"].collect()))) == sorted(map(held, site.creators))
    assert {r.object_id: r.actor for r in done.activities.filter("verb = 'buy'").collect()} == site.buyers
    assert done.ledger_entries.filter("reason = 'order-exec'").count() == 2 * len(site.buyers)


def test_a_second_run_adds_nothing_to_the_shared_logs(spark, sf001, scratch_dir):
    shared = f"{scratch_dir}/ledger", f"{scratch_dir}/activities"
    counts = []
    for run in ("first", "second"):
        commit.replay_requests(spark, sf001, f"{scratch_dir}/{run}", *shared)
        counts.append([spark.read.parquet(path).count() for path in shared])
    assert counts[0] == counts[1] and all(counts[0])
    assert spark.read.parquet(f"{scratch_dir}/first/quarantine/request_log").filter("size(reasons) = 0").count() == 0
