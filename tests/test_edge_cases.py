"""Edge cases on made-up rows: order amounts, overdrafts, unbound payers, ties, unknown creators."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from reelyard.operators import feeds, ledger, ranking
from reelyard.operators import requests as rq
from tests.builders import frame, hours_ago

PAYER = "P" * 40  # a made-up wallet key for the test


def _orders(spark, bodies):
    # Request bodies below are made up for the test.
    rows = [(i, "order", json.dumps(b)) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "request_id long, route string, body string").withColumn(
        "received_at", F.lit(hours_ago(1)))


def test_order_previews_reject_zero_and_overflowing_amounts(spark):
    tokens = frame(spark, "tokens", [{"mint": "MTOKEN01", "creator_id": "c", "curve": "linear-stub",
                                      "symbol": "TOK", "initial_supply": Decimal(0)}])
    log = _orders(spark, [
        {"mint": "MTOKEN01", "side": "buy", "amountIn": "0", "payer": PAYER},
        {"mint": "MTOKEN01", "side": "buy", "amountIn": "9" * 39, "payer": PAYER},
        {"mint": "MTOKEN01", "side": "buy", "amountIn": "9" * 38, "payer": PAYER},
        {"mint": "MUNKNOWN", "side": "sell", "amountIn": "10", "payer": PAYER},
        {"mint": "MTOKEN01", "side": "sell", "amountIn": "1000000", "payer": PAYER},
    ])
    orders, rejects = ledger.preview_orders(rq.validate_order_requests(log), tokens)
    got = {r.request_id: r.reasons for r in rejects.collect()}
    assert got == {1: ["zero_amount"], 2: ["amount_in"], 3: ["too_large"], 4: ["unknown_mint"]}
    kept = orders.collect()
    assert [(r.request_id, r.amount_out, r.price, r.status) for r in kept] == [
        (5, Decimal(500000), Decimal("0.500000"), "preview")]


def test_overdrafts_stay_negative_and_zero_balances_stay(spark):
    entries = frame(spark, "ledger_entries", [
        {"id": "e1", "owner": PAYER, "mint": "USDC", "delta": Decimal(-5), "reason": "order-exec"},
        {"id": "e1", "owner": PAYER, "mint": "USDC", "delta": Decimal(-5), "reason": "order-exec"},
        {"id": "e2", "owner": "", "mint": "M", "delta": Decimal(3), "reason": "faucet"},
        {"id": "e3", "owner": "", "mint": "M", "delta": Decimal(-3), "reason": "faucet"}])
    got = {(r.owner, r.mint): r.balance for r in ledger.wallet_balances(entries).collect()}
    assert got == {(PAYER, "USDC"): Decimal(-5), ("", "M"): Decimal(0)}


def test_unbound_payers_give_actorless_activities(spark):
    orders = frame(spark, "token_orders", [
        {"id": "o1", "mint": "M", "side": "sell", "amount_in": Decimal(1), "amount_out": Decimal(1),
         "price": Decimal(1), "payer": PAYER, "status": "executed", "created_at": hours_ago(1)},
        {"id": "o2", "mint": "M", "side": "buy", "amount_in": Decimal(1), "amount_out": Decimal(1),
         "price": Decimal(1), "payer": None, "status": "executed", "created_at": hours_ago(2)},
        {"id": "o3", "mint": "M", "side": "buy", "amount_in": Decimal(1), "amount_out": Decimal(1),
         "price": Decimal(1), "payer": PAYER, "status": "preview", "created_at": hours_ago(3)}])
    owners = frame(spark, "wallet_owners", [])
    posts = frame(spark, "posts", [])
    acts = {r.id: (r.verb, r.actor) for r in feeds.activity_log(posts, orders, owners).collect()}
    assert acts == {"o1": ("buy", None), "o2": ("buy", None)}


def test_page_ties_break_by_time_then_type_then_id_and_unknown_creators_drop(spark):
    t0 = hours_ago(1)
    scores = spark.createDataFrame(
        [("video", "b", "u1", "t", t0, Decimal("2")), ("post", "b", "u1", "t", t0, Decimal("2")),
         ("post", "a", "u1", "t", t0, Decimal("2")), ("post", "z", "ghost", "t", t0, Decimal("9"))],
        "object_type string, object_id string, creator_id string, title string, created_at timestamp, "
        "score decimal(18,6)").withColumns({"likes_count": F.lit(0).cast("bigint"),
                                            "comments_count": F.lit(0).cast("bigint")})
    users = frame(spark, "users", [{"id": "u1", "handle": "one", "display_name": "One", "created_at": t0}])
    page = ranking.trending_page(scores, users, 2).collect()
    assert [(r.rank, r.object_type, r.object_id) for r in page] == [(1, "post", "a"), (2, "post", "b")]


def test_latest_token_treats_a_missing_time_as_newest(spark):
    tokens = frame(spark, "tokens", [
        {"mint": "A", "creator_id": "c", "curve": "x", "symbol": "AAA", "created_at": hours_ago(1)},
        {"mint": "B", "creator_id": "c", "curve": "x", "symbol": "BBB", "created_at": None},
        {"mint": "C", "creator_id": "c", "curve": "x", "symbol": "USDC", "created_at": None},
        {"mint": "D", "creator_id": "c", "curve": "x", "symbol": None, "created_at": None}])
    assert [r.mint for r in feeds.latest_creator_token(tokens).collect()] == ["B"]
