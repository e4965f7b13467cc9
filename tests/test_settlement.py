"""The trade scenario end to end: credit, order, execute, ledger, balances, feed; and safe reruns."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from reelyard.operators import feeds, ledger
from reelyard.operators import requests as rq
from reelyard.operators.engagement import follow_edges
from reelyard.plans.common import tables
from reelyard.plans import ledger as ledger_jobs
from tests.builders import frame, hours_ago, write_tables

WALLET = "1" * 32  # a made-up wallet key for the test


def _request(rid, route, body, h):
    return {"request_id": rid, "received_at": hours_ago(h), "route": route, "body": json.dumps(body)}


def _site(spark, folder):
    users = [{"id": u, "handle": u, "display_name": u.title(), "created_at": hours_ago(100)} for u in ("alice", "bob")]
    tokens = [
        {"mint": "USDC", "creator_id": "c-system", "symbol": "USDC", "decimals": 6, "initial_supply": Decimal(0),
         "curve": "linear-stub", "base_token": "USDC", "created_at": hours_ago(100)},
        {"mint": "MCLIPTOKEN", "creator_id": "c-bob", "symbol": "CLIP", "decimals": 6, "initial_supply": Decimal(0),
         "curve": "linear-stub", "base_token": "USDC", "created_at": hours_ago(50)}]
    orders = [{"id": "00000000-0000-4000-8000-000000000001", "mint": "MCLIPTOKEN", "side": "buy",
               "amount_in": Decimal(1000000), "amount_out": Decimal(2000000), "price": Decimal("0.5"),
               "payer": WALLET, "status": "preview", "created_at": hours_ago(3)}]
    reqs = [_request(1, "credit", {"owner": WALLET, "mint": "USDC", "amount": "10000000"}, 4),
            _request(2, "execute", {"orderId": orders[0]["id"].upper()}, 2),
            _request(3, "execute", {"orderId": orders[0]["id"]}, 1)]
    return write_tables(spark, folder, {
        "users": users, "tokens": tokens, "token_orders": orders, "api_requests": reqs, "ledger_entries": [],
        "wallet_owners": [{"owner": WALLET, "user_id": "bob", "created_at": hours_ago(90)}],
        "follows": [{"follower_id": "alice", "followee_id": "bob", "created_at": hours_ago(80)}],
        "posts": []})


def test_trade_reaches_the_followers_feed(spark, scratch_dir):
    loc = _site(spark, scratch_dir)
    s = ledger_jobs.settlement(spark, loc)
    change = s["changes"].first()
    assert (change.previous_status, change.status, change.applied) == ("preview", "executed", True)
    legs = {r.leg: (r.mint, r.delta) for r in s["legs"].collect()}
    assert legs == {"base": ("USDC", Decimal(-1000000)), "token": ("MCLIPTOKEN", Decimal(2000000))}
    balances = {(r.owner, r.mint): r.balance for r in ledger_jobs.balances_after_settlement(spark, loc).collect()}
    assert balances == {(WALLET, "USDC"): Decimal(9000000), (WALLET, "MCLIPTOKEN"): Decimal(2000000)}
    feed = ledger_jobs.trade_feed_fanout(spark, loc).collect()
    assert [(r.viewer_id, r.actor, r.token_symbol) for r in feed] == [("alice", "bob", "CLIP")]


def test_rerun_on_the_next_state_changes_nothing(spark, scratch_dir):
    loc = _site(spark, scratch_dir)
    t = tables(spark, loc, "api_requests", "token_orders", "tokens")
    executes = rq.validate_execute_requests(t["api_requests"])
    changes, next_orders, _ = ledger.settle(executes, t["token_orders"], t["tokens"])
    again, _, _ = ledger.settle(executes, next_orders, t["tokens"])
    assert [r.applied for r in again.collect()] == [False]
    legs = ledger.order_legs(changes, t["tokens"])
    stored = legs.select("id", F.col("owner"), "mint", "delta", "reason", "order_id", "created_at")
    assert ledger.append_new_entries(stored, stored).count() == 0


def test_home_feed_holds_the_trade_and_not_the_traders_own(spark, scratch_dir):
    loc = _site(spark, scratch_dir)
    s = ledger_jobs.settlement(spark, loc)
    t = tables(spark, loc, "users", "tokens", "follows")
    acts = s["activities"]
    page = feeds.home_feeds(acts, follow_edges(t["follows"], "2026-07-01T00:00:00Z"), t["users"], t["tokens"]).collect()
    assert [(r.viewer_id, r.verb, r.actor_handle, r.token_symbol) for r in page] == [("alice", "buy", "bob", "CLIP")]
    assert frame(spark, "users", []).count() == 0


def test_side_aware_booking_swaps_the_mints_of_a_sell(spark):
    changes = spark.createDataFrame(
        [("o1", True, "MTOKEN", "sell", Decimal(10), Decimal(4), WALLET, hours_ago(1))],
        "order_id string, applied boolean, mint string, side string, amount_in decimal(38,0), "
        "amount_out decimal(38,0), payer string, executed_at timestamp")
    tokens = frame(spark, "tokens", [{"mint": "MTOKEN", "creator_id": "c", "curve": "linear-stub"}])
    site = {r.leg: (r.mint, r.delta) for r in ledger.order_legs(changes, tokens).collect()}
    aware = {r.leg: (r.mint, r.delta) for r in ledger.order_legs(changes, tokens, side_aware=True).collect()}
    assert site == {"base": ("USDC", Decimal(-10)), "token": ("MTOKEN", Decimal(4))}
    assert aware == {"base": ("MTOKEN", Decimal(-10)), "token": ("USDC", Decimal(4))}
    orders = changes.withColumnRenamed("order_id", "id")
    owners = frame(spark, "wallet_owners", [])
    assert feeds.order_activities(orders, owners, "executed_at", side_aware=True).first().verb == "sell"
