"""Receipts, profile checks, unpriceable requests, and comments replayed with ids from their requests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelyard.operators import requests as rq
from reelyard.operators.ledger import corrections
from reelyard.plans import changes, commit, ledger
from reelyard.plans.common import tables
from tests.builders import hours_ago, write_tables
from tests.compare import  spark_rows


def test_a_corrected_ledger_needs_no_correction(spark, data_root, scratch_dir):
    location, added = f"{data_root}/sf0.01", f"{scratch_dir}/added"
    commit.correct_ledger(spark, location, added)
    n = spark.read.parquet(added).count()
    commit.correct_ledger(spark, location, added)
    t = tables(spark, location, "token_orders", "tokens", "ledger_entries")
    booked = t["ledger_entries"].unionByName(spark.read.parquet(added))
    assert spark.read.parquet(added).count() == n > 0
    assert corrections(t["token_orders"], t["tokens"], booked).isEmpty()


def test_every_unpriceable_request_has_its_reasons(spark, scratch_dir):
    wallet = "1" * 32  # made up, like all requests below
    requests = [
        ("quote", {"mint": "MTOKEN01", "side": "hold", "amount": -1}, ["amount", "side"]),
        ("quote", {"mint": "NONE", "side": "buy", "amount": 5}, ["unknown_mint"]),
        ("quote", {"mint": "MTOKEN01", "side": "buy", "amount": 1e30}, ["too_large"]),
        ("quote", {"mint": "MTOKEN01", "side": "buy", "amount": 5}, None),
        ("order", {"mint": "MUNKNOWN", "side": "buy", "amountIn": "0", "payer": wallet}, ["unknown_mint"]),
        ("order", {"mint": "MTOKEN01", "side": "buy", "amountIn": "0", "payer": wallet}, ["zero_amount"]),
        ("order", {"mint": "MTOKEN01", "side": "buy", "amountIn": "9" * 38, "payer": wallet}, ["too_large"]),
        ("order", [1], ["json"]),
        ("credit", {"owner": wallet, "mint": "NONE", "amount": "5"}, ["unknown_mint"]),
        ("credit", {"owner": "x", "mint": "MTOKEN01", "amount": "5.5"}, ["amount", "owner"]),
        ("launch", {"wallet": wallet, "handle": "nobody", "symbol": "N", "initialSupply": "1"}, ["unknown_creator"]),
        ("follow", {}, None)]
    log = [{"request_id": i, "received_at": hours_ago(1), "route": route, "body": json.dumps(body)}
           for i, (route, body, _) in enumerate(requests)]
    token = {"mint": "MTOKEN01", "creator_id": "c", "curve": "linear-stub", "initial_supply": Decimal(0)}
    location = write_tables(spark, scratch_dir, {"api_requests": log + log[:2], "tokens": [token], "creators": []})
    got = {r.request_id: (r.route, r.reasons) for r in ledger.quote_rejects(spark, location).collect()}
    assert got == {i: (route, reasons) for i, (route, _, reasons) in enumerate(requests) if reasons}


def comments_one_by_one(spark, location):
    t = tables(spark, location, "comments", "videos", "users", "api_requests")
    state = {r.id: (r.object_id, r.user_id, r.body, r.created_at)
             for r in t["comments"].filter("object_type = 'video'").collect()}
    videos, users = ({r.id for r in t[n].select("id").collect()} for n in ("videos", "users"))
    wanted = rq.social_fields(rq.validate_social_requests(t["api_requests"])).filter("route IN ('comment', 'uncomment')")
    for r in sorted(wanted.collect(), key=lambda r: (r.received_at, r.request_id)):
        digits = f"{r.request_id:032x}"
        made = "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))
        if r.route == "uncomment":
            if state.get(r.comment_id, (None, None))[1] == r.user_id:
                del state[r.comment_id]
        elif r.video_id in videos and r.user_id in users:
            state.setdefault(made, (r.video_id, r.user_id, r.body, r.received_at))
    return {(id_, *row) for id_, row in state.items()}


def test_comment_replay_equals_one_at_a_time_and_can_be_repeated(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.01"
    once = changes.comment_changes_replay(spark, location)
    assert {tuple(r) for r in once.collect()} == comments_one_by_one(spark, location)
    t = tables(spark, location, "videos", "users", "api_requests")
    for name, df in t.items():
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    once.select("id", F.lit("video").alias("object_type"), F.col("video_id").alias("object_id"), "user_id", "body",
                "created_at").write.parquet(f"{scratch_dir}/comments.parquet")
    again = changes.comment_changes_replay(spark, scratch_dir)
    assert sorted(spark_rows(again)) == sorted(spark_rows(once))


def test_a_comment_of_this_log_can_be_removed_later(spark, scratch_dir):
    made = "00000000-0000-0000-0000-0000000000ff"
    u, v = "00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000002"
    body = {"videoId": v, "userId": u, "body": "made up for the test"}
    log = [(255, "comment", body, 3), (256, "comment", body, 2), (7, "uncomment", body | {"commentId": made}, 1)]
    location = write_tables(spark, scratch_dir, {
        "api_requests": [{"request_id": i, "received_at": hours_ago(h), "route": r, "body": json.dumps(b)} for i, r, b, h in log],
        "comments": [], "users": [{"id": u}], "videos": [{"id": v}]})
    assert [r.id for r in changes.comment_changes_replay(spark, location).collect()] == [
        "00000000-0000-0000-0000-000000000100"]


def test_results_are_stored(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    commit.replay_comments(spark, location, f"{scratch_dir}/comments")
    commit.report_orders(spark, location, f"{scratch_dir}/orders")
    assert spark.read.parquet(f"{scratch_dir}/orders/order_receipts.parquet").count() > 0
    assert "reasons" in spark.read.parquet(f"{scratch_dir}/orders/quarantine/unpriced").columns
