"""The one-pass intake agrees with every per-route validator."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelyard.functions import json_body as jb
from reelyard.functions.text import is_url
from reelyard.operators import requests as rq
from reelyard.plans.common import tables

COLS = ["request_id", "route", "received_at", "accepted", "reasons"]


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.select(*COLS).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_equals_the_route_validators(spark, data_root, folder):
    log = tables(spark, f"{data_root}/{folder}", "api_requests")["api_requests"]
    parts = [rq.validate_video_requests(log).withColumn("route", F.lit("video")),
             rq.validate_order_requests(log).withColumn("route", F.lit("order")),
             rq.validate_social_requests(log), rq.validate_post_requests(log), rq.validate_quote_requests(log),
             rq.validate_execute_requests(log), rq.validate_credit_requests(log), rq.validate_launch_requests(log),
             rq.validate_user_upserts(log), rq.validate_ensure_users(log), rq.validate_creator_upserts(log),
             rq.validate_wallet_bindings(log)]
    expected = Counter()
    for p in parts:
        expected += _rows(p)
    got = rq.intake(log)
    assert _rows(got.filter(F.col("route").isin(*rq.ALL_ROUTES))) == expected
    unknown = got.filter(~F.col("route").isin(*rq.ALL_ROUTES)).collect()
    assert all(r.reasons == ["route"] and not r.accepted for r in unknown)


def test_made_up_bodies_get_every_broken_rule(spark):
    # Request bodies below are made up for the test.
    rows = [(1, "video", '{"userId": "nope", "title": "", "hlsUrl": "x", "durationSeconds": -1, "visibility": 3,'
                         ' "description": null}'),
            (2, "video", '{"userId": "4f0bf27e-b8f3-45c5-9285-5a77081ee737", "title": "t",'
                         ' "hlsUrl": "https://h/x.m3u8", "durationSeconds": "42"}'),
            (3, "order", '{"mint": "M123456", "side": "hold", "amountIn": " 5", "payer": "short"}'),
            (4, "order", '{"mint": "M1234567", "side": "buy"'),
            (5, "LIKE", '{}'),
            (6, "comment", '{"videoId": "4f0bf27e-b8f3-45c5-9285-5a77081ee737", "userId": 7, "body": "' + "x" * 2001
             + '"}')]
    log = spark.createDataFrame(rows, "request_id long, route string, body string").withColumn(
        "received_at", F.current_timestamp())
    got = {r.request_id: (r.accepted, r.reasons) for r in rq.intake(log).collect()}
    assert got == {
        1: (False, ["description", "duration_s", "hls_url", "title", "user_id", "visibility"]),
        2: (True, []),
        3: (False, ["amount_in", "mint", "payer", "side"]),
        4: (False, ["json"]),
        5: (False, ["route"]),
        6: (False, ["body", "userId"]),
    }


def test_reject_summary_counts_each_broken_rule(spark, data_root):
    log = tables(spark, f"{data_root}/sf0.01", "api_requests")["api_requests"]
    verdicts = rq.intake(log)
    expected = Counter()
    for r in verdicts.collect():
        if not r.accepted:
            for reason in r.reasons:
                expected[(r.route, reason)] += 1
    got = {(r.route, r.reason): r.requests for r in rq.reject_summary(verdicts).collect()}
    assert got == dict(expected)


def test_numbers_and_repeated_keys_read_as_in_javascript(spark):
    # Bodies are made up for the test.
    cases = {'{"n": [5]}': 5.0, '{"n": [["0x10"]]}': 16.0, '{"n": []}': 0.0, '{"n": [null]}': 0.0,
             '{"n": [true]}': None, '{"n": [1, 2]}': None, '{"n": {"a": 1}}': None, '{"n": 1, "n": 2}': 2.0}
    rows = spark.createDataFrame([(body,) for body in cases], "body string").withColumn("v", jb.parse_body("body"))
    got = {r.body: r.n for r in rows.select("body", F.nanvl(jb.js_number(F.col("v"), "n"), F.lit(None)).alias("n")).collect()}
    assert got == cases


def test_ports_may_have_leading_zeros(spark):
    urls = spark.createDataFrame([("http://x:0000080/",), ("http://x:65536/",), ("http://x:0/",)], "u string")
    assert [r.ok for r in urls.select(is_url(F.col("u")).alias("ok")).collect()] == [True, False, True]
