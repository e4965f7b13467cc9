"""Bulk change jobs against one-at-a-time Python replays of the same request log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelyard.operators import requests as rq
from reelyard.operators.creators import upsert_creators
from reelyard.plans import changes
from reelyard.plans.common import tables
from tests.replay_model import replay_creators, replay_edges

FAR = "9999-12-31T00:00:00Z"


def _order(r):
    return (r["received_at"], r["request_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_changes_equal_sequential_replay(spark, data_root, folder):
    loc = f"{data_root}/{folder}"
    t = tables(spark, loc, "follows", "users", "api_requests")
    stored = {}
    for r in t["follows"].collect():
        k = (r.follower_id, r.followee_id)
        stored[k] = min(stored.get(k, r.created_at), r.created_at)
    users = {r.id for r in t["users"].select("id").collect()}
    reqs = rq.social_fields(rq.validate_social_requests(t["api_requests"])).filter(
        F.col("route").isin("follow", "unfollow")).collect()
    events = []
    for r in reqs:
        key = (r.follower, r.followee)
        if r.route == "follow":
            if r.follower == r.followee or r.follower not in users or r.followee not in users:
                continue
            events.append((_order(r.asDict()), "add", key, r.received_at))
        else:
            events.append((_order(r.asDict()), "remove", key, None))
    expected = replay_edges(stored, events)
    got = {(r.follower_id, r.followee_id): r.created_at for r in changes.follow_changes_apply(spark, loc).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_like_changes_equal_sequential_replay(spark, data_root, folder):
    loc = f"{data_root}/{folder}"
    t = tables(spark, loc, "likes", "videos", "users", "api_requests")
    stored = {}
    for r in t["likes"].filter(F.col("object_type") == "video").collect():
        k = (r.object_id, r.user_id)
        stored[k] = min(stored.get(k, r.created_at), r.created_at)
    users = {r.id for r in t["users"].select("id").collect()}
    videos = {r.id for r in t["videos"].select("id").collect()}
    reqs = rq.social_fields(rq.validate_social_requests(t["api_requests"])).filter(
        F.col("route").isin("like", "unlike")).collect()
    events = []
    for r in reqs:
        key = (r.video_id, r.user_id)
        if r.route == "like":
            if r.video_id not in videos or r.user_id not in users:
                continue
            events.append((_order(r.asDict()), "add", key, r.received_at))
        else:
            events.append((_order(r.asDict()), "remove", key, None))
    expected = replay_edges(stored, events)
    got = {(r.video_id, r.user_id): r.created_at for r in changes.like_changes_apply(spark, loc).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_creator_upserts_equal_sequential_replay(spark, data_root, folder):
    loc = f"{data_root}/{folder}"
    t = tables(spark, loc, "creators", "users", "api_requests")
    users = t["users"].select(F.col("id").alias("user_id"))
    valid = rq.validate_creator_upserts(t["api_requests"]).filter("accepted").join(users, "user_id", "left_semi")
    nxt, rejects = upsert_creators(t["creators"], valid)
    cols = ["id", "user_id", "wallet", "handle", "bio", "status", "created_at"]
    rows = [r.asDict() for r in t["creators"].select(*cols).collect()]
    reqs = [dict(r.asDict(), order=(r.received_at, r.request_id)) for r in valid.withColumn(
        "new_id", F.lit(None)).collect()]
    new_ids = {r.request_id: r.id for r in nxt.join(
        valid.select("request_id", F.col("received_at").alias("created_at"), "user_id"), ["created_at", "user_id"]
    ).select("request_id", "id").collect()}
    for q in reqs:
        q["new_id"] = new_ids.get(q["request_id"])
    state, rejected = replay_creators(rows, reqs)

    def as_set(rs):
        return sorted(tuple(str(r[c]) for c in cols) for r in rs)

    assert as_set([r.asDict() for r in nxt.collect()]) == as_set(state)
    assert sorted(r.request_id for r in rejects.collect()) == sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comment_changes_equal_sequential_replay(spark, data_root, folder):
    loc = f"{data_root}/{folder}"
    t = tables(spark, loc, "comments", "videos", "users", "api_requests")
    users = {r.id for r in t["users"].select("id").collect()}
    videos = {r.id for r in t["videos"].select("id").collect()}
    state = {}
    for r in t["comments"].filter(F.col("object_type") == "video").collect():
        state[r.id] = (r.object_id, r.user_id, r.body, r.created_at, None)
    reqs = rq.social_fields(rq.validate_social_requests(t["api_requests"])).filter(
        F.col("route").isin("comment", "uncomment")).collect()
    got_rows = changes.comment_changes_apply(spark, loc).collect()
    new_id = {r.request_id: r.id for r in got_rows if r.request_id is not None}
    for r in sorted(reqs, key=lambda r: (r.received_at, r.request_id)):
        if r.route == "comment":
            if r.video_id in videos and r.user_id in users:
                state[new_id[r.request_id]] = (r.video_id, r.user_id, r.body, r.received_at, r.request_id)
        elif r.comment_id in state and state[r.comment_id][1] == r.user_id:
            del state[r.comment_id]
    got = {r.id: (r.video_id, r.user_id, r.body, r.created_at, r.request_id) for r in got_rows}
    assert got == state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_upserts_equal_sequential_replay(spark, data_root, folder):
    loc = f"{data_root}/{folder}"
    t = tables(spark, loc, "users", "api_requests")
    state = {r.handle: [r.id, r.display_name, r.avatar_url, r.bio, r.created_at] for r in t["users"].collect()}
    valid = rq.validate_user_upserts(t["api_requests"]).filter("accepted").collect()
    for r in sorted(valid, key=lambda r: (r.received_at, r.request_id)):
        if r.handle in state:
            state[r.handle][1:4] = [r.display_name, r.avatar_url, r.bio]
        else:
            state[r.handle] = [None, r.display_name, r.avatar_url, r.bio, r.received_at]
    got = {r.handle: [r.id, r.display_name, r.avatar_url, r.bio, r.created_at]
           for r in changes.user_upserts_apply(spark, loc).collect()}
    assert set(got) == set(state)
    for handle, row in state.items():
        assert got[handle][1:] == row[1:]
        assert row[0] is None or got[handle][0] == row[0]
    assert len({row[0] for row in got.values()}) == len(got)


def test_creators_without_a_user_keep_their_handle_and_wallet(spark):
    # Made-up creators; the second belongs to nobody.
    made = "2026-06-01 00:00:00"
    creators = spark.createDataFrame([("c1", "u1", "w1", "Ann"), ("c2", None, "w2", "Bob")],
                                     "id string, user_id string, wallet string, handle string").selectExpr(
        "*", "'' AS bio", "0S AS status", f"timestamp'{made}' AS created_at")
    requests = spark.createDataFrame([(1, "u1", "bob", "w3"), (2, "u3", "cid", "w2"), (3, "u3", "cid", "w4")],
                                     "request_id long, user_id string, handle string, wallet string").selectExpr(
        "*", "'' AS bio", f"timestamp'{made}' AS received_at")
    state, rejects = upsert_creators(creators, requests)
    assert sorted(r.request_id for r in rejects.collect()) == [1, 2]
    assert sorted((r.handle, r.wallet) for r in state.collect()) == [("Ann", "w1"), ("Bob", "w2"), ("cid", "w4")]
