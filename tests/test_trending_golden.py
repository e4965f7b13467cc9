"""A small case that separates all seven trending models, with scores worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from reelyard.operators import ranking, trending
from reelyard.operators.engagement import follow_edges
from tests.builders import AS_OF, frame, hours_ago

USERS = [{"id": n, "handle": n, "display_name": n.title(), "created_at": hours_ago(1000)}
         for n in ("alice", "bob", "carol")]


def _tables(spark):
    videos = [{"id": v, "user_id": u, "title": v, "playback_hls_url": "https://x/" + v, "visibility": 0,
               "created_at": hours_ago(h)} for v, u, h in [("v1", "bob", 10), ("v2", "bob", 100), ("v3", "carol", 0)]]
    posts = [{"id": p, "user_id": u, "title": p, "created_at": hours_ago(h)}
             for p, u, h in [("p1", "bob", 24), ("p2", "carol", 48), ("p3", "carol", 49)]]
    likes = [{"object_type": t, "object_id": o, "user_id": u, "created_at": hours_ago(h)}
             for t, o, u, h in [("video", "v1", "alice", 8), ("video", "v2", "alice", 90), ("video", "v2", "carol", 2),
                                ("post", "p1", "alice", 20), ("post", "p3", "alice", 1)]]
    comments = [{"id": f"c{i}", "object_type": t, "object_id": o, "user_id": u, "body": "hi",
                 "created_at": hours_ago(h)}
                for i, (t, o, u, h) in enumerate([("video", "v1", "alice", 1), ("post", "p1", "carol", 3)])]
    follows = [{"follower_id": "alice", "followee_id": "bob", "created_at": hours_ago(5)},
               {"follower_id": "carol", "followee_id": "bob", "created_at": hours_ago(200)}]
    return {"videos": frame(spark, "videos", videos), "posts": frame(spark, "posts", posts),
            "likes": frame(spark, "likes", likes), "comments": frame(spark, "comments", comments),
            "follows": frame(spark, "follows", follows), "users": frame(spark, "users", USERS)}


EXPECTED = {
    "flat": {"v1": "1", "v3": "1", "p1": "1", "p2": "1"},
    "log_published": {"v1": "4.024296", "v3": "1", "p1": "3.069277", "p2": "0.255622"},
    "log_engaged": {"v1": "2.171472", "v3": "1", "p1": "1.617577", "p2": "0.255622"},
    "log_revival": {"v1": "4.551196", "v2": "2.164043", "v3": "1", "p1": "1.534638", "p2": "0.255622"},
    "exponential": {"v1": "5.051079", "v3": "0", "p1": "2.25", "p2": "0"},
    "hyperbolic": {"v1": "3.857143", "v3": "0", "p1": "2.571429", "p2": "0"},
    "linear": {"v1": "-8", "v3": "0", "p1": "-17", "p2": "-48"},
}


@pytest.mark.parametrize("model", sorted(EXPECTED))
def test_model_scores(spark, model):
    rows = trending.score_model(model, _tables(spark), AS_OF, 48).collect()
    got = {r.object_id: r.score for r in rows}
    assert got == {k: Decimal(v) for k, v in EXPECTED[model].items()}
    assert all(r.window_hours == 48 for r in rows)


def test_all_models_share_one_frame(spark):
    scored = trending.score_models(trending.MODELS, _tables(spark), AS_OF, 48)
    for model, df in scored.items():
        assert {r.object_id: r.score for r in df.collect()} == {k: Decimal(v) for k, v in EXPECTED[model].items()}


def test_boost_for_followers_and_plain_for_others(spark):
    t = _tables(spark)
    scores = trending.score_model("log_engaged", t, AS_OF, 48)
    items = ranking.with_creator_handles(scores, t["users"])
    viewers = t["users"].selectExpr("id AS viewer_id")
    edges = follow_edges(t["follows"], AS_OF).select("follower_id", "followee_id")
    pages = ranking.personalized_pages(spark, viewers, items, edges, limit=10).collect()
    alice = {r.object_id: r.score for r in pages if r.viewer_id == "alice"}
    bob = {r.object_id: r.score for r in pages if r.viewer_id == "bob"}
    assert alice["v1"] == Decimal("2.38861920")
    assert bob["v1"] == Decimal("2.17147200")
    assert [r.object_id for r in sorted((r for r in pages if r.viewer_id == "alice"), key=lambda r: r.rank)] == [
        "v1", "p1", "v3", "p2"]


def test_negative_scores_are_lowered_by_the_boost(spark):
    t = _tables(spark)
    scores = trending.score_model("linear", t, AS_OF, 48)
    items = ranking.with_creator_handles(scores, t["users"])
    viewers = t["users"].selectExpr("id AS viewer_id")
    edges = follow_edges(t["follows"], AS_OF).select("follower_id", "followee_id")
    pages = ranking.personalized_pages(spark, viewers, items, edges, limit=2, scores_nonnegative=False).collect()
    alice = sorted((r for r in pages if r.viewer_id == "alice"), key=lambda r: r.rank)
    # alice follows bob: v1 drops to -8.8, so v3 (0) and v1 fill her top two; p1 falls to -18.7.
    assert [(r.object_id, r.score) for r in alice] == [("v3", Decimal("0E-8")), ("v1", Decimal("-8.80000000"))]


def test_page_breaks_ties_and_rejects_bad_limits(spark):
    t = _tables(spark)
    scores = trending.score_model("flat", t, AS_OF, 48)
    page = ranking.trending_page(scores, t["users"], 3).collect()
    assert [r.object_id for r in page] == ["v3", "v1", "p1"]
    with pytest.raises(ValueError):
        ranking.trending_page(scores, t["users"], 51)
