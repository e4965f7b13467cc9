"""Cascading deletes, catalogue registration and historical video layouts on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reelyard.operators.maintenance import cascade_delete, register_tokens
from reelyard.sources.layouts import conform_videos
from tests.builders import frame, hours_ago

T0 = hours_ago(10)


def _site(spark):
    rows = {
        "users": [{"id": u, "handle": u, "display_name": u, "created_at": T0} for u in ("ann", "ben", "cat")],
        "creators": [{"id": "c-cat", "user_id": "cat", "wallet": "w", "handle": "cat", "status": 0, "created_at": T0}],
        "posts": [{"id": "p-ann", "user_id": "ann", "title": "t", "created_at": T0},
                  {"id": "p-ben", "user_id": "ben", "title": "t", "created_at": T0}],
        "videos": [{"id": "v-ann", "user_id": "ann", "title": "t", "playback_hls_url": "u", "visibility": 0,
                    "created_at": T0}],
        "likes": [{"object_type": "post", "object_id": "p-ben", "user_id": "ann", "created_at": T0},
                  {"object_type": "video", "object_id": "v-ann", "user_id": "ben", "created_at": T0},
                  {"object_type": "post", "object_id": "p-ben", "user_id": "cat", "created_at": T0}],
        "comments": [{"id": "k1", "object_type": "post", "object_id": "p-ann", "user_id": "ben", "body": "b",
                      "created_at": T0}],
        "follows": [{"follower_id": "ben", "followee_id": "ann", "created_at": T0},
                    {"follower_id": "ben", "followee_id": "cat", "created_at": T0}],
        "wallet_owners": [{"owner": "w-ann", "user_id": "ann", "created_at": T0}],
        "tokens": [{"mint": "M1", "creator_id": "c-cat", "curve": "linear-stub", "created_at": T0}],
        "token_orders": [{"id": "o1", "mint": "M1", "side": "buy", "amount_in": Decimal(5), "amount_out": Decimal(1),
                          "price": Decimal(1), "status": "executed", "created_at": T0}],
        "ledger_entries": [{"id": "e1", "owner": "w", "mint": "USDC", "delta": Decimal(-5), "reason": "order-exec",
                            "order_id": "o1", "created_at": T0},
                           {"id": "e2", "owner": "w", "mint": "M1", "delta": Decimal(1), "reason": "order-exec",
                            "order_id": "o1", "created_at": T0}],
    }
    return {name: frame(spark, name, r) for name, r in rows.items()}


def test_deleting_a_user_removes_their_content_and_engagement_on_it(spark):
    t = _site(spark)
    after, refused = cascade_delete(t, "users", spark.createDataFrame([("ann",), ("cat",)], "id string"))
    assert [r.id for r in refused.collect()] == ["cat"]
    assert sorted(r.id for r in after["users"].collect()) == ["ben", "cat"]
    assert [r.id for r in after["posts"].collect()] == ["p-ben"]
    assert after["videos"].count() == 0
    assert sorted((r.object_id, r.user_id) for r in after["likes"].collect()) == [("p-ben", "cat")]
    assert after["comments"].count() == 0
    assert [(r.follower_id, r.followee_id) for r in after["follows"].collect()] == [("ben", "cat")]
    assert after["wallet_owners"].count() == 0


def test_deleting_a_token_removes_orders_and_entries_and_an_order_clears_references(spark):
    t = _site(spark)
    after, _ = cascade_delete(t, "tokens", spark.createDataFrame([("M1",)], "mint string"))
    assert after["token_orders"].count() == 0
    assert [(r.id, r.order_id) for r in after["ledger_entries"].collect()] == [("e1", None)]
    after, _ = cascade_delete(t, "token_orders", spark.createDataFrame([("o1",)], "id string"))
    assert sorted((r.id, r.order_id) for r in after["ledger_entries"].collect()) == [("e1", None), ("e2", None)]
    assert after["tokens"].count() == 1


def _catalogue(spark, symbol):
    return spark.createDataFrame(
        [("USDC", "USDC", 6, Decimal(0), "USDC", "system", "System", "USDC_TREASURY", "System treasury"),
         ("M1", symbol, 9, Decimal(5), "USDC", "cat", "Cat", "w", "bio")],
        "mint string, symbol string, decimals int, initial_supply decimal(38,0), base_token string, "
        "owner_handle string, owner_display_name string, creator_wallet string, creator_bio string")


def test_catalogue_registration_inserts_updates_and_is_idempotent(spark):
    t = _site(spark)
    first = register_tokens(t, _catalogue(spark, "CAT"), "ignore")
    actions = {r.mint: r.action for r in first["token_actions"].collect()}
    assert actions == {"USDC": "inserted", "M1": "unchanged"}
    users = {r.handle: r.display_name for r in first["users"].collect()}
    assert users["system"] == "System" and users["cat"] == "Cat"
    usdc = [r for r in first["tokens"].collect() if r.mint == "USDC"][0]
    system_creator = [r for r in first["creators"].collect() if r.handle == "system"][0]
    assert usdc.creator_id == system_creator.id and usdc.decimals == 6
    nxt = {n: first[n] for n in ("users", "creators", "tokens")}
    second = register_tokens(nxt, _catalogue(spark, "CAT2"), "update")
    assert {r.mint: r.symbol for r in second["tokens"].collect()}["M1"] == "CAT2"
    assert second["creators"].count() == first["creators"].count() == 2
    assert second["users"].count() == 4


def test_four_layouts_come_back_to_the_canonical_one(spark):
    creators = frame(spark, "creators", [{"id": "c-ann", "user_id": "ann", "wallet": "w", "handle": "ann",
                                          "status": 0, "created_at": T0}])
    base = dict(title="t", description=None, created_at=T0)
    layouts = {
        "core": spark.createDataFrame([("v1", "c-ann", "t", None, "u1", 5, 1, T0)],
                                      "id string, creator_id string, title string, description string, "
                                      "playback_hls_url string, duration_s int, visibility smallint, "
                                      "created_at timestamp"),
        "user_owned": spark.createDataFrame([("v2", "ann", "t", None, "u2", 6, T0)],
                                            "id string, user_id string, title string, description string, "
                                            "video_url string, duration_sec int, created_at timestamp"),
        "social": spark.createDataFrame([("v3", "c-ann", "t", None, "u3", 7, "private", T0)],
                                        "id string, creator_id string, title string, description string, "
                                        "playback_url string, duration_s int, visibility string, created_at timestamp"),
        "typed": spark.createDataFrame([("v4", "c-gone", "t", None, "u4", 8, "unlisted", T0)],
                                       "id string, creator_id string, title string, description string, "
                                       "video_url string, duration_seconds int, visibility string, "
                                       "created_at timestamp"),
    }
    got = {r.id: (r.user_id, r.playback_hls_url, r.duration_s, r.visibility)
           for r in conform_videos(layouts, creators).collect()}
    assert got == {"v1": ("ann", "u1", 5, 1), "v2": ("ann", "u2", 6, 0), "v3": ("ann", "u3", 7, 2),
                   "v4": (None, "u4", 8, 1)}
    assert base["title"] == "t"
    assert conform_videos(layouts, creators).filter(F.col("last_engaged_at").isNotNull()).count() == 0
