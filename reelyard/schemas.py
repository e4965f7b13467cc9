"""Declared schemas of the stored tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, L, I, SH = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.ShortType()
MONEY = T.DecimalType(38, 0)
PRICE = T.DecimalType(20, 6)
SCORE = T.DecimalType(18, 6)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "users": _struct(("id", S), ("handle", S), ("display_name", S), ("avatar_url", S), ("bio", S),
                     ("created_at", TS)),
    "creators": _struct(("id", S), ("user_id", S), ("wallet", S), ("handle", S), ("display_name", S),
                        ("bio", S), ("avatar_url", S), ("token_mint", S), ("status", SH), ("created_at", TS)),
    "wallet_owners": _struct(("owner", S), ("user_id", S), ("created_at", TS)),
    "follows": _struct(("follower_id", S), ("followee_id", S), ("created_at", TS)),
    "posts": _struct(("id", S), ("user_id", S), ("title", S), ("description", S), ("video_url", S),
                     ("created_at", TS)),
    "videos": _struct(("id", S), ("user_id", S), ("title", S), ("description", S), ("playback_hls_url", S),
                      ("duration_s", I), ("visibility", SH), ("created_at", TS), ("last_engaged_at", TS)),
    "likes": _struct(("object_type", S), ("object_id", S), ("user_id", S), ("created_at", TS)),
    "comments": _struct(("id", S), ("object_type", S), ("object_id", S), ("user_id", S), ("body", S),
                        ("created_at", TS)),
    "tokens": _struct(("mint", S), ("creator_id", S), ("symbol", S), ("decimals", I), ("initial_supply", MONEY),
                      ("curve", S), ("base_token", S), ("created_at", TS)),
    "token_orders": _struct(("id", S), ("mint", S), ("side", S), ("amount_in", MONEY), ("amount_out", MONEY),
                            ("price", PRICE), ("payer", S), ("status", S), ("created_at", TS)),
    "ledger_entries": _struct(("id", S), ("owner", S), ("mint", S), ("delta", MONEY), ("reason", S),
                              ("order_id", S), ("created_at", TS)),
    "api_requests": _struct(("request_id", L), ("received_at", TS), ("route", S), ("body", S)),
    "activities": _struct(("id", S), ("created_at", TS), ("actor", S), ("verb", S), ("object_id", S),
                          ("object_type", S), ("meta", S)),
    "trending_cache": _struct(("object_type", S), ("object_id", S), ("creator_id", S), ("title", S),
                              ("created_at", TS), ("last_engaged_at", TS), ("likes_count", L),
                              ("comments_count", L), ("follows_count", L), ("score", SCORE),
                              ("window_hours", I), ("computed_at", TS)),
}

# Primary keys, used by the uniqueness checks and the table health report.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",), "creators": ("id",), "wallet_owners": ("owner",), "posts": ("id",), "videos": ("id",),
    "comments": ("id",), "tokens": ("mint",), "token_orders": ("id",), "ledger_entries": ("id",),
    "follows": ("follower_id", "followee_id"), "likes": ("object_type", "object_id", "user_id"),
    "api_requests": ("request_id",),
}
