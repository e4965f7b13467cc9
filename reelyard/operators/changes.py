"""Bulk table changes: each takes a table state and a batch of requests and returns the next state.

Requests apply in order of (received_at, request_id). The merges are
set-based:

* add/remove edges (follows, likes): per key, an edge survives when it was
  stored or added and no removal comes after its last add; its time is the
  stored time when nothing removed it, else the first add after the last
  removal.
* last-write-wins upserts keep the existing id and created_at and take every
  value column from the last valid request per key, NULLs included.
* appends derive ids from the request id, so a rerun produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, instant, utc_text
from reelyard.functions.ids import key_uuid
from reelyard.functions.text import initcap_words
from reelyard.operators.requests import order_key


def apply_edge_changes(state: DataFrame, adds: DataFrame, removes: DataFrame, keys: list[str]) -> DataFrame:
    """Next edge set from stored edges (keys, created_at) and ordered adds/removes (keys, received_at, request_id)."""
    last_remove = removes.groupBy(*keys).agg(F.max(order_key()).alias("last_remove"))
    after = (adds.join(last_remove, keys, "left")
             .filter(F.col("last_remove").isNull() | (order_key() > F.col("last_remove")))
             .groupBy(*keys).agg(F.min(order_key()).getField("received_at").alias("added_at")))
    touched = last_remove.join(after, keys, "full")
    merged = state.join(touched, keys, "full")
    created = F.when(F.col("last_remove").isNull() & F.col("created_at").isNotNull(), F.col("created_at")) \
        .otherwise(F.col("added_at"))
    return merged.select(*keys, created.alias("created_at")).filter(F.col("created_at").isNotNull())


def follow_changes(edges: DataFrame, requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted follow/unfollow requests (request_id, route, received_at, follower, followee).

    A follow of oneself or of/by an unknown user is rejected. Returns (next edges, rejects).
    """
    ids = users.select(F.col("id"))
    follows = requests.filter(F.col("route") == "follow")
    good = (follows.filter(F.col("follower") != F.col("followee"))
            .join(ids.withColumnRenamed("id", "follower"), "follower", "left_semi")
            .join(ids.withColumnRenamed("id", "followee"), "followee", "left_semi"))
    rejects = follows.join(good.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.when(F.col("follower") == F.col("followee"), F.lit("self_follow"))
        .otherwise(F.lit("unknown_user")).alias("reason"))
    cols = [F.col("follower").alias("follower_id"), F.col("followee").alias("followee_id"), "received_at",
            "request_id"]
    removes = requests.filter(F.col("route") == "unfollow").select(*cols)
    nxt = apply_edge_changes(edges, good.select(*cols), removes, ["follower_id", "followee_id"])
    return nxt, rejects


def like_changes(likes: DataFrame, requests: DataFrame, videos: DataFrame, users: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """Apply accepted like/unlike requests on videos (request_id, route, received_at, video_id, user_id).

    ``likes`` is the video-like state (video_id, user_id, created_at). A like
    of an unknown video or by an unknown user is rejected.
    """
    adds = requests.filter(F.col("route") == "like")
    good = (adds.join(videos.select(F.col("id").alias("video_id")), "video_id", "left_semi")
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    rejects = adds.join(good.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit("unknown_video_or_user").alias("reason"))
    cols = ["video_id", "user_id", "received_at", "request_id"]
    removes = requests.filter(F.col("route") == "unlike").select(*cols)
    nxt = apply_edge_changes(likes, good.select(*cols), removes, ["video_id", "user_id"])
    return nxt, rejects


def _comment_id(request_id: Column) -> Column:
    return key_uuid("comment", request_id)


def comment_changes(comments: DataFrame, requests: DataFrame, videos: DataFrame, users: DataFrame,
                    new_id: Callable[[Column], Column] = _comment_id) -> tuple[DataFrame, DataFrame]:
    """Append accepted comments and delete comments by their authors.

    ``comments`` is the video-comment state (id, video_id, user_id, body,
    created_at). ``requests`` carries request_id, route, received_at,
    video_id, user_id, comment_id, body. An uncomment deletes only a comment
    that exists at that moment and whose author is the requester. ``new_id``
    makes a comment's id from its request's.
    """
    adds = requests.filter(F.col("route") == "comment")
    good = (adds.join(videos.select(F.col("id").alias("video_id")), "video_id", "left_semi")
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    rejects = adds.join(good.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit("unknown_video_or_user").alias("reason"))
    new = good.select(new_id(F.col("request_id")).alias("id"), "video_id", "user_id", "body",
                      F.col("received_at").alias("created_at"), F.col("request_id").cast("bigint"),
                      order_key().alias("made_at"))
    stored = comments.select("id", "video_id", "user_id", "body", "created_at",
                             F.lit(None).cast("bigint").alias("request_id"),
                             F.lit(None).cast("struct<received_at:timestamp,request_id:bigint>").alias("made_at"))
    everything = stored.unionByName(new)
    deletes = requests.filter(F.col("route") == "uncomment").select(
        F.col("comment_id").alias("del_id"), F.col("user_id").alias("del_user"), order_key().alias("del_at"))
    cond = ((everything["id"] == deletes["del_id"]) & (everything["user_id"] == deletes["del_user"])
            & (everything["made_at"].isNull() | (deletes["del_at"] > everything["made_at"])))
    nxt = everything.join(deletes, cond, "left_anti").drop("made_at")
    return nxt, rejects


def _last_by_key(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key: the values of the last request and the received_at of the first."""
    packed = F.struct(*[F.col(c) for c in values])
    return rows.groupBy(key).agg(
        F.max_by(packed, order_key()).alias("last"),
        F.min(order_key()).getField("received_at").alias("first_at"),
        F.min(order_key()).getField("request_id").alias("first_request"))


def upsert_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Last write wins per exact handle; existing users keep id and created_at.

    ``requests`` are accepted upserts with handle, display_name, avatar_url, bio.
    """
    last = _last_by_key(requests, "handle", ["display_name", "avatar_url", "bio"])
    merged = users.join(last, "handle", "full")
    hit = F.col("last").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), key_uuid("user", F.col("first_request"))).alias("id"), "handle",
        *[F.when(hit, F.col("last").getField(c)).otherwise(F.col(c)).alias(c)
          for c in ("display_name", "avatar_url", "bio")],
        F.coalesce(F.col("created_at"), F.col("first_at")).alias("created_at"))


def ensure_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """A user for every requested handle, with display_name reset to the capitalised handle."""
    firsts = requests.groupBy("handle").agg(F.min(order_key()).alias("first"))
    merged = users.join(firsts, "handle", "full")
    hit = F.col("first").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), key_uuid("user", F.col("first").getField("request_id"))).alias("id"), "handle",
        F.when(hit, initcap_words(F.col("handle"))).otherwise(F.col("display_name")).alias("display_name"),
        "avatar_url", "bio",
        F.coalesce(F.col("created_at"), F.col("first").getField("received_at")).alias("created_at"))


def bind_wallets(wallet_owners: DataFrame, requests: DataFrame) -> DataFrame:
    """Last binding per wallet wins; an existing wallet keeps its created_at."""
    last = _last_by_key(requests, "owner", ["user_id"])
    merged = wallet_owners.join(last, "owner", "full")
    return merged.select(
        "owner", F.when(F.col("last").isNotNull(), F.col("last").getField("user_id")).otherwise(F.col("user_id"))
        .alias("user_id"), F.coalesce(F.col("created_at"), F.col("first_at")).alias("created_at"))


def publish_posts(requests: DataFrame) -> DataFrame:
    """New post rows from accepted, resolved requests (request_id, user_id, title, description, received_at)."""
    return requests.select(
        "request_id", key_uuid("post", F.col("request_id")).alias("id"), "user_id", "title", "description",
        F.lit(None).cast("string").alias("video_url"), F.col("received_at").alias("created_at"))


def publish_videos(requests: DataFrame) -> DataFrame:
    """New video rows from accepted requests; engagement time starts empty."""
    return requests.select(
        "request_id", key_uuid("video", F.col("request_id")).alias("id"), "user_id", "title", "description",
        F.col("hls_url").alias("playback_hls_url"), "duration_s", "visibility",
        F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp").alias("last_engaged_at"))


def repair_video_owners(videos: DataFrame, users: DataFrame, fallback_handle: str = "system") -> DataFrame:
    """Give ownerless videos to the fallback user, or hide them (visibility 2) when there is none.

    Handles are unique, so the fallback lookup has at most one row and is
    broadcast safely.
    """
    fallback = users.filter(F.col("handle") == fallback_handle).select(
        F.lit(1).alias("_k"), F.col("id").alias("fallback_id")).limit(1)
    joined = videos.withColumn("_k", F.lit(1)).join(F.broadcast(fallback), "_k", "left").drop("_k")
    ownerless = F.col("user_id").isNull()
    return joined.select(
        *[c for c in videos.columns if c not in ("user_id", "visibility")],
        F.when(ownerless, F.col("fallback_id")).otherwise(F.col("user_id")).alias("user_id"),
        F.when(ownerless & F.col("fallback_id").isNull(), F.lit(2).cast("smallint"))
        .otherwise(F.col("visibility")).alias("visibility"))


def backfill_defaults(tokens: DataFrame, orders: DataFrame, videos: DataFrame, as_of=DEFAULT_AS_OF
                      ) -> tuple[DataFrame, dict]:
    """Fill NULL cells with the defaults later schema fixes added.

    Returns (one row per filled cell: table_name, row_key, column_name,
    new_value text; the filled tables by name).
    """
    fills = {
        "tokens": ("mint", tokens, {"symbol": F.lit("TKN"), "decimals": F.lit(9),
                                    "initial_supply": F.lit(0).cast("decimal(38,0)"), "created_at": instant(as_of)}),
        "token_orders": ("id", orders, {"payer": F.lit("")}),
        "videos": ("id", videos, {"last_engaged_at": F.col("created_at")}),
    }
    cells, filled = None, {}
    for table, (key, df, defaults) in fills.items():
        filled[table] = df.withColumns({c: F.coalesce(F.col(c), d.cast(df.schema[c].dataType))
                                        for c, d in defaults.items()})
        for col, default in defaults.items():
            value = default.cast(df.schema[col].dataType)
            text = utc_text(value) if df.schema[col].dataType.typeName() == "timestamp" else value.cast("string")
            part = df.filter(F.col(col).isNull()).select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(col).alias("column_name"),
                text.alias("new_value"))
            cells = part if cells is None else cells.unionByName(part)
    return cells, filled


