"""Activity log, feeds, listings and lookups.

Activities are derived, not stored by hand: one 'publish' per post and one
'buy' per executed order (sells too), whose actor is the user bound to the
paying wallet. Feeds are built for every viewer at once. A viewer's newest k
activities are by the k followed accounts that were active last, and of the
n-th of these accounts only the newest k + 1 - n can be among them. So follow
edges are ranked first, and only those few activities are fanned out: fewer
than k * k rows a viewer, however many accounts they follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, instant
from reelyard.operators.topk import check_limit, clamp_limit, top_k, top_k_per_key


def newest_first() -> list:
    return [F.col("created_at").desc(), F.col("id").asc()]


def post_activities(posts: DataFrame) -> DataFrame:
    return posts.select(
        F.col("id"), "created_at", F.col("user_id").alias("actor"), F.lit("publish").alias("verb"),
        F.lit("post").alias("object_type"), F.col("id").alias("object_id"), "title",
        F.lit(None).cast("string").alias("mint"), F.lit(None).cast("string").alias("payer"),
        F.lit(None).cast("decimal(38,0)").alias("amount_in"), F.lit(None).cast("decimal(38,0)").alias("amount_out"))


def order_activities(orders: DataFrame, wallet_owners: DataFrame, created_at: str = "created_at",
                     side_aware: bool = False) -> DataFrame:
    """One activity per given order; actor is the user bound to the payer, NULL if unbound.

    The verb is 'buy' for every order, as the site logs it, or the order's
    side with ``side_aware``.
    """
    owners = wallet_owners.select(F.col("owner").alias("payer"), F.col("user_id").alias("actor"))
    joined = orders.join(owners, "payer", "left")
    verb = F.col("side") if side_aware else F.lit("buy")
    return joined.select(
        F.col("id"), F.col(created_at).alias("created_at"), "actor", verb.alias("verb"),
        F.lit("order").alias("object_type"), F.col("id").alias("object_id"), F.lit(None).cast("string").alias("title"),
        "mint", "payer", "amount_in", "amount_out")


def activity_log(posts: DataFrame, token_orders: DataFrame, wallet_owners: DataFrame) -> DataFrame:
    """The site activity log rebuilt from posts and executed orders."""
    executed = token_orders.filter(F.col("status") == "executed")
    return post_activities(posts).unionByName(order_activities(executed, wallet_owners))


def with_meta(activities: DataFrame) -> DataFrame:
    """Stored activity rows: order and post fields folded into JSON text ``meta``."""
    meta = F.when(F.col("object_type") == "post", F.to_json(F.struct("title"), {"ignoreNullFields": "false"})) \
        .otherwise(F.to_json(F.struct("mint", F.col("amount_in").cast("string").alias("amount_in"),
                                      F.col("amount_out").cast("string").alias("amount_out"), "payer"),
                             {"ignoreNullFields": "false"}))
    return activities.select("id", "created_at", "actor", "verb", "object_id", "object_type", meta.alias("meta"))


def recent_activities(activities: DataFrame, limit: int = 10) -> DataFrame:
    page = top_k(activities, newest_first(), limit)
    return page.select("rank", "id", "verb", "actor", "object_type", "object_id", "created_at", "mint", "payer")


def home_feeds(activities: DataFrame, edges: DataFrame, users: DataFrame, tokens: DataFrame,
               limit: int = 25) -> DataFrame:
    """Newest activities by followed actors for every viewer.

    ``edges`` has follower_id, followee_id (one row per pair). Activities from
    before the follow count; NULL actors never match.
    """
    check_limit(limit, 1, 100)
    acts = activities.filter(F.col("actor").isNotNull())
    per_actor = top_k_per_key(acts, ["actor"], newest_first(), limit, rank_col="actor_rank")
    latest = per_actor.filter("actor_rank = 1").select("actor", "created_at", "id")
    followed = edges.select(F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("actor")).join(latest, "actor")
    active = top_k_per_key(followed, ["viewer_id"], newest_first(), limit, rank_col="place").select("viewer_id", "actor", "place")
    handles = users.select(F.col("id").alias("actor"), F.col("handle").alias("actor_handle"))
    symbols = tokens.select("mint", F.col("symbol").alias("token_symbol"))
    enriched = per_actor.join(handles, "actor", "left").join(symbols, "mint", "left")
    fanned = active.join(enriched, "actor").filter(F.col("actor_rank") + F.col("place") <= limit + 1)
    # Dealt out by viewer before they are sorted: the followers of one popular account may all come from one task.
    page = top_k_per_key(fanned.repartition("viewer_id"), ["viewer_id"], newest_first(), limit)
    return page.select("viewer_id", F.col("rank").cast("int").alias("rank"), "id", "verb", "object_type",
                       "object_id", "created_at", "actor", "mint", "payer", "actor_handle", "token_symbol")


def posts_by_user(posts: DataFrame, users: DataFrame, limit: int = 25, as_of=DEFAULT_AS_OF) -> DataFrame:
    check_limit(limit, 1, 100)
    # Rank first (each user's page only depends on their own posts), then keep
    # known users: the semi-join then sees at most ``limit`` rows per user.
    ranked = top_k_per_key(posts.filter(F.col("created_at") <= instant(as_of)), ["user_id"], newest_first(), limit)
    page = ranked.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return page.select("user_id", F.col("rank").cast("int").alias("rank"), "id", "title", "description", "created_at")


def videos_by_handle(videos: DataFrame, users: DataFrame, limit: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's newest videos; the limit is clamped into 1-50, not rejected."""
    k = clamp_limit(limit, 1, 50)
    owners = users.select(F.col("id").alias("user_id"), "handle")
    page = top_k_per_key(videos.filter(F.col("created_at") <= instant(as_of)), ["user_id"], newest_first(), k)
    joined = page.join(owners, "user_id", "inner")
    return joined.select("handle", F.col("rank").cast("int").alias("rank"), "id", "user_id", "title", "description",
                         "playback_hls_url", "duration_s", "visibility", "created_at",
                         F.col("handle").alias("creator_handle"))


def video_details(video_ids: DataFrame, videos: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requested videos with their creator handle, and the requested ids that match none."""
    owners = users.select(F.col("id").alias("user_id"), F.col("handle").alias("creator_handle"))
    known = videos.join(owners, "user_id", "inner")
    found = known.join(video_ids.select(F.col("video_id").alias("id")), "id", "left_semi")
    rejected = video_ids.join(known.select(F.col("id").alias("video_id")), "video_id", "left_anti")
    cols = ["id", "user_id", "title", "description", "playback_hls_url", "duration_s", "visibility", "created_at",
            "last_engaged_at", "creator_handle"]
    return found.select(*cols), rejected


def following_lists(edges: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """Each follower's followed users, newest follow first. ``edges`` carries created_at per pair."""
    check_limit(limit, 1, 200)
    people = users.select(F.col("id").alias("followee_id"), "handle", "display_name")
    known = edges.join(people, "followee_id", "inner")
    page = top_k_per_key(known, ["follower_id"], [F.col("created_at").desc(), F.col("followee_id").asc()], limit)
    return page.select("follower_id", F.col("rank").cast("int").alias("rank"), F.col("followee_id").alias("user_id"),
                       "handle", "display_name", F.col("created_at").alias("followed_at"))


def token_details(tokens: DataFrame, creators: DataFrame) -> DataFrame:
    handles = creators.select(F.col("id").alias("creator_id"), "handle")
    return tokens.join(handles, "creator_id", "inner").select(
        "mint", "creator_id", "symbol", "decimals", "initial_supply", "curve", "base_token", "created_at", "handle")


def latest_creator_token(tokens: DataFrame) -> DataFrame:
    """The newest token that is not the base currency; a NULL created_at sorts as newest."""
    rows = tokens.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "USDC"))
    return rows.orderBy(F.col("created_at").desc_nulls_first(), F.col("mint").asc()).limit(1).select(
        "mint", "symbol", "created_at")


def creator_for_user(creators: DataFrame) -> DataFrame:
    rows = creators.filter(F.col("user_id").isNotNull())
    top = top_k_per_key(rows, ["user_id"], newest_first(), 1)
    return top.select("user_id", "id", "handle", "wallet", "token_mint", "created_at")


def recent_orders(orders: DataFrame, limit: int = 5, status: str | None = None) -> DataFrame:
    rows = orders if status is None else orders.filter(F.col("status") == status)
    page = top_k(rows, newest_first(), limit)
    return page.select("rank", "id", "mint", "side", "amount_in", "amount_out", "price", "payer", "status",
                       "created_at")
