"""Jobs that apply the write-request log to stored tables and return next states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF
from reelyard.functions.ids import number_uuid
from reelyard.operators import changes, log_replay
from reelyard.operators import requests as rq
from reelyard.operators.creators import upsert_creators
from reelyard.operators.engagement import first_likes, stored_follows
from reelyard.operators.topk import top_k_per_key
from reelyard.plans.common import tables

FAR_FUTURE = "9999-12-31T23:59:59Z"


def _social(spark: SparkSession, location: str, routes: tuple) -> DataFrame:
    t = tables(spark, location, "api_requests")
    checked = rq.validate_social_requests(t["api_requests"].filter(F.col("route").isin(list(routes))))
    return rq.social_fields(checked)


def follow_changes_apply(spark: SparkSession, location: str) -> DataFrame:
    """The follow graph after this batch of follow and unfollow requests."""
    t = tables(spark, location, "follows", "users")
    state = stored_follows(t["follows"])
    nxt, _ = changes.follow_changes(state, _social(spark, location, ("follow", "unfollow")), t["users"])
    return nxt


def like_changes_apply(spark: SparkSession, location: str) -> DataFrame:
    """Video likes after this batch of like and unlike requests."""
    t = tables(spark, location, "likes", "videos", "users")
    state = first_likes(t["likes"], FAR_FUTURE, object_type="video").select(
        F.col("object_id").alias("video_id"), "user_id", "created_at")
    nxt, _ = changes.like_changes(state, _social(spark, location, ("like", "unlike")), t["videos"], t["users"])
    return nxt


def comment_changes_apply(spark: SparkSession, location: str) -> DataFrame:
    """Video comments after this batch of comment and uncomment requests."""
    t = tables(spark, location, "comments", "videos", "users")
    state = (t["comments"].filter(F.col("object_type") == "video").dropDuplicates(["id"])
             .select("id", F.col("object_id").alias("video_id"), "user_id", "body", "created_at"))
    nxt, _ = changes.comment_changes(state, _social(spark, location, ("comment", "uncomment")), t["videos"],
                                     t["users"])
    return nxt


def replayed_comments(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Video comments after the request log, with ids that tell the request, and the comments rejected."""
    t = tables(spark, location, "comments", "videos", "users")
    state = (t["comments"].filter(F.col("object_type") == "video").dropDuplicates(["id"])
             .select("id", F.col("object_id").alias("video_id"), "user_id", "body", "created_at"))
    nxt, rejects = changes.comment_changes(state, _social(spark, location, ("comment", "uncomment")), t["videos"],
                                           t["users"], new_id=number_uuid)
    # A comment that an earlier run stored stays as it is; only its repetition has a request.
    return top_k_per_key(nxt, ["id"], [F.col("request_id").asc_nulls_first()], 1).select(*state.columns), rejects


def comment_changes_replay(spark: SparkSession, location: str) -> DataFrame:
    """Video comments after the request log; a run over its own result changes nothing."""
    return replayed_comments(spark, location)[0]


def resolve_post_authors(spark: SparkSession, location: str) -> DataFrame:
    """The author of each post request, or why it cannot be resolved."""
    t = tables(spark, location, "api_requests", "users")
    return rq.resolve_post_authors(t["api_requests"], t["users"]).select("request_id", "user_id", "reason")


def posts_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """New posts from post requests and the rejected requests with a reason."""
    t = tables(spark, location, "api_requests", "users")
    checked = rq.validate_post_requests(t["api_requests"])
    authors = rq.resolve_post_authors(t["api_requests"], t["users"]).select("request_id", "user_id", "reason")
    known = t["users"].select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    joined = checked.join(authors, "request_id", "left").join(known, "user_id", "left")
    good = F.col("accepted") & F.col("reason").isNull() & F.col("known").isNotNull()
    posts = changes.publish_posts(joined.filter(good))
    rejects = joined.filter(~good).select(
        "request_id", F.when(~F.col("accepted"), F.col("reasons"))
        .when(F.col("reason").isNotNull(), F.array("reason")).otherwise(F.array(F.lit("unknown_user")))
        .alias("reasons"))
    return posts, rejects


def publish_posts_batch(spark: SparkSession, location: str) -> DataFrame:
    """New posts from valid post requests with a known author."""
    return posts_with_rejects(spark, location)[0]


def videos_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """New videos from valid upload requests by known users, and the rejected requests."""
    t = tables(spark, location, "api_requests", "users")
    checked = rq.validate_video_requests(t["api_requests"])
    known = t["users"].select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    joined = checked.join(known, "user_id", "left")
    good = F.col("accepted") & F.col("known").isNotNull()
    rejects = joined.filter(~good).select(
        "request_id", F.when(F.col("accepted"), F.array(F.lit("unknown_user"))).otherwise(F.col("reasons"))
        .alias("reasons"))
    return changes.publish_videos(joined.filter(good)), rejects


def publish_videos_batch(spark: SparkSession, location: str) -> DataFrame:
    """New videos from valid upload requests by known users."""
    return videos_with_rejects(spark, location)[0]


def user_upserts_apply(spark: SparkSession, location: str) -> DataFrame:
    """The users table after profile upserts by handle, last write winning."""
    t = tables(spark, location, "users", "api_requests")
    valid = rq.validate_user_upserts(t["api_requests"]).filter("accepted")
    return changes.upsert_users(t["users"], valid)


def ensure_users_apply(spark: SparkSession, location: str) -> DataFrame:
    """The users table with a user for every login handle and capitalised display names."""
    t = tables(spark, location, "users", "api_requests")
    valid = rq.validate_ensure_users(t["api_requests"]).filter("accepted")
    return changes.ensure_users(t["users"], valid)


def wallet_bindings_apply(spark: SparkSession, location: str) -> DataFrame:
    """Wallet ownership after bind requests, last binding per wallet winning."""
    t = tables(spark, location, "wallet_owners", "users", "api_requests")
    valid = rq.validate_wallet_bindings(t["api_requests"]).filter("accepted").join(
        t["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return changes.bind_wallets(t["wallet_owners"], valid)


def repair_video_owners(spark: SparkSession, location: str, fallback_handle: str = "system") -> DataFrame:
    """Each video's owner and visibility after giving ownerless videos to the fallback user."""
    t = tables(spark, location, "videos", "users")
    return changes.repair_video_owners(t["videos"], t["users"], fallback_handle).select("id", "user_id", "visibility")


def backfill_defaults(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per NULL cell of tokens, orders and videos filled with its default."""
    t = tables(spark, location, "tokens", "token_orders", "videos")
    return changes.backfill_defaults(t["tokens"], t["token_orders"], t["videos"], as_of)[0]


def creators_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The creators table after replaying creator upserts, and the rejected requests."""
    t = tables(spark, location, "creators", "users", "api_requests")
    checked = rq.validate_creator_upserts(t["api_requests"])
    valid = checked.filter("accepted").join(t["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi")
    nxt, conflicts = upsert_creators(t["creators"], valid)
    invalid = checked.join(valid.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.when(F.col("accepted"), F.array(F.lit("unknown_user"))).otherwise(F.col("reasons"))
        .alias("reasons"))
    return nxt, invalid.unionByName(conflicts)


def creator_upserts_apply(spark: SparkSession, location: str) -> DataFrame:
    """Creators after replaying profile upserts one at a time with unique handles and wallets."""
    return creators_with_rejects(spark, location)[0]


def request_log_replay(spark: SparkSession, location: str) -> DataFrame:
    """Whether each request of the log was accepted and changed anything, given all requests before it."""
    return replayed_log(spark, location).outcomes.select("request_id", "route", "accepted", "changed")


def replayed_log(spark: SparkSession, location: str) -> log_replay.Replayed:
    """The whole request log applied to the stored tables."""
    return log_replay.replay_log(tables(
        spark, location, "api_requests", "users", "creators", "wallet_owners", "follows", "posts", "videos", "likes",
        "comments", "tokens", "token_orders"))
