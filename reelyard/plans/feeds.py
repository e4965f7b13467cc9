"""Feed, listing and lookup jobs over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions import json_body as jb
from reelyard.functions.clock import DEFAULT_AS_OF, instant
from reelyard.operators import activity_reports, feeds, moments, requests, suggestions
from reelyard.operators.engagement import follow_edges
from reelyard.plans.common import tables


def activity_log(spark: SparkSession, location: str) -> DataFrame:
    """The activity log rebuilt from posts and executed orders."""
    t = tables(spark, location, "posts", "token_orders", "wallet_owners")
    return feeds.activity_log(t["posts"], t["token_orders"], t["wallet_owners"])


def recent_activities(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """The newest activities site-wide."""
    return feeds.recent_activities(activity_log(spark, location), limit)


def home_feed(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, limit: int = 25) -> DataFrame:
    """Every viewer's home feed from posts and executed orders of the people they follow."""
    t = tables(spark, location, "users", "follows", "posts", "token_orders", "wallet_owners", "tokens")
    acts = feeds.activity_log(t["posts"], t["token_orders"], t["wallet_owners"]).filter(
        F.col("created_at") <= instant(as_of))
    edges = follow_edges(t["follows"], as_of)
    return feeds.home_feeds(acts, edges, t["users"], t["tokens"], limit)


def posts_by_user(spark: SparkSession, location: str, limit: int = 25, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each known user's newest posts."""
    t = tables(spark, location, "posts", "users")
    return feeds.posts_by_user(t["posts"], t["users"], limit, as_of)


def videos_by_handle(spark: SparkSession, location: str, limit: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's newest videos with the creator handle."""
    t = tables(spark, location, "videos", "users")
    return feeds.videos_by_handle(t["videos"], t["users"], limit, as_of)


def requested_video_ids(api_requests: DataFrame) -> DataFrame:
    """Distinct string videoId values named by like, unlike, comment and uncomment requests."""
    rows = api_requests.filter(F.col("route").isin("like", "unlike", "comment", "uncomment")).select(
        jb.parse_body("body").alias("v"))
    return rows.select(jb.string_field(F.col("v"), "videoId").alias("video_id")).filter(
        F.col("video_id").isNotNull()).distinct()


def video_details_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Videos named by engagement requests, and the requested ids that match none."""
    t = tables(spark, location, "api_requests", "videos", "users")
    return feeds.video_details(requested_video_ids(t["api_requests"]), t["videos"], t["users"])


def video_details(spark: SparkSession, location: str) -> DataFrame:
    """Every video named by engagement requests, with its creator handle."""
    return video_details_with_rejects(spark, location)[0]


def following_lists(spark: SparkSession, location: str, limit: int = 50, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's followed accounts, newest follow first."""
    t = tables(spark, location, "follows", "users")
    return feeds.following_lists(follow_edges(t["follows"], as_of), t["users"], limit)


def token_details(spark: SparkSession, location: str) -> DataFrame:
    """Tokens with their creator's handle; tokens of unknown creators are left out."""
    t = tables(spark, location, "tokens", "creators")
    return feeds.token_details(t["tokens"], t["creators"])


def latest_creator_token(spark: SparkSession, location: str) -> DataFrame:
    """The newest token that is not the base currency."""
    return feeds.latest_creator_token(tables(spark, location, "tokens")["tokens"])


def creator_for_user(spark: SparkSession, location: str) -> DataFrame:
    """The newest creator profile of every user that has one."""
    return feeds.creator_for_user(tables(spark, location, "creators")["creators"])


def recent_orders(spark: SparkSession, location: str, limit: int = 5, status: str | None = None) -> DataFrame:
    """The newest token orders, optionally of one status."""
    return feeds.recent_orders(tables(spark, location, "token_orders")["token_orders"], limit, status)


def logins(spark: SparkSession, location: str) -> DataFrame:
    """Accepted logins with their time, and the stored user of that handle or null: request_id, viewer_id, at."""
    t = tables(spark, location, "api_requests", "users")
    people = t["users"].groupBy("handle").agg(F.min("id").alias("viewer_id"))
    return requests.validate_ensure_users(t["api_requests"]).filter("accepted").join(people, "handle", "left").select(
        "request_id", "viewer_id", F.col("received_at").alias("at"))


def creator_daily_stats(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every account's new followers, likes, comments and token orders per day."""
    return activity_reports.daily_growth(tables(spark, location, "users", "creators", "follows", "posts", "videos", "likes",
                                                "comments", "tokens", "token_orders"), as_of)


def active_users_daily(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many accounts were active each day, week and month, and how many for the first time."""
    t = tables(spark, location, "users", "wallet_owners", "follows", "posts", "videos", "likes", "comments", "token_orders")
    return activity_reports.active_users(activity_reports.active_days(t, as_of))


def login_pages(spark: SparkSession, location: str) -> DataFrame:
    """What each user saw on logging in: home feed, own posts and videos, and followed accounts."""
    t = tables(spark, location, "follows", "posts", "videos", "users")
    return moments.login_pages(logins(spark, location).filter("viewer_id IS NOT NULL"), activity_log(spark, location),
                               t["follows"], t["posts"], t["videos"], t["users"])


def follow_suggestions(spark: SparkSession, location: str, limit: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts that most of the people a user follows also follow, for every user."""
    t = tables(spark, location, "follows", "users")
    return suggestions.follow_suggestions(t["follows"], t["users"], limit, as_of)
