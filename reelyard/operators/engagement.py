"""Engagement counts: likes, comments and follows, deduplicated and windowed.

A like is one (object_type, object_id, user_id) timed at its earliest row; a
comment is one id; a follow is one (follower_id, followee_id) pair of two
different users timed at its earliest row. Deduplication and counting are two
aggregations: the first is keyed by the engagement itself (so a hot object is
spread over its many users), the second by object and runs with map-side
partial aggregation, so no task ever holds all rows of a hot object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import instant


def first_likes(likes: DataFrame, as_of, object_type: str | None = None) -> DataFrame:
    """One row per like (object_type, object_id, user_id) with its earliest time up to ``as_of``."""
    rows = likes.filter(F.col("created_at") <= instant(as_of))
    if object_type is not None:
        rows = rows.filter(F.col("object_type") == object_type)
    return (rows.groupBy("object_type", "object_id", "user_id")
            .agg(F.min("created_at").alias("created_at")))


def engagement_events(likes: DataFrame, comments: DataFrame, as_of, object_type: str | None = None) -> DataFrame:
    """Deduplicated likes and comments as one tagged table (object_type, object_id, kind, created_at).

    Both kinds are deduplicated in a single aggregation keyed by
    (kind, object, engager) - the user for a like, the comment id for a comment.
    Join the counts made from them, not the events: a join by object would
    bring all rows of a hot object into one task.
    """
    like_rows = likes.select("object_type", "object_id", F.lit("like").alias("kind"),
                             F.col("user_id").alias("engager"), "created_at")
    comment_rows = comments.select("object_type", "object_id", F.lit("comment").alias("kind"),
                                   F.col("id").alias("engager"), "created_at")
    rows = like_rows.unionByName(comment_rows).filter(F.col("created_at") <= instant(as_of))
    if object_type is not None:
        rows = rows.filter(F.col("object_type") == object_type)
    return (rows.groupBy("kind", "engager", "object_type", "object_id")
            .agg(F.min("created_at").alias("created_at")))


def engagement_counts(likes: DataFrame, comments: DataFrame, as_of, since=None,
                      object_type: str | None = None) -> DataFrame:
    """Counts and latest times of likes and comments per engaged object.

    Returns object_type, object_id, likes_count, last_like_at, comments_count,
    last_comment_at for every object with at least one like or comment timed
    in [since, as_of].
    """
    events = engagement_events(likes, comments, as_of, object_type)
    if since is not None:
        events = events.filter(F.col("created_at") >= instant(since))
    is_like = F.col("kind") == "like"
    is_comment = F.col("kind") == "comment"
    return (events.groupBy("object_type", "object_id")
            .agg(F.count_if(is_like).alias("likes_count"),
                 F.max(F.when(is_like, F.col("created_at"))).alias("last_like_at"),
                 F.count_if(is_comment).alias("comments_count"),
                 F.max(F.when(is_comment, F.col("created_at"))).alias("last_comment_at")))


def follow_edges(follows: DataFrame, as_of) -> DataFrame:
    """One row per (follower_id, followee_id) of two different users, at its earliest time up to ``as_of``."""
    return (follows.filter((F.col("created_at") <= instant(as_of))
                           & (F.col("follower_id") != F.col("followee_id")))
            .groupBy("follower_id", "followee_id")
            .agg(F.min("created_at").alias("created_at")))


def stored_follows(follows: DataFrame) -> DataFrame:
    """One row per stored (follower_id, followee_id) at its earliest time, follows of oneself included."""
    return follows.groupBy("follower_id", "followee_id").agg(F.min("created_at").alias("created_at"))


def follower_counts(follows: DataFrame, as_of, since=None) -> DataFrame:
    """Followers per followee and the latest follow time, for follows timed in [since, as_of]."""
    edges = follow_edges(follows, as_of)
    if since is not None:
        edges = edges.filter(F.col("created_at") >= instant(since))
    return (edges.groupBy("followee_id")
            .agg(F.count(F.lit(1)).alias("follows_count"), F.max("created_at").alias("last_follow_at")))


def video_engagement_times(likes: DataFrame, comments: DataFrame, as_of) -> DataFrame:
    """Latest like or comment time per video id, up to ``as_of`` (video_id, engaged_at)."""
    events = engagement_events(likes, comments, as_of, object_type="video")
    return (events.groupBy(F.col("object_id").alias("video_id"))
            .agg(F.max("created_at").alias("engaged_at")))


def bump_last_engaged(videos: DataFrame, likes: DataFrame, comments: DataFrame, as_of) -> DataFrame:
    """Next videos state with last_engaged_at moved up to the latest like or comment.

    The stored value never moves backwards and a repeated like counts at its
    first time. Engagement on unknown videos is ignored.
    """
    times = video_engagement_times(likes, comments, as_of)
    joined = videos.join(times, videos["id"] == times["video_id"], "left")
    return joined.select(
        *[F.greatest(F.col("last_engaged_at"), F.col("engaged_at")).alias("last_engaged_at")
          if c == "last_engaged_at" else videos[c] for c in videos.columns])
