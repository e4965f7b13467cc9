"""Streaming engagement: lifetime counts per object and each video's last engagement time.

A like counts at its earliest row and a comment once per id, whatever order
rows arrive in. The stream keeps the earliest time of every single like and
comment, so its state is spread by who engaged and a hot object is never
gathered in one task. Each micro-batch stores the times it changed; counts per
object are added up when they are read, and ``compact_engagement`` keeps that
cheap by folding past batches into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelyard.streaming.sinks import compact, read_batches, run_to_end, stream_table, write_batch

ENGAGEMENT = ["kind", "object_type", "object_id", "engager"]
FIRST_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ENGAGEMENT],
                             T.StructField("created_at", T.TimestampType())])


def first_engagements(likes: DataFrame, comments: DataFrame, object_type: str | None = None) -> DataFrame:
    """The earliest time of every like (by user) and comment (by id), as streaming updates."""
    events = likes.select(F.lit("like").alias("kind"), "object_type", "object_id", F.col("user_id").alias("engager"),
                          "created_at").unionByName(
        comments.select(F.lit("comment").alias("kind"), "object_type", "object_id", F.col("id").alias("engager"), "created_at"))
    if object_type is not None:
        events = events.filter(F.col("object_type") == object_type)
    return events.groupBy(*ENGAGEMENT).agg(F.min("created_at").alias("created_at"))


def _output(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/output"


def start_engagement_counts(spark: SparkSession, likes_path: str, comments_path: str, state_root: str,
                            object_type: str | None = None, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Start the stream; outputs land under ``state_root``/output, state under ``state_root``/checkpoint."""
    likes = stream_table(spark, likes_path, "likes", max_files_per_trigger)
    comments = stream_table(spark, comments_path, "comments", max_files_per_trigger)
    out = _output(state_root)
    writer = (first_engagements(likes, comments, object_type).writeStream.outputMode("update")
              .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ENGAGEMENT).agg(F.min("created_at").alias("created_at"), F.max("batch").alias("batch"))


def compact_engagement(spark: SparkSession, state_root: str) -> None:
    """Fold the finished batches into one, also while the stream and its readers run."""
    compact(spark, _output(state_root), FIRST_SCHEMA, _earliest)


def engagement_counts_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Counts and latest times of likes and comments per object, as of the last finished batch."""
    like, comment, at = F.col("kind") == "like", F.col("kind") == "comment", F.col("created_at")
    return _earliest(read_batches(spark, _output(state_root), FIRST_SCHEMA)).groupBy("object_type", "object_id").agg(
        F.count_if(like).alias("likes_count"), F.max(F.when(like, at)).alias("last_like_at"),
        F.count_if(comment).alias("comments_count"), F.max(F.when(comment, at)).alias("last_comment_at"))


def last_engaged_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The time of each video's latest like or comment."""
    counts = engagement_counts_result(spark, state_root).filter(F.col("object_type") == "video")
    return counts.select(F.col("object_id").alias("video_id"),
                         F.greatest("last_like_at", "last_comment_at").alias("last_engaged_at"))


def run_engagement_counts(spark: SparkSession, likes_path: str, comments_path: str, state_root: str,
                          object_type: str | None = None) -> DataFrame:
    run_to_end(start_engagement_counts(spark, likes_path, comments_path, state_root, object_type))
    return engagement_counts_result(spark, state_root)
