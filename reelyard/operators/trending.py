"""Trending scores: candidates, engagement joins and the seven scoring models.

Every model returns one row per candidate object with the snapshot columns
object_type, object_id, creator_id, title, created_at, last_engaged_at,
likes_count, comments_count, follows_count, score (decimal(18,6), rounded
half-up) and window_hours. Counts are aggregated before they are joined to
the candidates, so likes and comments never multiply each other.

Models (L likes, C comments, F creator follows, age in fractional hours):

* flat           score 1, no counts; ranking falls back to recency.
* log_published  (L + 3C + 5F + 1) / max(1, ln(2 + age since creation)), windowed counts.
* log_engaged    (L + 3C + 1) / max(1, ln(2 + age since last engagement)), lifetime counts.
                 The default model.
* log_revival    log_engaged, but a video enters the window by its latest engagement.
* exponential    (L + 3C + 5F) * 0.5 ** (age / 12), windowed counts.
* hyperbolic     (wl*L + wc*C + wf*F) / (1 + max(age, 0) / max(h, 1)), windowed counts.
* linear         2L + 3C + F - age, lifetime post engagement only; may be negative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, age_hours, hours_before, instant
from reelyard.functions.numbers import score6
from reelyard.operators.engagement import engagement_events, follow_edges
from reelyard.session import cut_lineage

MODELS = ("flat", "log_published", "log_engaged", "log_revival", "exponential", "hyperbolic", "linear")
DEFAULT_MODEL = "log_engaged"
OBJECT_KEYS = ["object_type", "object_id"]


def since_of(as_of, window_hours: int) -> Column:
    return hours_before(as_of, window_hours)


def trending_candidates(posts: DataFrame, videos: DataFrame, as_of=DEFAULT_AS_OF,
                        window_hours: int = 48) -> DataFrame:
    """Posts, and videos that have an owner, created in [as_of - window_hours, as_of]."""
    lo, hi = since_of(as_of, window_hours), instant(as_of)
    post_rows = posts.filter(F.col("created_at").between(lo, hi)).select(
        F.lit("post").alias("object_type"), F.col("id").alias("object_id"),
        F.col("user_id").alias("creator_id"), "title", "created_at")
    video_rows = videos.filter(F.col("created_at").between(lo, hi) & F.col("user_id").isNotNull()).select(
        F.lit("video").alias("object_type"), F.col("id").alias("object_id"),
        F.col("user_id").alias("creator_id"), "title", "created_at")
    return post_rows.unionByName(video_rows)


def engagement_summary(likes: DataFrame, comments: DataFrame, as_of, since: Column) -> DataFrame:
    """Lifetime and windowed like/comment counts and latest times per object, in one aggregation."""
    events = engagement_events(likes, comments, as_of)
    t = F.col("created_at")
    like, comment = F.col("kind") == "like", F.col("kind") == "comment"
    recent = t >= since
    return events.groupBy(*OBJECT_KEYS).agg(
        F.count_if(like).alias("l_all"), F.max(F.when(like, t)).alias("like_all"),
        F.count_if(comment).alias("c_all"), F.max(F.when(comment, t)).alias("comment_all"),
        F.count_if(like & recent).alias("l_win"), F.max(F.when(like & recent, t)).alias("like_win"),
        F.count_if(comment & recent).alias("c_win"), F.max(F.when(comment & recent, t)).alias("comment_win"))


def follow_summary(follows: DataFrame, as_of, since: Column) -> DataFrame:
    """Lifetime and windowed follower counts and the latest windowed follow per followee."""
    edges = follow_edges(follows, as_of)
    t = F.col("created_at")
    return edges.groupBy(F.col("followee_id").alias("creator_id")).agg(
        F.count(F.lit(1)).alias("f_all"), F.count_if(t >= since).alias("f_win"),
        F.max(F.when(t >= since, t)).alias("follow_win"))


def scoring_frame(posts: DataFrame, videos: DataFrame, likes: DataFrame, comments: DataFrame,
                  follows: DataFrame | None, as_of, window_hours: int, revival: bool = False) -> DataFrame:
    """Every object any model may score, joined to its engagement and its creator's follows.

    Rows: posts created in the window and owned videos created up to
    ``as_of`` (only those created in the window unless ``revival``, where an
    old video may return through fresh engagement). ``in_window`` marks
    creation inside the window. Engagement is counted per object before it is
    joined, so a hot object reaches the join as one row.
    """
    lo, hi = since_of(as_of, window_hours), instant(as_of)
    post_rows = posts.filter(F.col("created_at").between(lo, hi)).select(
        F.lit("post").alias("object_type"), F.col("id").alias("object_id"), F.col("user_id").alias("creator_id"),
        "title", "created_at", F.lit(None).cast("timestamp").alias("stored_engaged_at"))
    video_filter = F.col("user_id").isNotNull() & (
        (F.col("created_at") <= hi) if revival else F.col("created_at").between(lo, hi))
    video_rows = videos.filter(video_filter).select(
        F.lit("video").alias("object_type"), F.col("id").alias("object_id"), F.col("user_id").alias("creator_id"),
        "title", "created_at", F.col("last_engaged_at").alias("stored_engaged_at"))
    cands = post_rows.unionByName(video_rows).withColumn("in_window", F.col("created_at") >= lo)
    if revival:
        # An older video can only return through an engagement time inside the
        # window: its stored time, or a like or comment row stamped there. That
        # narrow key set (found with pushed-down time filters) bounds the
        # candidates, so only recently active objects are scored. The
        # candidates are materialised once: the follows' pre-filter and the
        # join both read them.
        recent = (likes.filter(F.col("created_at").between(lo, hi)).select(*OBJECT_KEYS)
                  .unionByName(comments.filter(F.col("created_at").between(lo, hi)).select(*OBJECT_KEYS))
                  .unionByName(videos.filter(F.col("last_engaged_at").between(lo, hi)).select(
                      F.lit("video").alias("object_type"), F.col("id").alias("object_id")))
                  .distinct())
        cands = cut_lineage(cands.join(recent.withColumn("_recent", F.lit(True)), OBJECT_KEYS, "left").filter(
            F.col("in_window") | F.col("_recent").isNotNull()).drop("_recent"))
    frame = cands.join(engagement_summary(likes, comments, as_of, lo), OBJECT_KEYS, "left")
    if follows is not None:
        follows = follows.join(cands.select(F.col("creator_id").alias("followee_id")), "followee_id", "left_semi")
        frame = frame.join(follow_summary(follows, as_of, lo), "creator_id", "left")
    else:
        frame = frame.withColumns({"f_all": F.lit(0), "f_win": F.lit(0),
                                   "follow_win": F.lit(None).cast("timestamp")})
    counts = ["l_all", "c_all", "l_win", "c_win", "f_all", "f_win"]
    return frame.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in counts})


def model_rows(frame: DataFrame, model: str, as_of, window_hours: int) -> DataFrame:
    """One model's rows as a projection of the scoring frame; ``as_of`` may be a column of it."""
    lo = since_of(as_of, window_hours)
    created = F.col("created_at")

    def log_decay(ts: Column) -> Column:
        return F.greatest(F.lit(1.0), F.log(F.lit(2.0) + age_hours(ts, as_of)))

    L, C, FW = F.col("l_win"), F.col("c_win"), F.col("f_win")
    in_window = F.col("in_window")
    if model == "flat":
        return _project(frame.filter(in_window), F.lit(1.0), window_hours, F.lit(0), F.lit(0), F.lit(0))
    if model == "log_published":
        score = (L + 3 * C + 5 * FW + 1).cast("double") / log_decay(created)
        last = F.greatest("created_at", "like_win", "comment_win", "follow_win")
        return _project(frame.filter(in_window), score, window_hours, L, C, FW, last)
    if model == "log_engaged":
        engaged = F.coalesce("like_all", "comment_all", "created_at")
        score = (F.col("l_all") + 3 * F.col("c_all") + 1).cast("double") / log_decay(engaged)
        return _project(frame.filter(in_window), score, window_hours, F.col("l_all"), F.col("c_all"), F.lit(0))
    if model == "log_revival":
        engaged = F.when(F.col("object_type") == "video",
                         F.greatest("created_at", "stored_engaged_at", "like_all", "comment_all")).otherwise(created)
        rows = frame.withColumn("engaged_at", engaged).filter(F.col("engaged_at").between(lo, instant(as_of)))
        score = (F.col("l_all") + 3 * F.col("c_all") + 1).cast("double") / log_decay(F.col("engaged_at"))
        return _project(rows, score, window_hours, F.col("l_all"), F.col("c_all"), F.lit(0), F.col("engaged_at"))
    if model == "exponential":
        decay = F.exp(F.lit(math.log(0.5)) * age_hours(created, as_of) / F.lit(12.0))
        score = (L + 3 * C + 5 * FW).cast("double") * decay
        return _project(frame.filter(in_window), score, window_hours, L, C, FW)
    if model == "hyperbolic":
        raw = F.lit(1.0) * L + F.lit(2.0) * C + F.lit(3.0) * FW
        score = raw * freshness_decay(age_hours(created, as_of), 18)
        return _project(frame.filter(in_window), score, window_hours, L, C, FW)
    if model == "linear":
        is_post = F.col("object_type") == "post"
        lp = F.when(is_post, F.col("l_all")).otherwise(F.lit(0))
        cp = F.when(is_post, F.col("c_all")).otherwise(F.lit(0))
        score = (2 * lp + 3 * cp + F.col("f_all")).cast("double") - age_hours(created, as_of)
        return _project(frame.filter(in_window), score, window_hours, lp, cp, F.col("f_all"))
    raise ValueError(f"unknown trending model {model!r}; choose one of {', '.join(MODELS)}")


def _project(df: DataFrame, score: Column, window_hours: int, likes: Column, comments: Column, follows: Column,
             last_engaged_at: Column | None = None) -> DataFrame:
    # Frames for several refresh times say which one each row is for.
    moment = [c for c in df.columns if c == "computed_at"]
    return df.select(
        *moment, "object_type", "object_id", "creator_id", "title", "created_at",
        (last_engaged_at if last_engaged_at is not None else F.lit(None).cast("timestamp")).alias("last_engaged_at"),
        likes.cast("bigint").alias("likes_count"), comments.cast("bigint").alias("comments_count"),
        follows.cast("bigint").alias("follows_count"), score6(score).alias("score"),
        F.lit(window_hours).cast("int").alias("window_hours"))


def freshness_decay(age: Column, half_life_hours: float) -> Column:
    """Hyperbolic freshness: 1 / (1 + max(age, 0) / max(h, 1))."""
    return F.lit(1.0) / (F.lit(1.0) + F.greatest(age, F.lit(0.0)) / F.lit(float(max(half_life_hours, 1))))


NEEDS_FOLLOWS = {"log_published", "exponential", "hyperbolic", "linear"}


def score_flat(posts, videos, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """Every candidate scored 1 with no counts."""
    cands = trending_candidates(posts, videos, as_of, window_hours).withColumn("in_window", F.lit(True))
    return model_rows(cands, "flat", as_of, window_hours)


def score_models(models, tables: dict, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> dict:
    """Several models from one scoring frame: {model: rows}."""
    models = list(models)
    if models == ["flat"]:
        return {"flat": score_flat(tables["posts"], tables["videos"], as_of, window_hours)}
    follows = tables["follows"] if NEEDS_FOLLOWS & set(models) else None
    frame = scoring_frame(tables["posts"], tables["videos"], tables["likes"], tables["comments"], follows, as_of,
                          window_hours, revival="log_revival" in models)
    if len(models) > 1:
        # Several models read the same frame: materialise it once (one row per
        # candidate, so small) instead of relying on exchange reuse.
        frame = cut_lineage(frame)
    return {m: model_rows(frame, m, as_of, window_hours) for m in models}


def score_log_engaged(posts, videos, likes, comments, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """The default model: lifetime counts, decayed by the age of the latest engagement.

    The engagement time prefers the latest like, then the latest comment, then
    the creation time, so an older like beats a newer comment.
    """
    t = {"posts": posts, "videos": videos, "likes": likes, "comments": comments}
    return score_models(["log_engaged"], t, as_of, window_hours)["log_engaged"]


def score_model(model: str, tables: dict, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """Score one window under a named model. ``tables`` maps table names to DataFrames."""
    if model not in MODELS:
        raise ValueError(f"unknown trending model {model!r}; choose one of {', '.join(MODELS)}")
    return score_models([model], tables, as_of, window_hours)[model]


def creator_summary(tables: dict, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """Per creator with items in the window: item count, their lifetime likes and comments, total and
    new followers, and the best default-model score.

    Built on the shared scoring frame, so it costs one engagement aggregation.
    """
    frame = scoring_frame(tables["posts"], tables["videos"], tables["likes"], tables["comments"], tables["follows"],
                          as_of, window_hours)
    scored = model_rows(frame, DEFAULT_MODEL, as_of, window_hours).join(
        frame.select(*OBJECT_KEYS, "f_all", "f_win"), OBJECT_KEYS)
    handles = tables["users"].select(F.col("id").alias("creator_id"), F.col("handle").alias("creator_handle"))
    per_creator = scored.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("likes_count").alias("likes"),
        F.sum("comments_count").alias("comments"), F.max("f_all").alias("followers"),
        F.max("f_win").alias("new_followers"), F.max("score").alias("top_score"))
    return per_creator.join(handles, "creator_id", "left").select(
        "creator_id", "creator_handle", F.col("items").cast("bigint"), F.col("likes").cast("bigint"),
        F.col("comments").cast("bigint"), F.col("followers").cast("bigint"), F.col("new_followers").cast("bigint"),
        "top_score")
