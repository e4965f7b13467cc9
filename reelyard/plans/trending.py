"""Trending jobs: candidates, counts, the seven models, refreshes and pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, epoch_micros, instant
from reelyard.operators import engagement as eng
from reelyard.operators import backtest, ranking, trending
from reelyard.operators.engagement import follow_edges
from reelyard.plans.common import tables

SCORE_TABLES = ("posts", "videos", "likes", "comments", "follows")
DEFAULT_WINDOWS = (1, 6, 24, 48, 168)
DEFAULT_REFRESH_TIMES = ("2026-06-29T00:00:00Z", "2026-06-30T00:00:00Z", "2026-07-01T00:00:00Z")
BACKTEST_TIMES = tuple(f"2026-06-{day}T00:00:00Z" for day in range(24, 31))


def candidates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """Posts and owned videos created inside the window, tagged by object type."""
    t = tables(spark, location, "posts", "videos")
    return trending.trending_candidates(t["posts"], t["videos"], as_of, window_hours)


def engagement_counts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Likes and comments per engaged object, over all time or from ``since``."""
    t = tables(spark, location, "likes", "comments")
    return eng.engagement_counts(t["likes"], t["comments"], as_of, since)


def follower_counts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Followers per followed user and the latest follow time."""
    return eng.follower_counts(tables(spark, location, "follows")["follows"], as_of, since)


def bump_last_engaged(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each video's last engagement time moved up to its latest like or comment (id, last_engaged_at)."""
    return bumped_videos(spark, location, as_of).select("id", "last_engaged_at")


def bumped_videos(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole next videos state after the engagement bump."""
    t = tables(spark, location, "videos", "likes", "comments")
    return eng.bump_last_engaged(t["videos"], t["likes"], t["comments"], as_of)


def score(spark: SparkSession, location: str, model: str = trending.DEFAULT_MODEL, as_of=DEFAULT_AS_OF,
          window_hours: int = 48) -> DataFrame:
    """One window scored by one model."""
    return trending.score_model(model, tables(spark, location, *SCORE_TABLES), as_of, window_hours)


def score_flat(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Every candidate scored 1, so ranking falls back to recency."""
    return score(spark, location, "flat", as_of, window_hours)


def score_log_published(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Windowed likes, comments and follows, decayed by log of age since publication."""
    return score(spark, location, "log_published", as_of, window_hours)


def score_log_revival(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Lifetime engagement where fresh engagement brings old videos back."""
    return score(spark, location, "log_revival", as_of, window_hours)


def score_exponential(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Windowed weighted engagement with a 12-hour half-life."""
    return score(spark, location, "exponential", as_of, window_hours)


def score_hyperbolic(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Windowed engagement weighted 1, 2, 3 with an 18-hour hyperbolic decay."""
    return score(spark, location, "hyperbolic", as_of, window_hours)


def score_linear(spark, location, as_of=DEFAULT_AS_OF, window_hours: int = 48):
    """Lifetime post engagement and creator followers minus age in hours."""
    return score(spark, location, "linear", as_of, window_hours)


def trending_refresh(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """The default model's rows for one window, ready to replace that snapshot slice."""
    return score(spark, location, trending.DEFAULT_MODEL, as_of, window_hours)


def refresh_at(spark: SparkSession, location: str, as_of="2026-06-30T00:00:00Z", window_hours: int = 48) -> DataFrame:
    """The default model's rows for the window before a past moment; nothing stamped later counts."""
    return trending_refresh(spark, location, as_of, window_hours)


def model_backtest(spark: SparkSession, location: str, page_times=BACKTEST_TIMES, window_hours: int = 48,
                   limit: int = 10) -> DataFrame:
    """The seven models compared by the engagement that the items on their pages got the following day."""
    return backtest.page_results(tables(spark, location, *SCORE_TABLES), page_times, window_hours, limit)


def all_models(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """One window under all seven models, tagged by model, for comparison."""
    t = tables(spark, location, *SCORE_TABLES)
    scored = trending.score_models(trending.MODELS, t, as_of, window_hours)
    parts = [scored[m].withColumn("model", F.lit(m)) for m in trending.MODELS]
    return reduce(DataFrame.unionByName, parts).select(
        "model", "object_type", "object_id", "creator_id", "created_at", "last_engaged_at", "likes_count",
        "comments_count", "follows_count", "score")


def multi_window_refresh(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                         windows=DEFAULT_WINDOWS) -> DataFrame:
    """The default model for several windows from one scoring pass.

    Its counts are lifetime counts, so scores do not depend on the window: the
    widest window is scored once and each row is repeated for every window
    whose range holds its creation time.
    """
    windows = sorted({int(w) for w in windows})
    scored = trending_refresh(spark, location, as_of, max(windows))
    fits = F.filter(F.array(*[F.lit(w) for w in windows]),
                    lambda w: F.col("created_at") >= F.timestamp_micros(
                        F.lit(epoch_micros(as_of)) - w.cast("bigint") * F.lit(3_600_000_000)))
    return scored.select(F.explode(fits).alias("window_hours"), "object_type", "object_id", "creator_id", "title",
                         "created_at", "likes_count", "comments_count", "score")


def history_append(spark: SparkSession, location: str, refresh_times=DEFAULT_REFRESH_TIMES,
                   window_hours: int = 48) -> DataFrame:
    """The trending history after one refresh per time, each tagged with its computed_at."""
    t = tables(spark, location, *SCORE_TABLES)
    return backtest.scores_at(t, refresh_times, window_hours, trending.DEFAULT_MODEL).select(
        "computed_at", "window_hours", "object_type", "object_id", "creator_id", "created_at", "likes_count",
        "comments_count", "score")


def page_global(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48,
                limit: int = 10) -> DataFrame:
    """The top trending items of the window under the default model, with creator handles."""
    t = tables(spark, location, "posts", "videos", "likes", "comments", "users")
    scores = trending.score_log_engaged(t["posts"], t["videos"], t["likes"], t["comments"], as_of, window_hours)
    return ranking.trending_page(scores, t["users"], limit)


def breakdown(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48,
              limit: int = 50) -> DataFrame:
    """Debug view of the window's top items with counts; unknown creators stay."""
    return ranking.trending_breakdown(trending_refresh(spark, location, as_of, window_hours), limit)


def personalized(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48,
                 limit: int = 10, model: str = trending.DEFAULT_MODEL) -> DataFrame:
    """Per-viewer trending pages for every user, boosting items by followed creators."""
    t = tables(spark, location, *SCORE_TABLES, "users")
    scores = trending.score_model(model, t, as_of, window_hours)
    items = ranking.with_creator_handles(scores, t["users"])
    viewers = t["users"].select(F.col("id").alias("viewer_id")).distinct()
    edges = follow_edges(t["follows"], as_of).select("follower_id", "followee_id")
    return ranking.personalized_pages(spark, viewers, items, edges, limit,
                                      scores_nonnegative=model not in ("linear",))


def creator_summary(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window_hours: int = 48) -> DataFrame:
    """Per creator with items in the window: items, likes, comments, followers, new followers, best score."""
    return trending.creator_summary(tables(spark, location, *SCORE_TABLES, "users"), as_of, window_hours)
