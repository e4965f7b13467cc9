"""Trending scores for many moments from one pass over the engagement, and how well their pages did.

The moments cut time into spans, and within a span every like counts alike for
every moment. So likes and comments are read and deduplicated once, counted
per object and span, and each moment then adds up the few spans it covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import epoch_micros, hours_before, instant
from reelyard.operators.engagement import engagement_events, follow_edges
from reelyard.operators.ranking import page_order
from reelyard.operators.topk import top_k_per_key
from reelyard.operators.trending import MODELS, NEEDS_FOLLOWS, OBJECT_KEYS, model_rows
from reelyard.session import cut_lineage

NEXT_HOURS = 24


def _span(bounds: Sequence[int]) -> Column:
    """The span that ``created_at`` lies in; a bound is a span of its own, as ranges may include it or not."""
    at = F.unix_micros("created_at")
    return reduce(lambda a, b: a + b, [(at >= b).cast("int") + (at > b).cast("int") for b in sorted(set(bounds))])


def _bounds(times: Sequence, window_hours: int) -> list[int]:
    hour = 3_600_000_000
    return [epoch_micros(t) + shift * hour for t in times for shift in (-window_hours, 0, NEXT_HOURS)]


def _moments(times: Sequence, keep) -> Column:
    """A row for each of the times that ``keep`` accepts."""
    return F.explode(F.filter(F.array(*[instant(t) for t in times]), keep)).alias("computed_at")


def engagement_spans(likes: DataFrame, comments: DataFrame, times: Sequence, window_hours: int, until) -> DataFrame:
    """Likes and comments per object, kind and span up to ``until``: their number ``n`` and latest time ``last_at``.

    Whether a span belongs to a moment's window can be told from ``last_at``.
    """
    events = engagement_events(likes, comments, until)
    return events.groupBy(*OBJECT_KEYS, "kind", _span(_bounds(times, window_hours)).alias("span")).agg(
        F.count("*").alias("n"), F.max("created_at").alias("last_at")).drop("span")


def candidates_at(posts: DataFrame, videos: DataFrame, times: Sequence, window_hours: int) -> DataFrame:
    """Posts and owned videos created within the window before each time, one row per time (``computed_at``)."""
    created, rows = F.col("created_at"), []
    for kind, table in (("post", posts), ("video", videos.filter("user_id IS NOT NULL"))):
        rows.append(table.select(
            _moments(times, lambda t: created.between(hours_before(t, window_hours), t)), F.lit(kind).alias("object_type"),
            F.col("id").alias("object_id"), F.col("user_id").alias("creator_id"), "title", "created_at"))
    return rows[0].unionByName(rows[1]).withColumn("in_window", F.lit(True))


def _revived(videos: DataFrame, spans: DataFrame, times: Sequence, window_hours: int) -> DataFrame:
    """Older owned videos that were liked or commented on within the window before each time."""
    active = spans.filter("object_type = 'video'").select(
        _moments(times, lambda t: F.col("last_at").between(hours_before(t, window_hours), t)), "object_id").distinct()
    return (active.join(videos.filter("user_id IS NOT NULL").withColumnRenamed("id", "object_id"), "object_id")
            .filter(F.col("created_at") < hours_before(F.col("computed_at"), window_hours))
            .select("computed_at", F.lit("video").alias("object_type"), "object_id",
                    F.col("user_id").alias("creator_id"), "title", "created_at", F.lit(False).alias("in_window")))


def frames_at(candidates: DataFrame, spans: DataFrame, follows: DataFrame | None, times: Sequence,
              window_hours: int) -> DataFrame:
    """The candidates of each time with what the models score: counts and latest times up to then.

    Stored engagement times of videos are left out, since they may be later.
    """
    at, since = F.col("computed_at"), hours_before(F.col("computed_at"), window_hours)
    keys = ["computed_at", *OBJECT_KEYS]
    n, last = F.col("n"), F.col("last_at")
    measures = []
    for short, kind in (("l", "like"), ("c", "comment")):
        for span, inside in (("all", F.col("kind") == kind), ("win", (F.col("kind") == kind) & (last >= since))):
            measures += [F.sum(F.when(inside, n)).alias(f"{short}_{span}"), F.max(F.when(inside, last)).alias(f"{kind}_{span}")]
    summary = candidates.select(*keys).join(spans, OBJECT_KEYS).filter(last <= at).groupBy(*keys).agg(*measures)
    frame = candidates.join(summary, keys, "left")
    if follows is None:
        frame = frame.withColumns({"f_all": F.lit(0), "f_win": F.lit(0), "follow_win": F.lit(None).cast("timestamp")})
    else:
        creators = candidates.select("computed_at", "creator_id").distinct()
        followed = follows.join(creators.select(F.col("creator_id").alias("followee_id")), "followee_id", "left_semi")
        per_span = (follow_edges(followed, max(times, key=epoch_micros))
                    .groupBy(F.col("followee_id").alias("creator_id"), _span(_bounds(times, window_hours)).alias("span"))
                    .agg(F.count("*").alias("n"), F.max("created_at").alias("last_at")))
        counted = creators.join(per_span, "creator_id").filter(last <= at).groupBy("computed_at", "creator_id").agg(
            F.sum("n").alias("f_all"), F.sum(F.when(last >= since, n)).alias("f_win"),
            F.max(F.when(last >= since, last)).alias("follow_win"))
        frame = frame.join(counted, ["computed_at", "creator_id"], "left")
    counts = ("l_all", "l_win", "c_all", "c_win", "f_all", "f_win")
    return frame.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts}
                             | {"stored_engaged_at": F.lit(None).cast("timestamp")})


def scores_at(tables: dict, times: Sequence, window_hours: int, model: str) -> DataFrame:
    """One model's rows for each refresh time (``computed_at``), as if nothing stamped later existed yet.

    The revival model needs candidates of its own; see ``page_results``.
    """
    if model == "log_revival":
        raise ValueError("log_revival also scores older videos and can't be refreshed this way")
    candidates = candidates_at(tables["posts"], tables["videos"], times, window_hours)
    spans = engagement_spans(tables["likes"], tables["comments"], times, window_hours, max(times, key=epoch_micros))
    frame = frames_at(candidates, spans, tables["follows"] if model in NEEDS_FOLLOWS else None, times, window_hours)
    return model_rows(frame, model, F.col("computed_at"), window_hours)


def page_results(tables: dict, times: Sequence, window_hours: int = 48, limit: int = 10) -> DataFrame:
    """Each model's page at each time, judged by the likes and comments its items got during the next day.

    Returns a row per page_at and model, also for empty pages: page_items,
    next_likes, next_comments and share, their part of all likes and comments
    of that day (null on a day without any).
    """
    end = instant(max(times, key=epoch_micros)) + F.expr(f"INTERVAL {NEXT_HOURS} HOURS")
    spans = cut_lineage(engagement_spans(tables["likes"], tables["comments"], times, window_hours, end))
    candidates = cut_lineage(candidates_at(tables["posts"], tables["videos"], times, window_hours).unionByName(
        _revived(tables["videos"], spans, times, window_hours)))
    frame = cut_lineage(frames_at(candidates, spans, tables["follows"], times, window_hours))
    scored = reduce(DataFrame.unionByName, [
        model_rows(frame, m, F.col("computed_at"), window_hours).select("computed_at", *OBJECT_KEYS, "created_at", "score")
        .withColumn("model", F.lit(m)) for m in MODELS])
    pages = top_k_per_key(scored, ["computed_at", "model"], page_order(), limit).select("computed_at", "model", *OBJECT_KEYS)

    at, last = F.col("computed_at"), F.col("last_at")
    following = spans.select("*", _moments(times, lambda t: (last > t) & (last <= hours_before(t, -NEXT_HOURS))))
    totals = following.groupBy("computed_at").agg(F.sum("n").alias("total"))
    per_item = following.groupBy("computed_at", *OBJECT_KEYS).agg(
        F.sum(F.when(F.col("kind") == "like", F.col("n"))).alias("likes"),
        F.sum(F.when(F.col("kind") == "comment", F.col("n"))).alias("comments"))
    per_page = pages.join(per_item, ["computed_at", *OBJECT_KEYS], "left").groupBy("computed_at", "model").agg(
        F.count("*").alias("items"), F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    every_page = tables["likes"].sparkSession.range(1).select(_moments(times, lambda t: F.lit(True))).select(
        "computed_at", F.explode(F.array(*map(F.lit, MODELS))).alias("model"))
    count = lambda name: F.coalesce(name, F.lit(0))
    return (every_page.join(per_page, ["computed_at", "model"], "left").join(totals, "computed_at", "left").select(
        at.alias("page_at"), "model", count("items").cast("int").alias("page_items"), count("likes").alias("next_likes"),
        count("comments").alias("next_comments"),
        ((count("likes") + count("comments")) / F.when(F.col("total") > 0, F.col("total"))).alias("share")))
