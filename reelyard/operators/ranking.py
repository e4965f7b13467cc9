"""Trending pages: the global top-k, the debug breakdown and per-viewer pages.

Pages order by score desc, created_at desc, object_type, object_id; the last
two keys make every ranking deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.topk import check_limit, global_rank, top_k, top_k_per_key



def page_order() -> list:
    return [F.col("score").desc(), F.col("created_at").desc(), F.col("object_type").asc(),
            F.col("object_id").asc()]

BOOST = "1.10"


def with_creator_handles(scores: DataFrame, users: DataFrame) -> DataFrame:
    """Keep items whose creator is a known user and add that user's handle."""
    handles = users.select(F.col("id").alias("creator_id"), F.col("handle").alias("creator_handle"))
    return scores.join(handles, "creator_id", "inner")


def trending_page(scores: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """The global page: top ``limit`` (1-50) items by known creators, ranked 1..n."""
    check_limit(limit, 1, 50)
    page = top_k(with_creator_handles(scores, users), page_order(), limit)
    return page.select("rank", "object_type", "object_id", "creator_id", "creator_handle", "title", "created_at",
                       "likes_count", "comments_count", "score")


def trending_breakdown(scores: DataFrame, limit: int = 50) -> DataFrame:
    """The debug page: top items with counts and engagement time, unknown creators kept."""
    page = top_k(scores, page_order(), limit)
    return page.select("rank", "object_type", "object_id", "creator_id", "title", "created_at", "last_engaged_at",
                       "likes_count", "comments_count", "follows_count", "score")


def _page_entry(score) -> "F.Column":
    """A page entry as a struct whose natural order is the page order (score desc, time desc, type, id)."""
    return F.struct((F.lit(0) - score).alias("neg_score"), (F.lit(0) - F.unix_micros("created_at")).alias("neg_at"),
                    "object_type", "object_id", "creator_id", "creator_handle", "base_score",
                    score.alias("score"))


def _pages_from_global_and_boosted(viewers: DataFrame, base: DataFrame, followed: DataFrame, k: int,
                                   boost) -> DataFrame:
    """Non-negative scores: merge each viewer's best boosted items with the global top k.

    Only boosted candidates (at most k per viewer after the per-key limit) are
    shuffled; the global top k travels as a scalar subquery holding a k-element
    array, and the merge, sort and cut run as array functions on each viewer
    row, so no viewer x k rows are ever shuffled.
    """
    plain = F.col("base_score").cast("decimal(22,8)")
    per_creator = top_k_per_key(base, ["creator_id"], page_order(), k, rank_col="creator_rank")
    boosted = (followed.join(viewers, "viewer_id", "left_semi")
               .join(per_creator.drop("creator_rank"), "creator_id", "inner")
               .withColumn("score", boost))
    best = top_k_per_key(boosted, ["viewer_id"], page_order(), k, rank_col="_r")
    mine = best.groupBy("viewer_id").agg(F.sort_array(F.collect_list(_page_entry(F.col("score")))).alias("mine"))
    top = top_k(base.withColumn("score", plain), page_order(), k, rank_col="_r")
    everyone = top.agg(F.sort_array(F.collect_list(_page_entry(F.col("score"))))).scalar()
    pages = viewers.join(mine, "viewer_id", "left").select("viewer_id", "mine", everyone.alias("everyone"))
    # Viewers without boosted items get an empty list of the same type.
    pages = pages.withColumn("mine", F.coalesce("mine", F.filter("everyone", lambda e: F.lit(False))))
    others = F.filter(F.col("everyone"), lambda g: ~F.exists(
        F.col("mine"), lambda b: (b["object_type"] == g["object_type"]) & (b["object_id"] == g["object_id"])))
    merged = F.slice(F.sort_array(F.concat(F.col("mine"), others)), 1, k)
    out = pages.select("viewer_id", F.posexplode(merged).alias("pos", "e"))
    return out.select("viewer_id", (F.col("pos") + 1).cast("int").alias("rank"), "e.object_type", "e.object_id",
                      "e.creator_id", "e.creator_handle", "e.base_score", "e.score")


def personalized_pages(spark: SparkSession, viewers: DataFrame, items: DataFrame, edges: DataFrame,
                       limit: int = 10, scores_nonnegative: bool = True) -> DataFrame:
    """Per-viewer pages where items by followed creators get ``round(score * 1.10, 8)``.

    ``viewers`` has viewer_id; ``items`` has object_type, object_id, creator_id,
    creator_handle, score, created_at; ``edges`` has follower_id, followee_id
    (one row per pair). No viewer x item product is formed: a viewer's page
    lies within

    * the top ``limit`` items of each creator they follow (boosted, and the
      boost keeps the order among boosted items), and
    * the global ranking's first ``limit`` items when scores are non-negative
      (a boost then only lifts an item), or its first ``limit + b`` items
      otherwise, where b counts the viewer's boosted items.

    The global prefix is joined to viewers on rank, an equi-join against a
    small ranked table, and boosts are found by joining prefix items to the
    follow edges.
    """
    check_limit(limit, 1, 50)
    k = limit
    base = items.withColumn("base_score", F.col("score"))
    boost = F.round(F.col("base_score") * F.lit(BOOST).cast("decimal(3,2)"), 8).cast("decimal(22,8)")
    plain = F.col("base_score").cast("decimal(22,8)")

    followed = edges.select(F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("creator_id"))
    if scores_nonnegative:
        return _pages_from_global_and_boosted(viewers, base, followed, k, boost)
    per_creator = top_k_per_key(base, ["creator_id"], page_order(), k, rank_col="creator_rank").drop("creator_rank")
    boosted = (followed.join(viewers, "viewer_id", "left_semi")
               .join(per_creator, "creator_id", "inner")
               .withColumn("boosted", F.lit(True)))

    ranked = global_rank(base, page_order(), "global_rank")
    n_boosted = (followed.join(base.select("creator_id"), "creator_id", "inner")
                 .groupBy("viewer_id").agg(F.count(F.lit(1)).alias("b")))
    prefix_len = (viewers.join(n_boosted, "viewer_id", "left")
                  .select("viewer_id", (F.lit(k) + F.coalesce("b", F.lit(0))).alias("prefix_len")))
    slots = prefix_len.select("viewer_id", F.explode(F.sequence(F.lit(1), F.col("prefix_len"))).alias("global_rank"))
    prefix = (slots.join(ranked, "global_rank").drop("global_rank")
              .join(followed.withColumn("boosted", F.lit(True)), ["viewer_id", "creator_id"], "left")
              .withColumn("boosted", F.coalesce("boosted", F.lit(False))))

    cols = ["viewer_id", "object_type", "object_id", "creator_id", "creator_handle", "base_score", "created_at",
            "boosted"]
    pool = (boosted.select(*cols).unionByName(prefix.select(*cols))
            .groupBy("viewer_id", "object_type", "object_id")
            .agg(F.first("creator_id").alias("creator_id"), F.first("creator_handle").alias("creator_handle"),
                 F.first("base_score").alias("base_score"), F.first("created_at").alias("created_at"),
                 F.max("boosted").alias("boosted")))
    scored = pool.withColumn("score", F.when(F.col("boosted"), boost).otherwise(plain))
    page = top_k_per_key(scored, ["viewer_id"], page_order(), k)
    return page.select("viewer_id", F.col("rank").cast("int").alias("rank"), "object_type", "object_id",
                       "creator_id", "creator_handle", "base_score", "score")
