"""Accounts to follow next: those that most of the people one follows also follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF
from reelyard.operators.engagement import follow_edges
from reelyard.operators.topk import check_limit, top_k_per_key

#: Followers of one account that a task pairs with the accounts it follows.
FOLLOWERS_PER_PART = 2_000


def follow_suggestions(follows: DataFrame, users: DataFrame, limit: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ``limit`` best candidates of every user: viewer_id, rank, user_id, handle, shared_count.

    ``shared_count`` is exact: how many accounts that the viewer follows also
    follow the candidate. An account with very many followers is cut into
    parts, and what it follows is repeated once per part, so no task gets all
    its paths.
    """
    check_limit(limit, 1, 100)
    edges = follow_edges(follows, as_of).select("follower_id", "followee_id")
    people = users.select("id", "handle")
    parts = edges.groupBy(F.col("followee_id").alias("between")).agg(
        F.ceil(F.count("*") / FOLLOWERS_PER_PART).cast("int").alias("parts"))
    first = edges.join(people.select(F.col("id").alias("follower_id")), "follower_id", "left_semi").select(
        F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("between")).join(parts, "between").select(
        "viewer_id", "between", F.pmod(F.xxhash64("viewer_id"), F.col("parts")).cast("int").alias("part"))
    second = edges.join(people.select(F.col("id").alias("followee_id")), "followee_id", "left_semi").select(
        F.col("follower_id").alias("between"), F.col("followee_id").alias("user_id")).join(parts, "between").select(
        "between", "user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = (first.join(second, ["between", "part"]).filter("viewer_id != user_id")
              .groupBy("viewer_id", "user_id").agg(F.count("*").alias("shared_count")))
    new = shared.join(edges.toDF("viewer_id", "user_id"), ["viewer_id", "user_id"], "left_anti")
    page = top_k_per_key(new, ["viewer_id"], [F.col("shared_count").desc(), F.col("user_id")], limit)
    return page.join(people.withColumnRenamed("id", "user_id"), "user_id").select(
        "viewer_id", F.col("rank").cast("int").alias("rank"), "user_id", "handle", "shared_count")
