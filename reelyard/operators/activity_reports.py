"""Day by day reports: how accounts grow, and how many are active. Days are UTC; rows stamped at or after ``as_of`` don't count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, instant
from reelyard.operators.engagement import engagement_events, follow_edges

COUNTS = ("new_followers", "new_likes", "new_comments", "token_orders")


def _day(time: str = "created_at") -> Column:
    """The UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def _before(tables: dict, as_of) -> dict:
    """The tables without later rows; accounts, their profiles, wallets and tokens stay whole."""
    whole = ("users", "creators", "wallet_owners", "tokens")
    return {name: df if name in whole else df.filter(F.col("created_at") < instant(as_of)) for name, df in tables.items()}


def daily_growth(tables: dict, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user and day with any of them: new followers, likes and comments received, orders for their tokens.

    Likes, comments and orders are counted per item and day before their
    owners are looked up, so a very popular item is a few rows by then.
    """
    t = _before(tables, as_of)
    followed = follow_edges(t["follows"], as_of).select(F.col("followee_id").alias("user_id"), _day().alias("day")).groupBy(
        "user_id", "day").agg(F.count("*").alias("n")).withColumn("what", F.lit("new_followers"))
    items = reduce(DataFrame.union, [t[name].select(F.lit(kind).alias("object_type"), F.col("id").alias("object_id"),
                                                    F.col("user_id").alias("owner_id"))
                                     for kind, name in (("post", "posts"), ("video", "videos"))]).distinct()
    engaged = (engagement_events(t["likes"], t["comments"], as_of)
               .groupBy("object_type", "object_id", "kind", _day().alias("day")).agg(F.count("*").alias("n"))
               .join(items, ["object_type", "object_id"])
               .select(F.col("owner_id").alias("user_id"), "day", "n", F.concat(F.lit("new_"), "kind", F.lit("s")).alias("what")))
    launched = t["tokens"].select("mint", F.col("creator_id").alias("id")).join(
        t["creators"].select("id", "user_id"), "id").select("mint", "user_id").distinct()
    traded = (t["token_orders"].filter("status = 'executed'").groupBy("mint", _day().alias("day"))
              .agg(F.count("*").alias("n")).join(launched, "mint").withColumn("what", F.lit("token_orders")))
    columns = ["user_id", "day", "what", "n"]
    counted = reduce(DataFrame.unionByName, [part.select(*columns) for part in (followed, engaged, traded)])
    days = counted.groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in COUNTS])
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(t["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi").withColumn(
        "followers_total", F.sum("new_followers").over(so_far))


def active_days(tables: dict, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's active days (user_id, day): follows, posts, videos, likes, comments and orders paid by them."""
    t = _before(tables, as_of)
    payers = (t["token_orders"].filter("status = 'executed'").select(F.col("payer").alias("owner"), _day().alias("day")).distinct()
              .join(t["wallet_owners"].select("owner", "user_id"), "owner").select("user_id", "day"))
    parts = [t["follows"].select(F.col("follower_id").alias("user_id"), _day().alias("day")), payers]
    parts += [t[name].select("user_id", _day().alias("day")) for name in ("posts", "videos", "likes", "comments")]
    return reduce(DataFrame.union, parts).distinct().join(
        t["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi")


def active_users(active: DataFrame) -> DataFrame:
    """Users per active day: that day, within 7 and 30 days up to it, and for the first time.

    An active day keeps a user counted until the next one, or for the length
    of the period, whichever ends first. So every active day adds one user on
    its day and takes one away later, and sums over the days give the counts;
    nobody's days are repeated for each day of a period.
    """
    by_user = Window.partitionBy("user_id").orderBy("day")
    spans = active.withColumns({"next": F.lead("day").over(by_user), "first": F.row_number().over(by_user) == 1})
    leaves = lambda days: F.least("next", F.date_add("day", days))
    changes = spans.select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("daily"), F.lit(1).alias("weekly"), F.lit(1).alias("monthly"), F.col("first").cast("int").alias("new")),
        F.struct(leaves(7).alias("day"), F.lit(0).alias("daily"), F.lit(-1).alias("weekly"), F.lit(0).alias("monthly"), F.lit(0).alias("new")),
        F.struct(leaves(30).alias("day"), F.lit(0).alias("daily"), F.lit(0).alias("weekly"), F.lit(-1).alias("monthly"), F.lit(0).alias("new")))))
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly", "new")])
    # One row per calendar day: small enough for one task however many users there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", F.col("daily").alias("daily_users"), F.sum("weekly").over(so_far).alias("weekly_users"),
                          F.sum("monthly").over(so_far).alias("monthly_users"), F.col("new").alias("new_users")).filter("daily_users > 0")
