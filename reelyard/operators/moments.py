"""What people saw at a given moment: pages for many visits, each with a time of its own.

Rows and visits of a key are laid out on one time line, newest first. The
number of rows before a visit is the place where its page begins, so a page is
fetched by key and place. No visit is ever compared with a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.engagement import stored_follows
from reelyard.operators.feeds import newest_first
from reelyard.operators.history import with_earlier
from reelyard.operators.topk import top_k_per_key

#: Page lengths by section.
LIMITS = {"feed": 25, "posts": 25, "videos": 10, "following": 50}


def newest_before(rows: DataFrame, visits: DataFrame, limit: int) -> DataFrame:
    """The newest ``limit`` rows at or before each visit: the visit's columns, ``rank``, ``id`` and ``created_at``.

    ``rows`` has section, key, id and created_at; ``visits`` has section, key,
    ``at`` and any other columns that tell visits apart. Equal times rank by
    id. Rows and visits without a key or time are left out.
    """
    names = [c for c in visits.columns if c not in ("section", "key")]
    # A visit comes before the rows of its own instant, which it therefore sees.
    line = lambda time, visit, name: F.struct((-F.unix_micros(time)).alias("age"), F.lit(visit).alias("is_row"), name.alias("name"))
    events = rows.filter(F.col("key").isNotNull() & F.col("created_at").isNotNull()).select(
        "section", "key", "id", "created_at", line("created_at", 1, F.col("id")).alias("line")).unionByName(
        visits.filter(F.col("key").isNotNull() & F.col("at").isNotNull()).select(
            "section", "key", F.struct(*names).alias("visit"),
            line("at", 0, F.struct(*names).cast("string")).alias("line")), allowMissingColumns=True)
    placed = with_earlier(events, ["section", "key"], "line", total={"place": F.col("line.is_row")})
    placed = placed.withColumn("place", F.col("place").cast("long"))
    wanted = placed.filter(F.col("visit").isNotNull()).select(
        "section", "key", "visit", F.posexplode(F.sequence(F.col("place"), F.col("place") + limit - 1)).alias("rank", "place"))
    found = placed.filter(F.col("visit").isNull()).select("section", "key", "place", "id", "created_at")
    return wanted.join(found, ["section", "key", "place"]).select(
        "section", "key", "visit.*", (F.col("rank") + 1).alias("rank"), "id", "created_at")


def login_pages(logins: DataFrame, activities: DataFrame, follows: DataFrame, posts: DataFrame, videos: DataFrame,
                users: DataFrame) -> DataFrame:
    """Home feed, own posts and videos, and followed accounts of every login as of its time.

    ``logins`` has request_id, viewer_id and at. Returns request_id, section,
    rank, viewer_id, item_id and item_at; empty sections have no rows.
    """
    edges = stored_follows(follows).filter("follower_id != followee_id")
    known = edges.join(users.select(F.col("id").alias("followee_id")), "followee_id", "left_semi")
    row = lambda frame, section, key, name: frame.select(
        F.lit(section).alias("section"), F.col(key).alias("key"), F.col(name).alias("id"), "created_at")
    own = row(posts, "posts", "user_id", "id").unionByName(row(videos, "videos", "user_id", "id")).unionByName(
        row(known, "following", "follower_id", "followee_id"))
    sections = F.explode(F.array(*[F.lit(s) for s in LIMITS if s != "feed"])).alias("section")
    pages = newest_before(own, logins.select(sections, F.col("viewer_id").alias("key"), "request_id", "at"), max(LIMITS.values()))
    limits = F.create_map(*[F.lit(x) for pair in LIMITS.items() for x in pair])
    pages = pages.filter(F.col("rank") <= limits[F.col("section")]).withColumnRenamed("key", "viewer_id")

    followed = logins.join(edges.withColumnsRenamed({"follower_id": "viewer_id", "created_at": "since"}), "viewer_id").filter(
        F.col("since") <= F.col("at")).select(F.lit("feed").alias("section"), F.col("followee_id").alias("key"), "request_id", "viewer_id", "at")
    acts = row(activities, "feed", "actor", "id")
    latest = newest_before(acts, followed, 1).drop("rank")
    # Whoever isn't among the most recently active has nothing on the page.
    recent = top_k_per_key(latest, ["request_id"], newest_first(), LIMITS["feed"]).drop("rank", "id", "created_at")
    feed = top_k_per_key(newest_before(acts, recent, LIMITS["feed"]).drop("rank"), ["request_id"], newest_first(), LIMITS["feed"])
    columns = ["request_id", "section", F.col("rank").cast("int").alias("rank"), "viewer_id", F.col("id").alias("item_id"),
               F.col("created_at").alias("item_at")]
    return pages.select(*columns).unionByName(feed.select(*columns))


def login_trending(logins: DataFrame, history: DataFrame, follows: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Each login's trending page from the newest stored refresh at or before it.

    ``logins`` has request_id, viewer_id (null for strangers) and at;
    ``history`` holds scored items with computed_at, of one window. Items of
    creators whom the viewer follows at that time get a tenth more. Only a
    creator's best items, and the best of all, can reach a page.
    """
    items = history.join(users.select(F.col("id").alias("creator_id"), F.col("handle").alias("creator_handle")), "creator_id").select(
        "computed_at", "object_type", "object_id", "creator_id", "creator_handle", "created_at",
        F.col("score").cast("decimal(18,6)").alias("base_score"))
    order = lambda score: [F.col(score).desc(), F.col("created_at").desc(), F.col("object_type"), F.col("object_id")]
    moment = lambda time, login, name: F.struct(F.col(time).alias("time"), F.lit(login).alias("login"), F.col(name).alias("name"))
    events = logins.select(F.lit(1).alias("all"), "request_id", "viewer_id", "at", moment("at", 1, "request_id").alias("line")).unionByName(
        history.select("computed_at").distinct().withColumn("none", F.lit(None).cast("long")).select(
            F.lit(1).alias("all"), "computed_at", moment("computed_at", 0, "none").alias("line")), allowMissingColumns=True)
    served = with_earlier(events, ["all"], "line", {"refresh": F.col("computed_at")}).filter(
        F.col("request_id").isNotNull() & F.col("refresh").isNotNull()).select(
        "request_id", "viewer_id", "at", F.col("refresh").alias("computed_at"))
    best = top_k_per_key(items, ["computed_at"], order("base_score"), limit).drop("rank")
    by_creator = top_k_per_key(items, ["computed_at", "creator_id"], order("base_score"), limit).drop("rank")
    edges = stored_follows(follows).filter("follower_id != followee_id").select(
        F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("creator_id"), F.col("created_at").alias("since"))
    followed = served.join(edges, "viewer_id").filter(F.col("since") <= F.col("at")).select("request_id", "computed_at", "creator_id")
    boosted = followed.join(by_creator, ["computed_at", "creator_id"]).withColumn(
        "score", F.round(F.col("base_score") * F.lit("1.10").cast("decimal(3,2)"), 8).cast("decimal(22,8)"))
    boosted = top_k_per_key(boosted, ["request_id"], order("score"), limit).drop("rank")
    plain = served.select("request_id", "computed_at").join(best, "computed_at").join(
        followed.select("request_id", "creator_id"), ["request_id", "creator_id"], "left_anti").withColumn(
        "score", F.col("base_score").cast("decimal(22,8)"))
    page = top_k_per_key(boosted.unionByName(plain), ["request_id"], order("score"), limit)
    return page.select("request_id", F.col("rank").cast("int").alias("rank"), "computed_at", "object_type", "object_id",
                       "creator_id", "creator_handle", "base_score", "score")
