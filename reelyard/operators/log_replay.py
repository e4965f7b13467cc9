"""The whole request log applied to the site, each request seeing what earlier ones changed.

What a request can depend on follows the order of the tables: creators need
users, tokens need creators, orders need tokens, and everything else needs
users and videos. So the log is not run request by request. Tables are settled
one after another, and each row made by the log carries the request that made
it; a later stage counts it only for requests after that one. Within a table,
what a key held just before a request comes from its running history.

Only creator upserts are replayed one at a time, in small groups that compete
for a handle or wallet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions import json_body as jb
from reelyard.functions.ids import key_uuid
from reelyard.functions.numbers import PRICE_LIMIT, TWO_POW_63, stub_price, stub_raw_out
from reelyard.functions.text import initcap_words
from reelyard.operators import changes, feeds, ledger
from reelyard.operators import requests as rq
from reelyard.operators.creators import next_creators, replay_upserts
from reelyard.operators.engagement import first_likes, stored_follows
from reelyard.operators.history import with_earlier
from reelyard.session import cut_lineage

AT = "struct<received_at:timestamp,request_id:bigint>"
END_OF_TIME = "9999-12-31T23:59:59Z"
MONEY = ledger.MONEY


@dataclass
class Replayed:
    """What a replay leaves: a verdict per request, next table states, and rows for the shared logs."""

    outcomes: DataFrame
    states: dict[str, DataFrame]
    ledger_entries: DataFrame
    activities: DataFrame


def _fields(api_requests: DataFrame) -> DataFrame:
    """The log once, with ``at`` to order it by, broken rules and all body fields that any route uses."""
    v = F.col("v")
    text = {"user_id": "userId", "handle": "handle", "title": "title", "description": "description", "bio": "bio",
            "follower": "follower", "followee": "followee", "video_id": "videoId", "comment_id": "commentId",
            "body_text": "body", "display_name": "displayName", "avatar_url": "avatarUrl", "wallet": "wallet",
            "owner": "owner", "mint": "mint", "side": "side", "payer": "payer", "symbol": "symbol", "hls_url": "hlsUrl"}
    # Valid amounts are digits only; what else can be cast belongs to requests that are rejected anyway.
    digits = lambda name: jb.string_field(v, name).try_cast(MONEY)
    # Rules and fields in one projection would make a method too large for the JVM to compile.
    checked = cut_lineage(rq.judged(api_requests).select("request_id", "route", "received_at", "body", "reasons"))
    return cut_lineage(checked.withColumn("v", jb.parse_body("body")).select(
        "request_id", "route", "received_at", rq.order_key().alias("at"), "reasons",
        *[jb.string_field(v, name).alias(column) for column, name in text.items()],
        F.lower(jb.string_field(v, "orderId")).alias("order_id"),
        F.when(F.col("route") == "quote", jb.js_number(v, "amount")).alias("quoted"),
        F.coalesce(digits("amountIn"), digits("amount")).alias("amount"),
        digits("initialSupply").alias("initial_supply"),
        F.coalesce(rq.launch_decimals(v), F.lit(9.0)).try_cast("int").alias("decimals"),
        F.when(F.col("route") == "video", rq.video_duration(v)).try_cast("int").alias("duration_s"),
        F.when(F.col("route") == "video", rq.video_visibility(v)).try_cast("smallint").alias("visibility")))


def _stored(rows: DataFrame) -> DataFrame:
    """Rows that were there before the log."""
    return rows.withColumn("since", F.lit(None).cast(AT))


def _look_up(requests: DataFrame, parents: DataFrame, column: str, found: str, *values: str) -> DataFrame:
    """``found`` is true if ``column`` names a row of ``parents`` that was there when the request came.

    The first column of ``parents`` is its key, unique there; ``values`` are
    taken along, null where nothing was found.
    """
    key = parents.columns[0]
    known = parents.select(F.col(key).alias(column), F.col("since").alias("__since"), F.lit(True).alias("__is"),
                           *[F.col(v).alias(f"__{v}") for v in values])
    there = F.coalesce(F.col("__is") & (F.col("__since").isNull() | (F.col("__since") < F.col("at"))), F.lit(False))
    joined = requests.join(known, column, "left").withColumn(found, there)
    return joined.withColumns({v: F.when(F.col(found), F.col(f"__{v}")) for v in values}).drop(
        "__since", "__is", *[f"__{v}" for v in values])


def _verdict(requests: DataFrame, reason: Column, changed: Column) -> DataFrame:
    """``reason`` is null for accepted requests."""
    return requests.select("request_id", "route", reason.alias("reason"),
                           (reason.isNull() & F.coalesce(changed, F.lit(False))).alias("changed"))


def _first(*checks: tuple[Column, str]) -> Column:
    """The name of the first check that fails, or null."""
    return F.coalesce(*[F.when(~ok, F.lit(name)) for ok, name in checks])


def _users(valid: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Verdicts on profile requests, the next users, and all users with when they came."""
    upsert = F.col("route") == "upsert_user"
    touches = valid.filter(F.col("route").isin("upsert_user", "ensure_user")).select(
        "request_id", "route", "at", "handle", F.when(upsert, F.col("display_name")).otherwise(initcap_words(F.col("handle"))).alias("name"),
        F.when(upsert, F.struct("avatar_url", "bio")).alias("profile"))
    stored = users.join(touches.select("handle").distinct(), "handle", "left_semi").select(
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("route"), F.lit(None).cast(AT).alias("at"),
        "handle", F.col("display_name").alias("name"), F.struct("avatar_url", "bio").alias("profile"))
    seen = with_earlier(touches.unionByName(stored), ["handle"], "at",
                        {"there": F.lit(True), "had_name": F.col("name"), "had_profile": F.col("profile")})
    seen = seen.filter(F.col("at").isNotNull())
    blank = F.struct(F.lit(None).cast("string").alias("avatar_url"), F.lit(None).cast("string").alias("bio"))
    differs = ~F.col("name").eqNullSafe(F.col("had_name")) | F.col("profile").isNotNull() & ~F.col("profile").eqNullSafe(
        F.coalesce("had_profile", blank))
    verdicts = _verdict(seen, F.lit(None).cast("string"), F.col("there").isNull() | differs)
    new = seen.filter(F.col("there").isNull()).select(
        key_uuid("user", F.col("request_id")).alias("new_id"), "handle", F.col("at").alias("since"))
    last = touches.groupBy("handle").agg(F.max_by("name", "at").alias("name"), F.max_by(
        "profile", F.when(F.col("profile").isNotNull(), F.col("at"))).alias("profile"))
    merged = users.join(last.join(new, "handle", "left"), "handle", "full")
    value = lambda name: F.when(F.col("profile").isNotNull(), F.col("profile")[name]).otherwise(F.col(name)).alias(name)
    state = merged.select(F.coalesce("id", "new_id").alias("id"), "handle", F.coalesce("name", "display_name").alias("display_name"),
                          value("avatar_url"), value("bio"), F.coalesce("created_at", "since.received_at").alias("created_at"))
    people = _stored(users.select("id", "handle")).unionByName(new.withColumnRenamed("new_id", "id"))
    return verdicts, state, people


def _edges(requests: DataFrame, stored: DataFrame, keys: list[str], add: str, reason: Column
           ) -> tuple[DataFrame, DataFrame]:
    """Verdicts on adding and removing edges, and the edges afterwards."""
    requests = requests.withColumn("reason", F.when(F.col("route") == add, reason))
    good = requests.filter(F.col("reason").isNull())
    events = good.select(*keys, "at", "request_id", "route", (F.col("route") == add).alias("there"))
    before = stored.join(events.select(*keys).distinct(), keys, "left_semi").select(
        *keys, F.lit(None).cast(AT).alias("at"), F.lit(True).alias("there"))
    seen = with_earlier(events.unionByName(before, allowMissingColumns=True), keys, "at", {"was": F.col("there")})
    changed = F.coalesce("was", F.lit(False)) != F.col("there")
    verdicts = _verdict(seen.filter(F.col("at").isNotNull()), F.lit(None).cast("string"), changed).unionByName(
        _verdict(requests.filter(F.col("reason").isNotNull()), F.col("reason"), F.lit(False)))
    moves = good.select(*keys, "received_at", "request_id", "route")
    state = changes.apply_edge_changes(stored, moves.filter(F.col("route") == add).drop("route"),
                                       moves.filter(F.col("route") != add).drop("route"), keys)
    return verdicts, state


def _launches(launches: DataFrame, creators: DataFrame, replayed: DataFrame, tokens: DataFrame
              ) -> tuple[DataFrame, DataFrame]:
    """Verdicts on launches and the new tokens. A launch needs a creator who has the handle at that moment."""
    moment = lambda side: F.when(F.col(f"{side}_id").isNotNull(), F.struct(
        F.col(f"{side}_at").alias("received_at"), F.col(f"{side}_id").alias("request_id")))
    held = replayed.filter("kind = 'held'").select("id", "handle_key", "created_at", moment("since").alias("since"),
                                                   moment("until").alias("until"))
    always = creators.join(held.select("id"), "id", "left_anti").select("id", F.lower("handle").alias("handle_key"), "created_at")
    holders = held.unionByName(always, allowMissingColumns=True).select(
        "handle_key", F.struct("created_at", "id").alias("holder"), "since", "until")
    wanted = launches.withColumns({"handle_key": F.lower("handle"), "mint": ledger.launch_mint(F.col("handle"), F.col("received_at"))})
    then = ((F.col("since").isNull() | (F.col("since") < F.col("at")))
            & (F.col("until").isNull() | (F.col("until") > F.col("at"))))
    found = wanted.join(holders, "handle_key").filter(then).groupBy("request_id").agg(F.min("holder").alias("holder"))
    rows = wanted.join(found, "request_id", "left").join(tokens.select("mint", F.lit(True).alias("taken")), "mint", "left")
    free = F.col("holder").isNotNull() & F.col("taken").isNull()
    # A mint stands for one handle in one millisecond, so few requests share one.
    first = F.min(F.when(free, F.col("at"))).over(Window.partitionBy("mint"))
    rows = cut_lineage(rows.withColumn("reason", _first(
        (F.col("holder").isNotNull(), "unknown_creator"), (F.coalesce(free & (F.col("at") == first), F.lit(False)), "mint_taken"))))
    made = rows.filter(F.col("reason").isNull()).select(
        "mint", F.col("holder.id").alias("creator_id"), "symbol", "decimals", "initial_supply",
        F.lit("linear-stub").alias("curve"), F.lit(ledger.BASE_TOKEN).alias("base_token"),
        F.col("received_at").alias("created_at"), F.col("at").alias("since"))
    return _verdict(rows, F.col("reason"), F.lit(True)), made


def _priced(requests: DataFrame, minted: DataFrame) -> DataFrame:
    """Quotes and orders with price, output and the reason for which they can't be priced."""
    rows = _look_up(requests.drop("initial_supply"), minted, "mint", "known", "initial_supply")
    amount = F.coalesce("quoted", F.col("amount").cast("double"))
    price = stub_price(F.col("initial_supply"))
    rows = rows.withColumns({"price": price, "raw_out": stub_raw_out(F.col("side"), amount, price)})
    return rows.withColumn("reason", _first(
        (F.col("known"), "unknown_mint"), ((F.col("route") == "quote") | (F.col("amount") != 0), "zero_amount"),
        ((F.col("raw_out") < TWO_POW_63) & (F.col("price") < PRICE_LIMIT), "too_large")))


def _executions(executes: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts on execute requests and the orders they move, with ``executed_at`` and the request's ``at``."""
    rows = _look_up(executes.select("request_id", "route", "at", "order_id"), orders, "order_id", "known", "id", "movable")
    first = rows.filter("movable").groupBy("id").agg(F.min("at").alias("first"))
    rows = rows.join(first, "id", "left")
    verdicts = _verdict(rows, _first((F.col("known"), "unknown_order")), F.col("movable") & (F.col("at") == F.col("first")))
    return verdicts, first.select("id", F.col("first").alias("at"))


def replay_log(t: dict[str, DataFrame]) -> Replayed:
    """Apply all requests in order of (received_at, request_id) to the tables ``t``.

    ``outcomes`` has one row per request: request_id, route, accepted, changed
    (whether a stored row was added, removed or given another value) and
    reasons. Ids of new rows derive from the request, so a second run makes the
    same rows. ``states`` holds the next state of each table that requests
    change; ledger entries and activities only those to append.
    """
    log = _fields(t["api_requests"])
    valid = log.filter(F.size("reasons") == 0)
    of = lambda *routes: valid.filter(F.col("route").isin(*routes))
    verdicts, states = [], {}

    said, states["users"], people = _users(valid, t["users"])
    verdicts.append(said)
    people = cut_lineage(people)
    ids = people.select("id", "since")

    # Posts name their author by id or by handle.
    posts = _look_up(of("post"), ids, "user_id", "known")
    posts = _look_up(posts, people.select("handle", "since", "id"), "handle", "named", "id")
    given = F.col("user_id").isNotNull()
    posts = cut_lineage(posts.withColumns({"author": F.coalesce("user_id", "id"), "reason": F.when(
        given, _first((F.col("known"), "unknown_user"))).when(F.col("handle").isNull(), F.lit("missing_user")).otherwise(
        _first((F.col("named"), "unknown_handle")))}))
    verdicts.append(_verdict(posts, F.col("reason"), F.lit(True)))
    new_posts = changes.publish_posts(posts.filter(F.col("reason").isNull()).select(
        "request_id", F.col("author").alias("user_id"), "title", F.coalesce("description", F.lit("")).alias("description"), "received_at"))
    states["posts"] = t["posts"].unionByName(new_posts.drop("request_id"))

    videos = _look_up(of("video"), ids, "user_id", "known").withColumn("description", F.coalesce("description", F.lit("")))
    verdicts.append(_verdict(videos, _first((F.col("known"), "unknown_user")), F.lit(True)))
    new_videos = changes.publish_videos(videos.filter("known"))
    states["videos"] = t["videos"].unionByName(new_videos.drop("request_id"))
    shown = _stored(t["videos"].select("id")).unionByName(new_videos.select(
        "id", F.struct(F.col("created_at").alias("received_at"), "request_id").alias("since")))

    # Follows, likes and comments.
    pairs = _look_up(_look_up(of("follow", "unfollow"), ids, "follower", "by"), ids, "followee", "of")
    pairs = pairs.withColumnsRenamed({"follower": "follower_id", "followee": "followee_id"})
    said, states["follows"] = _edges(
        pairs, stored_follows(t["follows"]), ["follower_id", "followee_id"], "follow",
        _first((F.col("follower_id") != F.col("followee_id"), "self_follow"), (F.col("by") & F.col("of"), "unknown_user")))
    verdicts.append(said)
    on_videos = cut_lineage(_look_up(_look_up(of("like", "unlike", "comment", "uncomment"), shown, "video_id", "there"),
                                     ids, "user_id", "known"))
    unknown = _first((F.col("there"), "unknown_video"), (F.col("known"), "unknown_user"))
    video_likes = first_likes(t["likes"], END_OF_TIME, "video").select(F.col("object_id").alias("video_id"), "user_id", "created_at")
    said, likes = _edges(on_videos.filter(F.col("route").isin("like", "unlike")), video_likes, ["video_id", "user_id"], "like", unknown)
    verdicts.append(said)
    states["likes"] = t["likes"].filter("object_type != 'video'").unionByName(likes.select(
        F.lit("video").alias("object_type"), F.col("video_id").alias("object_id"), "user_id", "created_at"))
    added = on_videos.filter("route = 'comment'").withColumn("reason", unknown)
    new_comments = added.filter(F.col("reason").isNull()).select(
        key_uuid("comment", F.col("request_id")).alias("id"), F.lit("video").alias("object_type"),
        F.col("video_id").alias("object_id"), "user_id", F.col("body_text").alias("body"), F.col("received_at").alias("created_at"), "at")
    written = _stored(t["comments"].filter("object_type = 'video'").select("id", F.col("user_id").alias("author")).dropDuplicates(
        ["id"])).unionByName(new_comments.select("id", F.col("user_id").alias("author"), F.col("at").alias("since")))
    removals = _look_up(on_videos.filter("route = 'uncomment'"), written, "comment_id", "found", "author")
    own = F.coalesce(F.col("author") == F.col("user_id"), F.lit(False))
    removed = removals.filter(own).groupBy("comment_id").agg(F.min("at").alias("first"))
    removals = removals.join(removed, "comment_id", "left")
    verdicts += [_verdict(added, F.col("reason"), F.lit(True)),
                 _verdict(removals, F.lit(None).cast("string"), own & (F.col("at") == F.col("first")))]
    states["comments"] = t["comments"].unionByName(new_comments.drop("at")).join(
        removed.select(F.col("comment_id").alias("id"), F.lit("video").alias("object_type")), ["id", "object_type"], "left_anti")

    # Creators, the tokens they launch, and orders for these.
    upserts = _look_up(of("upsert_creator"), ids, "user_id", "known")
    known = upserts.filter("known")
    replayed = cut_lineage(replay_upserts(t["creators"], known))
    judged = upserts.join(replayed.filter("kind IN ('reject', 'done')").select("request_id", "kind", F.col("reason").alias("said")),
                          "request_id", "left")
    taken = F.coalesce(F.col("kind") == "reject", F.lit(False))
    verdicts.append(_verdict(judged, _first((F.col("known"), "unknown_user"), (~taken, "handle_or_wallet_taken")),
                             F.col("said") == "changed"))
    creators = next_creators(t["creators"], known, replayed)
    rest = [c for c in t["creators"].columns if c not in creators.columns]
    states["creators"] = creators.join(t["creators"].select("id", *rest), "id", "left").select(*t["creators"].columns)
    said, launched = _launches(of("launch"), t["creators"], replayed, t["tokens"])
    verdicts.append(said)
    states["tokens"] = t["tokens"].unionByName(launched.drop("since"))
    minted = cut_lineage(_stored(t["tokens"]).unionByName(launched).select("mint", "initial_supply", "since"))

    priced = cut_lineage(_priced(of("quote", "order"), minted))
    verdicts.append(_verdict(priced, F.col("reason"), F.col("route") == "order"))
    previews = priced.filter((F.col("route") == "order") & F.col("reason").isNull()).select(
        key_uuid("order", F.col("request_id")).alias("id"), "mint", "side", F.col("amount").alias("amount_in"),
        F.floor("raw_out").cast(MONEY).alias("amount_out"), F.col("price").cast("decimal(20,6)").alias("price"), "payer",
        F.lit("preview").alias("status"), F.col("received_at").alias("created_at"), F.col("at").alias("since"))
    orders = _stored(t["token_orders"].join(t["tokens"].select("mint"), "mint", "left_semi")).unionByName(previews)
    movable = (F.col("status") == "preview") & F.col("payer").isNotNull()
    said, moved = _executions(of("execute"), orders.select(F.lower("id").alias("order_id"), "id", movable.alias("movable"), "since"))
    verdicts.append(said)
    moved = cut_lineage(moved)
    all_orders = t["token_orders"].unionByName(previews.drop("since"))
    states["token_orders"] = all_orders.join(moved.select("id", F.lit(True).alias("moved")), "id", "left").withColumn(
        "status", F.when(F.col("moved"), F.lit("executed")).otherwise(F.col("status"))).select(*t["token_orders"].columns)
    executed = cut_lineage(all_orders.drop("created_at").join(moved, "id").withColumns(
        {"order_id": F.col("id"), "executed_at": F.col("at.received_at"), "applied": F.lit(True)}))

    credits = _look_up(of("credit"), minted, "mint", "known")
    verdicts.append(_verdict(credits, _first((F.col("known"), "unknown_mint")), F.lit(True)))
    booked = credits.filter("known").select(
        key_uuid("faucet", F.col("request_id")).alias("id"), "owner", "mint", F.col("amount").alias("delta"),
        F.lit("faucet").alias("reason"), F.lit(None).cast("string").alias("order_id"), F.col("received_at").alias("created_at"))
    entries = ledger.order_legs(executed, states["tokens"]).select(*booked.columns).unionByName(booked)

    # A wallet's user at the moment of a binding or an execution.
    bindings = _look_up(of("bind_wallet"), ids, "user_id", "known")
    events = bindings.filter("known").select("owner", "at", "user_id", "request_id", "route").unionByName(
        t["wallet_owners"].select("owner", "user_id", F.lit(None).cast(AT).alias("at")), allowMissingColumns=True).unionByName(
        executed.select(F.col("payer").alias("owner"), "at", "order_id"), allowMissingColumns=True)
    seen = with_earlier(events, ["owner"], "at", {"was": F.col("user_id")})
    verdicts += [_verdict(seen.filter(F.col("route").isNotNull()), F.lit(None).cast("string"), ~F.col("user_id").eqNullSafe(F.col("was"))),
                 _verdict(bindings.filter(~F.col("known")), F.lit("unknown_user"), F.lit(False))]
    states["wallet_owners"] = changes.bind_wallets(t["wallet_owners"], bindings.filter("known").select(
        "owner", "user_id", "received_at", "request_id"))
    actors = seen.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id"), F.col("was").alias("user_id"))
    bought = executed.join(actors, "id", "left").select(
        "id", F.col("executed_at").alias("created_at"), F.col("user_id").alias("actor"), F.lit("buy").alias("verb"),
        F.lit("order").alias("object_type"), F.col("id").alias("object_id"), "mint", "payer", "amount_in", "amount_out")
    activities = feeds.post_activities(new_posts).unionByName(bought, allowMissingColumns=True)

    outcomes = reduce(DataFrame.unionByName, verdicts).select("request_id", "route", F.col("reason").isNull().alias("accepted"), "changed",
                               F.array_compact(F.array("reason")).alias("reasons"))
    invalid = log.filter(F.size("reasons") > 0).select(
        "request_id", "route", F.lit(False).alias("accepted"), F.lit(False).alias("changed"), "reasons")
    return Replayed(outcomes.unionByName(invalid), states, entries, activities)
