"""The write-request log: route selection, deduplication, ordering and validation.

Each request is a row (request_id, received_at, route, body). Copies share a
request_id and count once. Requests apply in order of received_at, then
request_id. Validators never raise: they list every broken rule of a request
in a sorted ``reasons`` array, and an empty array means accepted. Field names
in reasons follow each validator's rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions import json_body as jb
from reelyard.functions.text import is_digits, is_url, is_uuid, utf16_length

SOCIAL_ROUTES = ("follow", "unfollow", "like", "unlike", "comment", "uncomment")
SOCIAL_FIELDS = {
    "follow": ("follower", "followee"), "unfollow": ("follower", "followee"),
    "like": ("videoId", "userId"), "unlike": ("videoId", "userId"),
    "comment": ("videoId", "userId"), "uncomment": ("videoId", "commentId", "userId"),
}


def requests_for(api_requests: DataFrame, routes: Iterable[str], deduplicated: bool = False) -> DataFrame:
    """Requests of the given routes (exact match), one row per request_id, with a parsed body ``v``."""
    rows = api_requests.filter(F.col("route").isin(list(routes)))
    if not deduplicated:
        rows = rows.dropDuplicates(["request_id"])
    return rows.withColumn("v", jb.parse_body("body"))


def order_key() -> Column:
    """Application order of requests."""
    return F.struct("received_at", "request_id")


def reasons_of(*checks: tuple[str, Column]) -> Column:
    """Sorted names of the failed checks; each check is (name, column that is True when broken)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks])))


def _with_reasons(df: DataFrame, reasons: Column) -> DataFrame:
    reasons = F.when(~jb.is_object(F.col("v")), F.array(F.lit("json"))).otherwise(reasons)
    return df.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def str_len_between(v: Column, name: str, low: int, high: int | None = None) -> Column:
    n = utf16_length(jb.string_field(v, name))
    ok = jb.is_string(v, name) & (n >= low)
    if high is not None:
        ok = ok & (n <= high)
    return F.coalesce(ok, F.lit(False))


def uuid_field(v: Column, name: str) -> Column:
    return jb.is_string(v, name) & is_uuid(jb.string_field(v, name))


def video_duration(v: Column) -> Column:
    return F.coalesce(jb.js_number(v, "durationSeconds"), F.lit(0.0))


def video_visibility(v: Column) -> Column:
    return F.coalesce(jb.js_number(v, "visibility"), F.lit(0.0))


def video_rules(v: Column) -> Column:
    return reasons_of(
        ("description", jb.present(v, "description") & ~jb.is_string(v, "description")),
        ("duration_s", ~jb.is_whole_in(video_duration(v), 0, 2147483647)),
        ("hls_url", ~(jb.is_string(v, "hlsUrl") & is_url(jb.string_field(v, "hlsUrl")))),
        ("title", ~str_len_between(v, "title", 1)),
        ("user_id", ~uuid_field(v, "userId")),
        ("visibility", ~jb.is_whole_in(video_visibility(v), 0, 2)),
    )


def order_rules(v: Column) -> Column:
    side = jb.string_field(v, "side")
    return reasons_of(
        ("amount_in", ~(jb.is_string(v, "amountIn") & is_digits(jb.string_field(v, "amountIn")))),
        ("mint", ~str_len_between(v, "mint", 8)),
        ("payer", ~str_len_between(v, "payer", 32)),
        ("side", ~F.coalesce(side.isin("buy", "sell"), F.lit(False))),
    )


def social_rules(v: Column, route: Column) -> Column:
    checks = []
    for name in ("body", "commentId", "followee", "follower", "userId", "videoId"):
        if name == "body":
            broken = (route == "comment") & ~str_len_between(v, "body", 1, 2000)
        else:
            routes = [r for r, fields in SOCIAL_FIELDS.items() if name in fields]
            broken = route.isin(routes) & ~uuid_field(v, name)
        checks.append((name, broken))
    return reasons_of(*checks)


def post_rules(v: Column) -> Column:
    return reasons_of(
        ("description", jb.present(v, "description") & ~jb.is_string(v, "description")),
        ("handle", jb.present(v, "handle") & ~str_len_between(v, "handle", 1)),
        ("title", ~str_len_between(v, "title", 1)),
        ("user_id", jb.present(v, "userId") & ~uuid_field(v, "userId")),
    )


def quote_rules(v: Column) -> Column:
    amount = jb.js_number(v, "amount")
    side = jb.string_field(v, "side")
    return reasons_of(
        ("amount", ~F.coalesce((amount > 0) & ~F.isnan(amount) & (amount < float("inf")), F.lit(False))),
        ("side", ~F.coalesce(side.isin("buy", "sell"), F.lit(False))),
    )


def execute_rules(v: Column) -> Column:
    return reasons_of(("order_id", ~uuid_field(v, "orderId")))


def credit_rules(v: Column) -> Column:
    return reasons_of(
        ("amount", ~(jb.is_string(v, "amount") & is_digits(jb.string_field(v, "amount")))),
        ("mint", ~str_len_between(v, "mint", 3)),
        ("owner", ~str_len_between(v, "owner", 32)),
    )


def launch_decimals(v: Column) -> Column:
    return F.try_variant_get(v, "$.decimals", "double")


def launch_rules(v: Column) -> Column:
    t = jb.json_type(v, "decimals")
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE") | t.startswith("DECIMAL")
    return reasons_of(
        ("decimals", t.isNotNull() & ~F.coalesce(numeric & jb.is_whole_in(launch_decimals(v), 0, 9), F.lit(False))),
        ("handle", ~str_len_between(v, "handle", 3, 20)),
        ("initial_supply", ~(jb.is_string(v, "initialSupply") & is_digits(jb.string_field(v, "initialSupply")))),
        ("symbol", ~str_len_between(v, "symbol", 1, 10)),
        ("wallet", ~str_len_between(v, "wallet", 32, 44)),
    )


def user_upsert_rules(v: Column) -> Column:
    return reasons_of(
        ("avatar_url", jb.present(v, "avatarUrl") & ~(jb.is_string(v, "avatarUrl")
                                                     & is_url(jb.string_field(v, "avatarUrl")))),
        ("bio", jb.present(v, "bio") & ~jb.is_string(v, "bio")),
        ("display_name", ~str_len_between(v, "displayName", 1)),
        ("handle", ~str_len_between(v, "handle", 2)),
    )


def ensure_user_rules(v: Column) -> Column:
    return reasons_of(("handle", ~str_len_between(v, "handle", 2, 32)))


def creator_upsert_rules(v: Column) -> Column:
    return reasons_of(
        ("bio", jb.present(v, "bio") & ~jb.is_string(v, "bio")),
        ("handle", ~str_len_between(v, "handle", 2)),
        ("user_id", ~uuid_field(v, "userId")),
        ("wallet", ~str_len_between(v, "wallet", 3)),
    )


def wallet_binding_rules(v: Column) -> Column:
    return reasons_of(("owner", ~str_len_between(v, "owner", 32)), ("user_id", ~uuid_field(v, "userId")))


def validate_video_requests(api_requests: DataFrame) -> DataFrame:
    """Video uploads: every broken rule per request, and the coerced fields when accepted."""
    v = F.col("v")
    duration, visibility = video_duration(v), video_visibility(v)
    reasons = video_rules(v)
    df = _with_reasons(requests_for(api_requests, ["video"]), reasons)
    ok = F.col("accepted")
    return df.select(
        "request_id", "accepted", "reasons",
        F.when(ok, jb.string_field(v, "userId")).alias("user_id"),
        F.when(ok, jb.string_field(v, "title")).alias("title"),
        F.when(ok, F.coalesce(jb.string_field(v, "description"), F.lit(""))).alias("description"),
        F.when(ok, jb.string_field(v, "hlsUrl")).alias("hls_url"),
        F.when(ok, duration.cast("int")).alias("duration_s"),
        F.when(ok, visibility.cast("smallint")).alias("visibility"),
        "received_at")


def validate_order_requests(api_requests: DataFrame) -> DataFrame:
    """Order builds: mint, side, amount_in and payer rules; amount 0 passes here."""
    v = F.col("v")
    side = jb.string_field(v, "side")
    amount = jb.string_field(v, "amountIn")
    reasons = order_rules(v)
    df = _with_reasons(requests_for(api_requests, ["order"]), reasons)
    ok = F.col("accepted")
    return df.select(
        "request_id", "accepted", "reasons",
        F.when(ok, jb.string_field(v, "mint")).alias("mint"), F.when(ok, side).alias("side"),
        F.when(ok, amount.cast("decimal(38,0)")).alias("amount_in"),
        F.when(ok, jb.string_field(v, "payer")).alias("payer"), "received_at")


def validate_social_requests(api_requests: DataFrame) -> DataFrame:
    """Follows, likes, comments and their removals: required UUID fields and comment bodies."""
    df = _with_reasons(requests_for(api_requests, SOCIAL_ROUTES), social_rules(F.col("v"), F.col("route")))
    return df.select("request_id", "route", "accepted", "reasons", "received_at", "v")


def social_fields(validated: DataFrame) -> DataFrame:
    """Accepted social requests with their fields as columns."""
    v = F.col("v")
    return validated.filter("accepted").select(
        "request_id", "route", "received_at",
        jb.string_field(v, "follower").alias("follower"), jb.string_field(v, "followee").alias("followee"),
        jb.string_field(v, "videoId").alias("video_id"), jb.string_field(v, "userId").alias("user_id"),
        jb.string_field(v, "commentId").alias("comment_id"), jb.string_field(v, "body").alias("body"))


def resolve_post_authors(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Author of each post request: a UUID userId as given, else the user with that exact handle.

    Returns request_id, user_id and reason ('unknown_handle', 'missing_user' or NULL).
    """
    v = F.col("v")
    posts = requests_for(api_requests, ["post"]).filter(jb.is_object(v))
    by_id = uuid_field(v, "userId")
    handle = jb.string_field(v, "handle")
    has_handle = F.coalesce(F.length(handle) > 0, F.lit(False))
    keyed = posts.select("request_id", "received_at", "v", by_id.alias("by_id"), has_handle.alias("has_handle"),
                         F.when(~by_id & has_handle, handle).alias("lookup"))
    found = users.select(F.col("handle").alias("lookup"), F.col("id").alias("found_id"))
    joined = keyed.join(found, "lookup", "left")
    return joined.select(
        "request_id",
        F.when(F.col("by_id"), jb.string_field(v, "userId")).otherwise(F.col("found_id")).alias("user_id"),
        F.when(F.col("by_id"), F.lit(None).cast("string"))
        .when(F.col("has_handle"), F.when(F.col("found_id").isNull(), F.lit("unknown_handle")))
        .otherwise(F.lit("missing_user")).alias("reason"),
        "received_at", "v")


def _typed(df: DataFrame, **cols: Column) -> DataFrame:
    ok = F.col("accepted")
    return df.select("request_id", "route", "accepted", "reasons", "received_at",
                     *[F.when(ok, c).alias(n) for n, c in cols.items()])


def validate_post_requests(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = post_rules(v)
    df = _with_reasons(requests_for(api_requests, ["post"]), reasons)
    return _typed(df, title=jb.string_field(v, "title"),
                  description=F.coalesce(jb.string_field(v, "description"), F.lit("")))


def validate_quote_requests(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    amount, side = jb.js_number(v, "amount"), jb.string_field(v, "side")
    reasons = quote_rules(v)
    df = _with_reasons(requests_for(api_requests, ["quote"]), reasons)
    return _typed(df, mint=jb.string_field(v, "mint"), side=side, amount=amount)


def validate_execute_requests(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = execute_rules(v)
    df = _with_reasons(requests_for(api_requests, ["execute"]), reasons)
    return _typed(df, order_id=F.lower(jb.string_field(v, "orderId")))


def validate_credit_requests(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = credit_rules(v)
    df = _with_reasons(requests_for(api_requests, ["credit"]), reasons)
    return _typed(df, owner=jb.string_field(v, "owner"), mint=jb.string_field(v, "mint"),
                  amount=jb.string_field(v, "amount").cast("decimal(38,0)"))


def validate_launch_requests(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    decimals = launch_decimals(v)
    reasons = launch_rules(v)
    df = _with_reasons(requests_for(api_requests, ["launch"]), reasons)
    return _typed(df, wallet=jb.string_field(v, "wallet"), handle=jb.string_field(v, "handle"),
                  symbol=jb.string_field(v, "symbol"),
                  decimals=F.coalesce(decimals, F.lit(9.0)).cast("int"),
                  initial_supply=jb.string_field(v, "initialSupply").cast("decimal(38,0)"))


def validate_user_upserts(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = user_upsert_rules(v)
    df = _with_reasons(requests_for(api_requests, ["upsert_user"]), reasons)
    return _typed(df, handle=jb.string_field(v, "handle"), display_name=jb.string_field(v, "displayName"),
                  avatar_url=jb.string_field(v, "avatarUrl"), bio=jb.string_field(v, "bio"))


def validate_ensure_users(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = ensure_user_rules(v)
    df = _with_reasons(requests_for(api_requests, ["ensure_user"]), reasons)
    return _typed(df, handle=jb.string_field(v, "handle"))


def validate_creator_upserts(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = creator_upsert_rules(v)
    df = _with_reasons(requests_for(api_requests, ["upsert_creator"]), reasons)
    return _typed(df, user_id=jb.string_field(v, "userId"), handle=jb.string_field(v, "handle"),
                  wallet=jb.string_field(v, "wallet"), bio=jb.string_field(v, "bio"))


def validate_wallet_bindings(api_requests: DataFrame) -> DataFrame:
    v = F.col("v")
    reasons = wallet_binding_rules(v)
    df = _with_reasons(requests_for(api_requests, ["bind_wallet"]), reasons)
    return _typed(df, owner=jb.string_field(v, "owner"), user_id=jb.string_field(v, "userId"))


def check_creator_profiles(creators: DataFrame) -> DataFrame:
    """The rules for creator profiles that each stored creator breaks: the row plus ``reasons`` and ``accepted``."""
    outside = lambda name, low, high: ~F.coalesce(utf16_length(F.col(name)).between(low, high), F.lit(False))
    reasons = reasons_of(("bio", F.coalesce(utf16_length(F.col("bio")) > 280, F.lit(False))),
                         ("display_name", outside("display_name", 1, 60)), ("handle", outside("handle", 3, 20)),
                         ("wallet", outside("wallet", 32, 44)))
    return creators.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


ALL_ROUTES = SOCIAL_ROUTES + ("video", "order", "post", "quote", "execute", "credit", "launch", "upsert_user",
                              "ensure_user", "upsert_creator", "bind_wallet")


def judged(api_requests: DataFrame) -> DataFrame:
    """Every request once, with its parsed body ``v`` and ``reasons``, the rules it breaks.

    The log is deduplicated once and every body parsed once; the route picks
    the rule set. Requests whose route is none of the site's routes (matched
    exactly) are quarantined with the reason 'route'.
    """
    rows = api_requests.dropDuplicates(["request_id"]).withColumn("v", jb.parse_body("body"))
    v, route = F.col("v"), F.col("route")
    by_route = {"video": video_rules, "order": order_rules, "post": post_rules, "quote": quote_rules,
                "execute": execute_rules, "credit": credit_rules, "launch": launch_rules,
                "upsert_user": user_upsert_rules, "ensure_user": ensure_user_rules,
                "upsert_creator": creator_upsert_rules, "bind_wallet": wallet_binding_rules}
    reasons = F.when(route.isin(*SOCIAL_ROUTES), social_rules(v, route))
    for name, rules in by_route.items():
        reasons = reasons.when(route == name, rules(v))
    reasons = (F.when(~route.isin(*ALL_ROUTES) | route.isNull(), F.array(F.lit("route")))
               .when(~jb.is_object(v), F.array(F.lit("json"))).otherwise(reasons.otherwise(F.array())))
    return rows.withColumn("reasons", reasons)


def intake(api_requests: DataFrame) -> DataFrame:
    """The verdict on every request of the log: request_id, route, received_at, accepted, reasons."""
    return judged(api_requests).select(
        "request_id", "route", "received_at", F.size("reasons").alias("_n"), "reasons").select(
        "request_id", "route", "received_at", (F.col("_n") == 0).alias("accepted"), "reasons")


def reject_summary(verdicts: DataFrame) -> DataFrame:
    """Quarantined requests counted per route and broken rule (a request counts once per rule)."""
    rejected = verdicts.filter(~F.col("accepted")).select("route", F.explode("reasons").alias("reason"))
    return rejected.groupBy("route", "reason").agg(F.count(F.lit(1)).alias("requests"))
