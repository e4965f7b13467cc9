"""Jobs that store their results: what a scheduled run executes after computing a batch.

Each takes the folder of current tables and a new output folder, and writes
next states, appended rows and quarantined requests there. Appends to
shared logs (ledger, activities, trending history) go through idempotent
sinks, so a rerun after a partial failure completes the work without
duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, instant
from reelyard.operators import admission, backtest
from reelyard.operators import changes as ops
from reelyard.operators import feeds as feed_ops
from reelyard.operators import ledger as ledger_ops
from reelyard.operators import moments
from reelyard.operators import requests as rq
from reelyard.operators.engagement import first_likes, stored_follows
from reelyard.plans import changes, feeds, ledger, quality, trending
from reelyard.plans.common import tables
from reelyard.session import cut_lineage, new_folder
from reelyard.sources.snapshots import append_snapshot, read_history, replace_snapshot
from reelyard.sources.store import append_new, write_quarantine, write_state

LEDGER_COLUMNS = ["id", "owner", "mint", "delta", "reason", "order_id", "created_at"]


def refresh_trending(spark: SparkSession, location: str, snapshot: str, as_of=DEFAULT_AS_OF,
                     windows=(48,), model: str = trending.trending.DEFAULT_MODEL) -> None:
    """Replace each window's slice of the snapshot with a fresh refresh."""
    for w in windows:
        replace_snapshot(trending.score(spark, location, model, as_of, w), snapshot, w, as_of)


def refresh_all_models(spark: SparkSession, location: str, snapshot_root: str, as_of=DEFAULT_AS_OF,
                       window_hours: int = 48) -> None:
    """Store each model's rows as its own snapshot slice under ``<root>/<model>``."""
    scored = trending.trending.score_models(trending.trending.MODELS,
                                            tables(spark, location, *trending.SCORE_TABLES), as_of, window_hours)
    for model, rows in scored.items():
        replace_snapshot(rows, f"{snapshot_root.rstrip('/')}/{model}", window_hours, as_of)


def append_trending_history(spark: SparkSession, location: str, history: str, refresh_times,
                            window_hours: int = 48) -> None:
    """Append one default-model refresh per time to the trending history."""
    scored = cut_lineage(backtest.scores_at(tables(spark, location, *trending.SCORE_TABLES), refresh_times, window_hours,
                                            trending.trending.DEFAULT_MODEL))
    for at in refresh_times:
        append_snapshot(scored.filter(F.col("computed_at") == instant(at)), history, at)


def login_trending_pages(spark: SparkSession, location: str, history: str | None = None,
                         refresh_times=trending.DEFAULT_REFRESH_TIMES, limit: int = 10) -> DataFrame:
    """Every login's trending page, served from the stored history after the given refreshes are in it.

    Without a ``history`` path a new one is written to the session's checkpoint folder.
    """
    history = history or new_folder(spark, "trending-history")
    append_trending_history(spark, location, history, refresh_times)
    t = tables(spark, location, "follows", "users")
    return moments.login_trending(feeds.logins(spark, location), read_history(spark, history), t["follows"], t["users"], limit)


def bump_videos(spark: SparkSession, location: str, out: str, as_of=DEFAULT_AS_OF) -> None:
    """Store the videos table with last engagement times moved up."""
    write_state(trending.bumped_videos(spark, location, as_of), out, "videos")


def settle_orders(spark: SparkSession, location: str, out: str, ledger_path: str, activities_path: str) -> None:
    """Settlement in write order: ledger legs, activities, quarantine, and the next orders last.

    Orders only count as executed once everything they cause is stored, so a
    run that stops half way can be repeated from the same orders.
    """
    s = ledger.settlement(spark, location)
    append_new(spark, s["legs"].select(*LEDGER_COLUMNS), ledger_path)
    append_new(spark, feed_ops.with_meta(s["activities"]), activities_path)
    write_quarantine(s["rejects"], out, "order_settlement")
    write_state(s["next_orders"], out, "token_orders")


def book_faucet_credits(spark: SparkSession, location: str, out: str, ledger_path: str) -> None:
    """Append accepted faucet credits to the ledger and quarantine the rest."""
    entries, rejects = ledger.credits_with_rejects(spark, location)
    append_new(spark, entries.select(*LEDGER_COLUMNS), ledger_path)
    write_quarantine(rejects, out, "faucet_credits")


def correct_ledger(spark: SparkSession, location: str, ledger_path: str, as_of=DEFAULT_AS_OF) -> None:
    """Append one entry per correction the stored ledger needs; entries that a stopped run left there aren't repeated."""
    t = tables(spark, location, "token_orders", "tokens", "ledger_entries")
    wrong = ledger_ops.corrections(t["token_orders"], t["tokens"], t["ledger_entries"])
    append_new(spark, ledger_ops.correction_entries(wrong, as_of), ledger_path)


def launch_tokens(spark: SparkSession, location: str, out: str, tokens_path: str) -> None:
    """Append launched tokens and quarantine rejected launch requests."""
    new, rejects = ledger.launches_with_rejects(spark, location)
    append_new(spark, new.drop("request_id"), tokens_path, key="mint")
    write_quarantine(rejects, out, "token_launch")


def store_previews(spark: SparkSession, location: str, out: str, orders_path: str) -> None:
    """Append preview orders and quarantine rejected order requests."""
    orders, rejects = ledger.previews_with_rejects(spark, location)
    append_new(spark, orders.drop("request_id", "symbol"), orders_path)
    write_quarantine(rejects, out, "order_preview")


def publish_posts(spark: SparkSession, location: str, out: str, activities_path: str) -> None:
    """Next posts state, one publish activity per new post, and the quarantine."""
    posts, rejects = changes.posts_with_rejects(spark, location)
    stored = tables(spark, location, "posts")["posts"]
    write_state(stored.unionByName(posts.drop("request_id")), out, "posts")
    append_new(spark, feed_ops.with_meta(feed_ops.post_activities(posts)), activities_path)
    write_quarantine(rejects, out, "publish_posts")


def publish_videos(spark: SparkSession, location: str, out: str) -> None:
    """Store the next videos state and quarantine rejected uploads."""
    videos, rejects = changes.videos_with_rejects(spark, location)
    stored = tables(spark, location, "videos")["videos"]
    write_state(stored.unionByName(videos.drop("request_id")), out, "videos")
    write_quarantine(rejects, out, "publish_videos")


def apply_social_changes(spark: SparkSession, location: str, out: str) -> None:
    """Next follows, video likes and video comments, with each route's rejects quarantined."""
    t = tables(spark, location, "follows", "likes", "comments", "videos", "users", "api_requests")
    social = rq.social_fields(rq.validate_social_requests(t["api_requests"]))
    far = "9999-12-31T23:59:59Z"
    follows, follow_rejects = ops.follow_changes(stored_follows(t["follows"]), social, t["users"])
    likes_state = first_likes(t["likes"], far, "video").select(F.col("object_id").alias("video_id"), "user_id",
                                                                "created_at")
    likes, like_rejects = ops.like_changes(likes_state, social, t["videos"], t["users"])
    comment_state = (t["comments"].filter(F.col("object_type") == "video").dropDuplicates(["id"])
                     .select("id", F.col("object_id").alias("video_id"), "user_id", "body", "created_at"))
    comments, comment_rejects = ops.comment_changes(comment_state, social, t["videos"], t["users"])
    write_state(follows, out, "follows")
    write_state(likes, out, "video_likes")
    write_state(comments, out, "video_comments")
    invalid = rq.validate_social_requests(t["api_requests"]).filter(~F.col("accepted")).select("request_id", "reasons")
    as_array = [r.select("request_id", F.array("reason").alias("reasons"))
                for r in (follow_rejects, like_rejects, comment_rejects)]
    write_quarantine(invalid.unionByName(as_array[0]).unionByName(as_array[1]).unionByName(as_array[2]), out,
                     "social_changes")


def apply_profile_changes(spark: SparkSession, location: str, out: str) -> None:
    """Next users (upserts, then ensured logins), creators and wallet bindings, with all rejects quarantined."""
    t = tables(spark, location, "users", "api_requests")
    upserts, logins = rq.validate_user_upserts(t["api_requests"]), rq.validate_ensure_users(t["api_requests"])
    updated = ops.upsert_users(t["users"], upserts.filter("accepted"))
    write_state(ops.ensure_users(updated, logins.filter("accepted")), out, "users")
    creators, rejects = changes.creators_with_rejects(spark, location)
    write_state(creators, out, "creators")
    write_state(changes.wallet_bindings_apply(spark, location), out, "wallet_owners")
    write_quarantine(rejects, out, "creator_upserts")
    write_quarantine(upserts.filter("NOT accepted").select("request_id", "reasons"), out, "user_upserts")
    write_quarantine(logins.filter("NOT accepted").select("request_id", "reasons"), out, "logins")
    bindings = rq.validate_wallet_bindings(t["api_requests"])
    known = t["users"].select(F.col("id").alias("user_id"))
    unknown = bindings.filter("accepted").join(known, "user_id", "left_anti").select(
        "request_id", F.array(F.lit("unknown_user")).alias("reasons"))
    write_quarantine(bindings.filter("NOT accepted").select("request_id", "reasons").unionByName(unknown), out,
                     "wallet_bindings")


def replay_requests(spark: SparkSession, location: str, out: str, ledger_path: str, activities_path: str) -> None:
    """Apply the whole request log: ledger entries and activities first, then quarantine and all next table states.

    What the shared logs already hold isn't added again, so a run that stopped
    half way is completed by another one from the same tables, with a new ``out``.
    """
    done = changes.replayed_log(spark, location)
    append_new(spark, done.ledger_entries.select(*LEDGER_COLUMNS), ledger_path)
    append_new(spark, feed_ops.with_meta(done.activities), activities_path)
    write_quarantine(done.outcomes.filter(~F.col("accepted")).select("request_id", "route", "reasons"), out, "request_log")
    for name, state in done.states.items():
        write_state(state, out, name)


def backfill(spark: SparkSession, location: str, out: str, as_of=DEFAULT_AS_OF) -> None:
    """Store tokens, orders and videos with their NULL cells filled."""
    t = tables(spark, location, "tokens", "token_orders", "videos")
    _, filled = ops.backfill_defaults(t["tokens"], t["token_orders"], t["videos"], as_of)
    for name, df in filled.items():
        write_state(df, out, name)


def repair_owners(spark: SparkSession, location: str, out: str, fallback_handle: str = "system") -> None:
    """Store the videos table with ownerless videos repaired."""
    t = tables(spark, location, "videos", "users")
    write_state(ops.repair_video_owners(t["videos"], t["users"], fallback_handle).select(*t["videos"].columns), out,
                "videos")


def constrained_load(spark: SparkSession, location: str, out: str | None = None, as_of=DEFAULT_AS_OF,
                     fallback_handle: str = "system") -> DataFrame:
    """Load all site tables into the constrained schema and report what was turned away, and why.

    NULL cells are filled and ownerless videos repaired first. Kept rows are
    stored as ``<out>/<table>.parquet``, the others below ``<out>/quarantine``;
    without ``out`` a new folder in the session's checkpoint folder takes them.
    Returns table_name, row_key, reason, n_rows.
    """
    out = out or new_folder(spark, "constrained")
    t = tables(spark, location, *admission.LOAD_ORDER)
    columns = t["videos"].columns
    t |= ops.backfill_defaults(t["tokens"], t["token_orders"], t["videos"], as_of)[1]
    t["videos"] = ops.repair_video_owners(t["videos"], t["users"], fallback_handle).select(*columns)
    kept, turned_away = {}, []
    for name in admission.LOAD_ORDER:
        rows, rejects = admission.admit(name, t[name], kept)
        write_state(rows, out, name)
        kept |= tables(spark, out, name)
        stored = spark.read.schema(rejects.schema).parquet(write_quarantine(rejects, out, name))
        turned_away.append(stored.select(F.lit(name).alias("table_name"), "row_key", F.col("turned_away_for").alias("reason")))
    return reduce(DataFrame.unionByName, turned_away).groupBy("table_name", "row_key", "reason").agg(
        F.count("*").alias("n_rows"))


def quality_outputs(spark: SparkSession, location: str, out: str) -> None:
    """Health report, key and reference findings, rule counts and the violating rows."""
    write_state(quality.table_health_report(spark, location), out, "table_health")
    write_state(quality.check_unique_keys(spark, location), out, "key_violations")
    write_state(quality.check_references(spark, location), out, "orphans")
    write_state(quality.check_values(spark, location), out, "rule_violations")
    write_state(quality.violating_rows(spark, location), out, "violating_rows")
    profiles = rq.check_creator_profiles(tables(spark, location, "creators")["creators"])
    write_state(profiles.filter(~F.col("accepted")).drop("accepted"), out, "creator_profile_violations")
    _, missing = feeds.video_details_with_rejects(spark, location)
    write_state(missing, out, "unknown_requested_videos")




def rebuild_activity_log(spark: SparkSession, location: str, out: str) -> None:
    """Store the activity log rebuilt from posts and executed orders, meta as JSON text."""
    write_state(feed_ops.with_meta(feeds.activity_log(spark, location)), out, "activities")


def replay_comments(spark: SparkSession, location: str, out: str) -> None:
    """Store the video comments after the request log, and quarantine rejected comments."""
    comments, rejects = changes.replayed_comments(spark, location)
    write_state(comments, out, "video_comments")
    write_quarantine(rejects.select("request_id", F.array("reason").alias("reasons")), out, "comments")


def report_orders(spark: SparkSession, location: str, out: str) -> None:
    """Store a receipt for every requested order, the requests that name no order, and those that can't be priced."""
    write_state(ledger.order_receipts(spark, location), out, "order_receipts")
    write_quarantine(ledger.settlement(spark, location)["rejects"], out, "unknown_orders")
    write_quarantine(ledger.quote_rejects(spark, location), out, "unpriced")


def quarantine_requests(spark: SparkSession, location: str, out: str) -> None:
    """Split the request log: rejected requests with every broken rule, and accepted ones for the change jobs."""
    verdicts = quality.request_intake(spark, location)
    write_quarantine(verdicts.filter(~F.col("accepted")).select("request_id", "route", "reasons"), out, "intake")
    log = tables(spark, location, "api_requests")["api_requests"].dropDuplicates(["request_id"])
    accepted = log.join(verdicts.filter("accepted").select("request_id"), "request_id", "left_semi")
    write_state(accepted, out, "accepted_requests")
