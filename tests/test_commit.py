"""Stored outputs: every commit job writes, and reruns append nothing twice."""

from __future__ import annotations

import os

from reelyard.plans import commit
from reelyard.sources.snapshots import read_history, read_snapshot


def test_settlement_rerun_adds_no_second_copy(spark, data_root, scratch_dir):
    loc = f"{data_root}/sf0.01"
    ledger_path, acts = f"{scratch_dir}/ledger_new", f"{scratch_dir}/activities"
    commit.settle_orders(spark, loc, f"{scratch_dir}/run1", ledger_path, acts)
    first = spark.read.parquet(ledger_path).count()
    commit.settle_orders(spark, loc, f"{scratch_dir}/run2", ledger_path, acts)
    assert spark.read.parquet(ledger_path).count() == first > 0
    assert spark.read.parquet(acts).count() == first // 2


def test_every_commit_job_writes(spark, data_root, scratch_dir):
    loc = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/out"
    commit.refresh_trending(spark, loc, f"{out}/snapshot", windows=(24, 48))
    commit.refresh_all_models(spark, loc, f"{out}/models")
    commit.append_trending_history(spark, loc, f"{out}/history", ["2026-06-30T00:00:00Z", "2026-07-01T00:00:00Z"])
    commit.bump_videos(spark, loc, f"{out}/bumped")
    commit.book_faucet_credits(spark, loc, f"{out}/credits", f"{out}/ledger")
    commit.launch_tokens(spark, loc, f"{out}/launch", f"{out}/tokens")
    commit.store_previews(spark, loc, f"{out}/previews", f"{out}/orders")
    commit.publish_posts(spark, loc, f"{out}/posts", f"{out}/activities")
    commit.publish_videos(spark, loc, f"{out}/videos")
    commit.apply_social_changes(spark, loc, f"{out}/social")
    commit.apply_profile_changes(spark, loc, f"{out}/profiles")
    commit.backfill(spark, loc, f"{out}/backfill")
    commit.repair_owners(spark, loc, f"{out}/repair")
    commit.quality_outputs(spark, loc, f"{out}/quality")
    commit.rebuild_activity_log(spark, loc, f"{out}/log")
    commit.quarantine_requests(spark, loc, f"{out}/intake")
    assert spark.read.parquet(f"{out}/log/activities.parquet").filter("meta IS NULL").count() == 0
    stored = spark.read.parquet(f"{loc}/api_requests.parquet").select("request_id").distinct().count()
    kept = spark.read.parquet(f"{out}/intake/accepted_requests.parquet").count()
    held = spark.read.parquet(f"{out}/intake/quarantine/intake").count()
    assert kept + held == stored
    assert read_snapshot(spark, f"{out}/snapshot").select("window_hours").distinct().count() == 2
    assert len(os.listdir(f"{out}/models")) == 7
    assert read_snapshot(spark, f"{out}/models/linear", 48).count() > 0
    assert read_history(spark, f"{out}/history").select("computed_at").distinct().count() == 2
    for folder in ("social", "profiles", "quality", "backfill"):
        assert os.listdir(f"{out}/{folder}")
