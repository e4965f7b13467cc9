"""Typed scans and snapshot sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelyard.operators import trending
from reelyard.plans.trending import candidates
from reelyard.sources.snapshots import append_snapshot, latest_refresh, read_history, read_snapshot, replace_snapshot
from reelyard.sources.tables import SchemaMismatch, load_table
from tests.builders import AS_OF, hours_ago, write_tables


def test_typed_scan_keeps_rows_exactly(spark, odd):
    raw = spark.read.parquet(f"{odd}/videos.parquet")
    typed = load_table(spark, odd, "videos")
    assert typed.schema["visibility"].dataType.typeName() == "short"
    assert typed.count() == raw.count()
    assert typed.exceptAll(raw.select(*typed.columns)).count() == 0


def test_typed_scan_refuses_missing_or_retyped_columns(spark, scratch_dir):
    spark.createDataFrame([("v1", "t")], "id string, title string").write.parquet(f"{scratch_dir}/videos.parquet")
    with pytest.raises(SchemaMismatch, match="missing column"):
        load_table(spark, scratch_dir, "videos")
    spark.createDataFrame([("m", 1.5)], "mint string, decimals double").write.parquet(f"{scratch_dir}/tokens.parquet")
    with pytest.raises(SchemaMismatch, match="decimals"):
        load_table(spark, scratch_dir, "tokens")


def _scores(spark, folder, window):
    posts = [{"id": "p1", "user_id": "u", "title": "t", "created_at": hours_ago(2)}]
    write_tables(spark, folder, {"posts": posts, "videos": []})
    t = {"posts": load_table(spark, folder, "posts"), "videos": load_table(spark, folder, "videos")}
    return trending.score_flat(t["posts"], t["videos"], AS_OF, window)


def test_replace_snapshot_touches_only_its_window(spark, scratch_dir):
    snap = f"{scratch_dir}/snapshot"
    replace_snapshot(_scores(spark, f"{scratch_dir}/a", 48), snap, 48, AS_OF)
    replace_snapshot(_scores(spark, f"{scratch_dir}/b", 24), snap, 24, AS_OF)
    assert read_snapshot(spark, snap).groupBy("window_hours").count().count() == 2
    empty = _scores(spark, f"{scratch_dir}/c", 48).filter(F.lit(False))
    replace_snapshot(empty, snap, 48, AS_OF)
    assert read_snapshot(spark, snap, 48).count() == 0
    assert read_snapshot(spark, snap, 24).count() == 1


def test_history_append_keeps_one_copy_per_refresh(spark, scratch_dir):
    hist = f"{scratch_dir}/history"
    scores = _scores(spark, f"{scratch_dir}/a", 48)
    append_snapshot(scores, hist, "2026-06-30T00:00:00Z")
    append_snapshot(scores, hist, AS_OF)
    append_snapshot(scores, hist, AS_OF)
    h = read_history(spark, hist)
    assert h.count() == 2
    assert latest_refresh(h).select("computed_at").distinct().count() == 1


def test_candidate_window_is_inclusive(spark, scratch_dir):
    posts = [{"id": f"p{h}", "user_id": "u", "title": "t", "created_at": hours_ago(h)} for h in (0, 48, 48.0001, -1)]
    videos = [{"id": "v", "user_id": None, "title": "t", "playback_hls_url": "u", "visibility": 0,
               "created_at": hours_ago(1)}]
    folder = write_tables(spark, f"{scratch_dir}/t", {"posts": posts, "videos": videos})
    assert sorted(r.object_id for r in candidates(spark, folder).collect()) == ["p0", "p48"]
