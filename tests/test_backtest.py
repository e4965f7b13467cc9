"""Scores for many moments at once against one refresh per moment over tables that end there."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from reelyard.functions.clock import instant, to_utc
from reelyard.operators import trending
from reelyard.operators.backtest import page_results
from reelyard.plans import trending as jobs
from reelyard.plans.common import tables
from tests.compare import  spark_rows


def until(t, moment):
    """The tables as they were at the moment."""
    cut = {name: df.filter(F.col("created_at") <= instant(moment)) for name, df in t.items()}
    return cut | {"videos": cut["videos"].withColumn("last_engaged_at", F.lit(None).cast("timestamp"))}


def test_equals_separate_refreshes(spark, data_root):
    times = ("2026-06-26T00:00:00Z", "2026-06-28T00:00:00Z")
    location = f"{data_root}/sf0.001"
    got = {(r.page_at, r.model): r for r in jobs.model_backtest(spark, location, times).collect()}
    assert len(got) == len(times) * len(trending.MODELS)
    t = tables(spark, location, *jobs.SCORE_TABLES)
    first_likes = {}
    for r in t["likes"].collect():
        key = (r.object_type, r.object_id, r.user_id)
        first_likes[key] = min(r.created_at, first_likes.get(key, r.created_at))
    comments = {r.id: (r.object_type, r.object_id, r.created_at) for r in t["comments"].collect()}
    for moment in times:
        start = spark.range(1).select(instant(moment)).first()[0]
        fresh = lambda at: start < at <= start + timedelta(hours=24)
        liked = [k[:2] for k, at in first_likes.items() if fresh(at)]
        commented = [(kind, id_) for kind, id_, at in comments.values() if fresh(at)]
        for model, rows in trending.score_models(trending.MODELS, until(t, moment), to_utc(moment), 48).items():
            ranked = sorted(rows.collect(), key=lambda r: (-r.score, -r.created_at.timestamp(), r.object_type, r.object_id))
            page = {(r.object_type, r.object_id) for r in ranked[:10]}
            likes, notes = sum(k in page for k in liked), sum(k in page for k in commented)
            row = got[start, model]
            assert (row.page_items, row.next_likes, row.next_comments) == (len(page), likes, notes)
            assert abs(row.share - (likes + notes) / (len(liked) + len(commented))) < 1e-12


def test_empty_tables_give_empty_pages(spark, data_root):
    t = {n: df.limit(0) for n, df in tables(spark, f"{data_root}/sf0.001", *jobs.SCORE_TABLES).items()}
    rows = page_results(t, ["2026-06-26T00:00:00Z"]).collect()
    assert len(rows) == 7 and all(r.page_items == 0 and r.next_likes == 0 and r.share is None for r in rows)


def test_later_rows_leave_a_past_refresh_unchanged(spark, data_root):
    location, moment = f"{data_root}/sf0.01", "2026-06-30T00:00:00Z"
    past = until(tables(spark, location, *jobs.SCORE_TABLES), moment)
    expected = trending.score_model(trending.DEFAULT_MODEL, past, moment, 48)
    assert sorted(spark_rows(jobs.refresh_at(spark, location)), key=repr) == sorted(spark_rows(expected), key=repr)
