"""Plan shapes: no Python in the batch jobs, no pairwise joins, bounded per-key ranking, pushed-down filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelyard.plans import feeds, ledger, trending
PER_KEY_TOP_K = {"personalized": trending.personalized, "home_feed": feeds.home_feed,
                 "posts_by_user": feeds.posts_by_user, "following_lists": feeds.following_lists,
                 "videos_by_handle": feeds.videos_by_handle}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tree_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PER_KEY_TOP_K))
def test_per_key_rankings_limit_rows_before_the_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in plan_text(PER_KEY_TOP_K[name](spark, sf001))


@pytest.mark.parametrize("job", [trending.multi_window_refresh, trending.history_append])
def test_engagement_is_counted_before_it_is_joined(spark, sf001, job):
    # Joined by object, the single likes of a hot video would all meet in one task.
    plan = tree_text(job(spark, sf001))
    assert "Join" not in plan.split("HashAggregate(keys=[kind", 1)[1]


def test_home_feed_rows_are_dealt_out_by_viewer_before_they_are_sorted(spark, sf001):
    fan_out = tree_text(feeds.home_feed(spark, sf001)).split("Exchange", 1)[1].split("Join", 1)[0]
    assert "Sort [" not in fan_out and "WindowGroupLimit" not in fan_out


def test_window_filters_reach_the_scan(spark, sf001):
    plan = plan_text(trending.trending_refresh(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<id:string,user_id:string,title:string,created_at:timestamp>" in plan
