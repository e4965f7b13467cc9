"""The rows that login and upload requests make, on made-up requests."""

from __future__ import annotations

import json

from reelyard.plans import changes
from tests.builders import hours_ago, write_tables

USER = "00000000-0000-4000-8000-000000000001"


def _log(*requests):
    return [{"request_id": i, "received_at": hours_ago(h), "route": route, "body": json.dumps(body)}
            for i, (route, h, body) in enumerate(requests, 1)]


def test_logins_make_missing_users_and_reset_names(spark, scratch_dir):
    log = _log(("ensure_user", 1, {"handle": "bob_smith-x"}), ("ensure_user", 3, {"handle": "bob_smith-x"}),
               ("ensure_user", 2, {"handle": "ann"}), ("ensure_user", 2, {"handle": "a"}), ("ensure_user", 2, {"handle": 42}))
    users = [{"id": USER, "handle": "ann", "display_name": "Queen", "bio": "b", "created_at": hours_ago(90)},
             {"id": "other", "handle": "Ann", "display_name": "kept", "created_at": hours_ago(80)}]
    location = write_tables(spark, scratch_dir, {"users": users, "api_requests": log + log[:1]})
    rows = {r.handle: r for r in changes.ensure_users_apply(spark, location).collect()}
    assert {h: r.display_name for h, r in rows.items()} == {"ann": "Ann", "Ann": "kept", "bob_smith-x": "Bob_Smith-X"}
    assert (rows["ann"].id, rows["ann"].bio) == (USER, "b")
    new = rows["bob_smith-x"]
    assert new.id not in (None, USER, "other") and new.bio is None and new.avatar_url is None
    assert new.created_at.timestamp() == hours_ago(3).timestamp()


def test_uploads_fill_defaults_and_need_a_known_user(spark, scratch_dir):
    good = {"userId": USER, "title": "t", "hlsUrl": "https://x.example/a"}
    log = _log(("video", 3, good), ("video", 2, good | {"durationSeconds": "12", "visibility": True, "description": "d"}),
               ("video", 2, good | {"userId": USER[:-1] + "9"}), ("video", 2, good | {"hlsUrl": "http://999.999.999.999/"}))
    location = write_tables(spark, scratch_dir, {"users": [{"id": USER, "handle": "u"}], "api_requests": log})
    rows = sorted(changes.publish_videos_batch(spark, location).collect())
    assert [(r.request_id, r.user_id, r.title, r.description, r.playback_hls_url, r.duration_s, r.visibility,
             r.last_engaged_at) for r in rows] == [
        (1, USER, "t", "", good["hlsUrl"], 0, 0, None), (2, USER, "t", "d", good["hlsUrl"], 12, 1, None)]
    assert len({r.id for r in rows}) == 2
