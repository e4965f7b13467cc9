"""Property checks with generated batches: bulk merges equal one-at-a-time replays, and replays are idempotent."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelyard.operators.changes import apply_edge_changes
from reelyard.operators.ranking import personalized_pages
from tests.builders import hours_ago
from tests.replay_model import replay_edges

KEYS = st.sampled_from([("a", "b"), ("a", "c"), ("b", "a"), ("c", "c")])
EVENT = st.tuples(st.sampled_from(["add", "remove"]), KEYS, st.integers(0, 20))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, stored, events):
    base = hours_ago(100)
    state = spark.createDataFrame([(a, b, base - timedelta(hours=h)) for (a, b), h in stored.items()],
                                  "x string, y string, created_at timestamp")
    rows = [(a, b, base + timedelta(minutes=m), i, kind) for i, (kind, (a, b), m) in enumerate(events)]
    reqs = spark.createDataFrame(rows, "x string, y string, received_at timestamp, request_id long, kind string")
    return state, reqs.filter("kind = 'add'").drop("kind"), reqs.filter("kind = 'remove'").drop("kind")


@SETTINGS
@given(stored=st.dictionaries(KEYS, st.integers(1, 5), max_size=3), events=st.lists(EVENT, max_size=8))
def test_edge_merge_equals_replay(spark, stored, events):
    state, adds, removes = _frames(spark, stored, events)
    got = {(r.x, r.y): r.created_at for r in apply_edge_changes(state, adds, removes, ["x", "y"]).collect()}
    base = hours_ago(100)
    expected = replay_edges({k: base - timedelta(hours=h) for k, h in stored.items()},
                            [((base + timedelta(minutes=m), i), kind, key, base + timedelta(minutes=m))
                             for i, (kind, key, m) in enumerate(events)])
    assert {k: v.replace(tzinfo=None) for k, v in expected.items()} == {
        k: v.replace(tzinfo=None) for k, v in got.items()}


@SETTINGS
@given(stored=st.dictionaries(KEYS, st.integers(1, 5), max_size=3), events=st.lists(EVENT, max_size=8))
def test_applying_a_batch_twice_equals_applying_it_once(spark, stored, events):
    state, adds, removes = _frames(spark, stored, events)
    once = apply_edge_changes(state, adds, removes, ["x", "y"])
    twice = apply_edge_changes(once, adds, removes, ["x", "y"])
    assert sorted(once.collect()) == sorted(twice.collect())


ITEM = st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(-5, 30), st.integers(0, 40))


@SETTINGS
@given(items=st.lists(ITEM, min_size=1, max_size=9), follows=st.sets(
    st.tuples(st.sampled_from(["v1", "v2"]), st.sampled_from(["u1", "u2", "u3"])), max_size=4),
    limit=st.integers(1, 4), nonnegative=st.booleans())
def test_pruned_pages_equal_brute_force(spark, items, follows, limit, nonnegative):
    from decimal import ROUND_HALF_UP, Decimal

    if nonnegative:
        items = [(c, abs(s), h) for c, s, h in items]
    rows = [("post", f"p{i}", c, c + "_h", Decimal(s) / 4, hours_ago(h)) for i, (c, s, h) in enumerate(items)]
    df = spark.createDataFrame(rows, "object_type string, object_id string, creator_id string, "
                                     "creator_handle string, score decimal(18,6), created_at timestamp")
    viewers = spark.createDataFrame([("v1",), ("v2",), ("v3",)], "viewer_id string")
    edges = spark.createDataFrame(sorted(follows) or [("v9", "u9")], "follower_id string, followee_id string")
    got = {(r.viewer_id, r.rank): (r.object_id, r.score)
           for r in personalized_pages(spark, viewers, df, edges, limit, scores_nonnegative=nonnegative).collect()}
    expected = {}
    for v in ("v1", "v2", "v3"):
        scored = []
        for _, oid, c, _, s, t in rows:
            sc = (s * Decimal("1.10")).quantize(Decimal("1e-8"), ROUND_HALF_UP) if (v, c) in follows else s
            scored.append((-sc, -t.timestamp(), "post", oid, sc))
        for rank, (_, _, _, oid, sc) in enumerate(sorted(scored)[:limit], 1):
            expected[(v, rank)] = (oid, sc)
    assert {k: (o, Decimal(s)) for k, (o, s) in got.items()} == expected


JS_SPACE = " \t\n\r\x0b\x0c\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def js_to_number(text: str) -> float:
    """ECMAScript Number(string), written out plainly as a reference model."""
    import re

    s = text.strip(JS_SPACE)
    if s == "":
        return 0.0
    if re.fullmatch(r"[+-]?Infinity", s):
        return float("-inf") if s.startswith("-") else float("inf")
    for prefix, base in (("0x", 16), ("0o", 8), ("0b", 2)):
        if s[:2].lower() == prefix and len(s) > 2:
            try:
                return float(int(s[2:], base))
            except ValueError:
                return float("nan")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return float(s)
    return float("nan")


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789+-.eExXob Infinity\t\u3000", max_size=8), min_size=1, max_size=20))
def test_javascript_number_of_strings_matches_the_reference_model(spark, texts):
    import json

    from reelyard.functions import json_body as jb

    df = spark.createDataFrame([(json.dumps({"n": t}),) for t in texts], "body string")
    got = [r.n for r in df.select(jb.js_number(jb.parse_body("body"), "n").alias("n")).collect()]
    for text, value in zip(texts, got):
        expected = js_to_number(text)
        if expected != expected:
            assert value != value, (text, value)
        else:
            assert value == expected, (text, value, expected)
