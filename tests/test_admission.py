"""The constrained load against a loader that takes one row after another."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelyard.operators import admission, quality
from reelyard.plans import commit
from reelyard.plans.common import tables
from reelyard.schemas import PRIMARY_KEYS
from tests.builders import frame, hours_ago, write_tables

CHILD_OF = {"likes": "object_id", "comments": "object_id"}


def breaks_rule(name, r):
    if name == "token_orders":
        return r["amount_in"] is not None and r["amount_in"] <= 0 or (r["amount_out"] or 0) < 0 or (
            r["side"] not in ("buy", "sell", None))
    if name == "tokens":
        return not 0 <= r["decimals"] <= 9
    return name == "videos" and (r["user_id"] is None or r["visibility"] not in (0, 1, 2, None))


def load_one_by_one(spark, location):
    """Rejected rows as (table, key, reason) with their number."""
    stored = {n: [r.asDict() for r in df.collect()] for n, df in tables(spark, location, *admission.LOAD_ORDER).items()}
    system = next((u["id"] for u in stored["users"] if u["handle"] == "system"), None)
    for r in stored["tokens"]:
        for column, value in (("symbol", "TKN"), ("decimals", 9), ("initial_supply", 0), ("created_at", hours_ago(0).replace(tzinfo=None))):
            r[column] = value if r[column] is None else r[column]
    for r in stored["videos"]:
        if r["user_id"] is None:
            r["user_id"], r["visibility"] = system, r["visibility"] if system else 2
    kept, out = {}, Counter()
    for name in admission.LOAD_ORDER:
        held, kept[name] = set(), set()
        primary = PRIMARY_KEYS[name]
        first = lambda r: (r["created_at"], [r[c] for c in primary])
        for r in sorted(stored[name], key=first):
            key = "|".join(r[c] for c in primary)
            parents = [(r[c], p) for child, c, p, _, _ in quality.REFERENCES if child == name]
            if name in CHILD_OF:
                parents.append((r["object_id"], {"post": "posts", "video": "videos"}.get(r["object_type"])))
            claims = set()
            for table, label, columns in quality.UNIQUE_KEYS:
                values = tuple(r[c] for c in columns) if table == name else (None,)
                if None not in values:
                    claims.add((label, tuple(v.lower() for v in values) if (name, label) == ("creators", "handle") else values))
            if breaks_rule(name, r):
                out[name, key, "rule"] += 1
            elif any(v is not None and v not in kept.get(p, ()) for v, p in parents):
                out[name, key, "reference"] += 1
            elif claims & held:
                out[name, key, "key"] += 1
            else:
                held |= claims
                kept[name].add(key)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_equals_a_sequential_loader(spark, data_root, scratch_dir, folder):
    location, out = f"{data_root}/{folder}", f"{scratch_dir}/loaded"
    got = {(r.table_name, r.row_key, r.reason): r.n_rows for r in commit.constrained_load(spark, location, out).collect()}
    assert got == dict(load_one_by_one(spark, location))
    loaded = tables(spark, out, *admission.LOAD_ORDER)
    assert quality.check_unique_keys(loaded).isEmpty()
    assert quality.check_references(loaded).isEmpty()
    assert quality.check_values(loaded).filter("violations > 0").isEmpty()
    for name, before in tables(spark, location, *admission.LOAD_ORDER).items():
        away = spark.read.parquet(f"{out}/quarantine/{name}").count()
        assert loaded[name].count() + away == before.count()


def test_a_row_turned_away_frees_its_values(spark, scratch_dir):
    # Made-up accounts: b loses its id to a, so c may have b's handle and d loses to c.
    rows = [("1", "a", 9), ("1", "b", 8), ("2", "b", 7), ("3", "b", 6), ("4", "B", 5)]
    empty = {n: [] for n in admission.LOAD_ORDER if n != "users"}
    users = [{"id": i, "handle": h, "display_name": "x", "created_at": hours_ago(t)} for i, h, t in rows]
    location = write_tables(spark, f"{scratch_dir}/site", {"users": users} | empty)
    got = commit.constrained_load(spark, location, f"{scratch_dir}/loaded")
    assert sorted(map(tuple, got.collect())) == [("users", "1", "key", 1), ("users", "3", "key", 1)]


def test_long_chains_and_a_hot_value_are_settled(spark):
    # Row n shares one value with row n + 1, and a third of all rows share one value of another key.
    n = 40
    claims = [(0, [str(v)], i) for i in range(n) for v in (i, i + 1)] + [(1, ["hot"], i) for i in range(0, n, 3)]
    held, late = set(), set()
    for i in range(n):
        mine = {(k, v[0]) for k, v, c in claims if c == i}
        if mine & held:
            late.add(i)
        else:
            held |= mine
    got = admission.latecomers(spark.createDataFrame(claims, "key int, value array<string>, claim int"))
    assert sorted(r.claim for r in got.collect()) == sorted(late)


def test_a_table_with_one_key_is_split_without_joining_it_to_itself(spark):
    # Made-up posts: a repeated id, of which the earlier row stays, and one without a stored author.
    rows = [("p", "u", 3), ("p", "u", 5), ("q", "gone", 4), ("r", "u", 1)]
    posts = frame(spark, "posts", [{"id": i, "user_id": u, "title": str(t), "created_at": hours_ago(t)} for i, u, t in rows])
    users = frame(spark, "users", [{"id": "u", "handle": "u", "display_name": "U", "created_at": hours_ago(9)}])
    stays, away = admission.admit("posts", posts, {"users": users})
    assert sorted((r.id, r.title) for r in stays.collect()) == [("p", "5"), ("r", "1")]
    assert sorted((r.row_key, r.title, r.turned_away_for) for r in away.collect()) == [("p", "3", "key"), ("q", "4", "reference")]
    for part in (stays, away):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            part.explain()
        assert "Join" not in out.getvalue() and "Exchange" not in out.getvalue()
