"""Creator profile upserts replayed one request at a time.

A request by user U for handle H and wallet W is rejected when, at that
moment, a creator row of another user, or of none, has H (ignoring case) or W. Otherwise
every row of U takes H, W and the bio; a user without rows gets a new row.
Acceptance depends on everything earlier in the batch, so requests are
linked whenever they share a user, a handle or a wallet, or touch a handle or
wallet that the requesting user held before the batch. Each connected group
is replayed in request order by one pandas task, and groups run in parallel;
creators outside every group pass through untouched.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelyard.functions.ids import key_uuid
from reelyard.operators.components import connected_components

# The replay function runs in Python workers; ship it by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREATOR_COLUMNS = ["id", "user_id", "wallet", "handle", "bio", "status", "created_at"]

_REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("wallet", T.StringType()), T.StructField("handle", T.StringType()),
    T.StructField("bio", T.StringType()), T.StructField("status", T.ShortType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("handle_key", T.StringType()),
    T.StructField("since_at", T.TimestampType()), T.StructField("since_id", T.LongType()),
    T.StructField("until_at", T.TimestampType()), T.StructField("until_id", T.LongType()),
])


def replay_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one group's requests, in order, over its creator rows.

    Returns records of four kinds: 'row' for the final rows of requesting
    users, 'reject' and 'done' for requests (a 'done' one has the reason
    'changed' if it altered or added a row), and 'held' for each handle a row
    had, from one request to another.
    """
    reqs = pdf[pdf["kind"] == "req"].sort_values(["received_at", "request_id"])
    state: dict[str, dict] = {}
    holders: dict[tuple[str, str], set[str]] = {}
    records: list[dict] = []

    def hold(row: dict) -> None:
        for key in (("handle", row["handle_key"]), ("wallet", row["wallet"]), ("user", row["user_id"])):
            holders.setdefault(key, set()).add(row["id"])

    def end_of_handle(row: dict, at, request) -> None:
        records.append({n: row.get(n) for n in ("id", "handle_key", "created_at", "since_at", "since_id")}
                       | {"kind": "held", "until_at": at, "until_id": request})

    for r in pdf[pdf["kind"] == "row"].drop_duplicates("id").itertuples(index=False):
        state[r.id] = r._asdict() | {"user_id": r.user_id if isinstance(r.user_id, str) else None, "request_id": None}
        hold(state[r.id])
    for q in reqs.itertuples(index=False):
        rivals = (holders.get(key, ()) for key in (("handle", q.handle_key), ("wallet", q.wallet)))
        if any(state[other]["user_id"] != q.user_id for found in rivals for other in found):
            records.append({"kind": "reject", "request_id": q.request_id, "reason": "handle_or_wallet_taken"})
            continue
        mine = holders.get(("user", q.user_id), ())
        wanted = {"handle": q.handle, "wallet": q.wallet, "bio": q.bio if isinstance(q.bio, str) else None}
        changed = not mine
        for row in [state[own] for own in mine]:
            held = {name: row[name] if isinstance(row[name], str) else None for name in wanted}
            changed |= held != wanted
            if row["handle_key"] != q.handle_key:
                end_of_handle(row, q.received_at, q.request_id)
                row.update(since_at=q.received_at, since_id=q.request_id)
            holders[("handle", row["handle_key"])].discard(row["id"])
            holders[("wallet", row["wallet"])].discard(row["id"])
            row.update(wanted, handle_key=q.handle_key)
            hold(row)
        if not mine:
            state[q.new_id] = wanted | dict(id=q.new_id, user_id=q.user_id, status=0, created_at=q.received_at,
                                            handle_key=q.handle_key, since_at=q.received_at, since_id=q.request_id)
            hold(state[q.new_id])
        records.append({"kind": "done", "request_id": q.request_id, "reason": "changed" if changed else None})
    users = set(reqs["user_id"])
    for row in state.values():
        end_of_handle(row, None, None)
        if row["user_id"] in users:
            records.append({n: row.get(n) for n in CREATOR_COLUMNS} | {"kind": "row"})
    names = _REPLAY_SCHEMA.fieldNames()
    return pd.DataFrame.from_records([{n: r.get(n) for n in names} for r in records], columns=names)


def replay_upserts(creators: DataFrame, requests: DataFrame) -> DataFrame:
    """The records of ``replay_group`` for all groups of related requests."""
    reqs = requests.select("request_id", "received_at", "user_id", "handle", "wallet", "bio",
                           F.lower("handle").alias("handle_key"),
                           key_uuid("creator", F.col("request_id")).alias("new_id"))
    rows = creators.select(*CREATOR_COLUMNS, F.lower("handle").alias("handle_key"))
    held = rows.join(reqs.select("user_id").distinct(), "user_id", "left_semi")
    req_keys = reqs.select("request_id", F.explode(F.array(
        F.concat(F.lit("u:"), "user_id"), F.concat(F.lit("h:"), "handle_key"),
        F.concat(F.lit("w:"), "wallet"))).alias("key"))
    prior_keys = held.select("user_id", F.explode(F.array(F.concat(F.lit("h:"), "handle_key"),
                                                          F.concat(F.lit("w:"), "wallet"))).alias("key")).join(
        reqs.select("request_id", "user_id"), "user_id").select("request_id", "key")
    links = req_keys.unionByName(prior_keys).filter(F.col("key").isNotNull())
    groups = connected_components(links, item="request_id", key="key")
    key_group = links.join(groups, "request_id").select("key", "component").distinct()

    row_keys = rows.select("id", F.explode(F.array(
        F.concat(F.lit("u:"), "user_id"), F.concat(F.lit("h:"), "handle_key"),
        F.concat(F.lit("w:"), "wallet"))).alias("key"))
    context = (row_keys.join(key_group, "key").select("id", "component").distinct()
               .join(rows, "id").withColumn("kind", F.lit("row")))
    tagged_reqs = reqs.join(groups, "request_id").withColumn("kind", F.lit("req"))
    cols = ["component", "kind", "request_id", "received_at", "new_id", "id", "user_id", "wallet", "handle", "bio",
            "status", "created_at", "handle_key"]
    both = context.unionByName(tagged_reqs, allowMissingColumns=True).select(*cols)
    return both.groupBy("component").applyInPandas(replay_group, _REPLAY_SCHEMA)


def next_creators(creators: DataFrame, requests: DataFrame, replayed: DataFrame) -> DataFrame:
    """The creators after a replay: rows of requesting users as they ended, all others as stored."""
    untouched = creators.join(requests.select("user_id").distinct(), "user_id", "left_anti")
    changed = replayed.filter(F.col("kind") == "row").select(*CREATOR_COLUMNS)
    return untouched.select(*CREATOR_COLUMNS).unionByName(changed)


def upsert_creators(creators: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next creators state and rejected requests.

    ``requests`` are validated upserts of known users: request_id,
    received_at, user_id, handle, wallet, bio.
    """
    replayed = replay_upserts(creators, requests)
    rejects = replayed.filter(F.col("kind") == "reject").select("request_id", F.array("reason").alias("reasons"))
    return next_creators(creators, requests, replayed), rejects
