"""Bulk upkeep: cascading deletes and token catalogue registration.

Deletes follow the site's foreign keys. Removing a user removes their posts,
videos, likes, comments, follow edges and wallet bindings, but a user who
still has a creator profile is refused. Removing a post or video removes its
likes and comments. Removing a creator removes its tokens; removing a token
removes its orders and ledger entries; removing an order only clears
``order_id`` on its ledger entries. Activities and trending snapshots carry
no foreign keys and stay. Every step is an anti-join, so nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF, instant
from reelyard.functions.ids import key_uuid

ROOTS = {"users": "id", "posts": "id", "videos": "id", "creators": "id", "tokens": "mint", "token_orders": "id"}


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()


def _drop(df: DataFrame, col: str, gone: DataFrame) -> DataFrame:
    return df.join(gone, df[col] == gone["_k"], "left_anti")


def cascade_delete(tables: dict, root: str, keys: DataFrame) -> tuple[dict, DataFrame]:
    """Delete ``keys`` (one column named like the root's key) from ``root`` and everything depending on it.

    Returns (next table states by name, refused keys). Only users can be
    refused: those that still own a creator row.
    """
    if root not in ROOTS:
        raise ValueError(f"cannot delete from {root!r}; roots are {', '.join(ROOTS)}")
    t = dict(tables)
    requested = _ids(keys, keys.columns[0])
    refused = requested.limit(0)
    gone = {name: requested.limit(0) for name in ROOTS}
    if root == "users":
        owners = _ids(t["creators"], "user_id")
        refused = requested.join(owners, "_k", "left_semi")
        gone["users"] = requested.join(owners, "_k", "left_anti")
    else:
        gone[root] = requested
    users = gone["users"]
    gone["posts"] = gone["posts"].unionByName(_ids(t["posts"].join(users, t["posts"]["user_id"] == users["_k"],
                                                                   "left_semi"), "id"))
    gone["videos"] = gone["videos"].unionByName(_ids(t["videos"].join(users, t["videos"]["user_id"] == users["_k"],
                                                                      "left_semi"), "id"))
    gone["tokens"] = gone["tokens"].unionByName(_ids(t["tokens"].join(
        gone["creators"], t["tokens"]["creator_id"] == gone["creators"]["_k"], "left_semi"), "mint"))
    gone["token_orders"] = gone["token_orders"].unionByName(_ids(t["token_orders"].join(
        gone["tokens"], t["token_orders"]["mint"] == gone["tokens"]["_k"], "left_semi"), "id"))

    nxt = dict(t)
    nxt["users"] = _drop(t["users"], "id", users)
    nxt["creators"] = _drop(t["creators"], "id", gone["creators"])
    nxt["posts"] = _drop(t["posts"], "id", gone["posts"])
    nxt["videos"] = _drop(t["videos"], "id", gone["videos"])
    nxt["follows"] = _drop(_drop(t["follows"], "follower_id", users), "followee_id", users)
    nxt["wallet_owners"] = _drop(t["wallet_owners"], "user_id", users)
    objects = (gone["posts"].select(F.lit("post").alias("_t"), "_k")
               .unionByName(gone["videos"].select(F.lit("video").alias("_t"), "_k")))
    for name in ("likes", "comments"):
        df = _drop(t[name], "user_id", users)
        cond = (df["object_type"] == objects["_t"]) & (df["object_id"] == objects["_k"])
        nxt[name] = df.join(objects, cond, "left_anti")
    nxt["tokens"] = _drop(t["tokens"], "mint", gone["tokens"])
    nxt["token_orders"] = _drop(t["token_orders"], "id", gone["token_orders"])
    ledger = _drop(t["ledger_entries"], "mint", gone["tokens"])
    cleared = gone["token_orders"].withColumn("_cleared", F.lit(True))
    ledger = ledger.join(cleared, ledger["order_id"] == cleared["_k"], "left")
    nxt["ledger_entries"] = ledger.withColumn(
        "order_id", F.when(F.col("_cleared"), F.lit(None).cast("string")).otherwise(F.col("order_id"))
    ).drop("_k", "_cleared")
    return nxt, refused.select(F.col("_k").alias(keys.columns[0]))


def delete_report(before: dict, after: dict) -> DataFrame:
    """Rows per table before and after a delete."""
    parts = []
    for name in sorted(after):
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table_name", F.lit(name))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(name))
        parts.append(b.join(a, "table_name"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("table_name", "rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"))


def register_tokens(tables: dict, catalogue: DataFrame, on_conflict: str = "ignore", as_of=DEFAULT_AS_OF
                    ) -> dict:
    """Load a token catalogue by mint and upsert the owning users and creators.

    ``catalogue``: mint, symbol, decimals, initial_supply, base_token,
    owner_handle, owner_display_name, creator_wallet, creator_bio (one row per
    mint). Owners are upserted by exact handle (display name refreshed);
    each owner's creator rows get the handle, wallet and bio, or one is
    created. Tokens already stored are left alone (``on_conflict='ignore'``)
    or refreshed (``'update'``); new mints are inserted. Returns the next
    users, creators and tokens plus ``token_actions`` (mint, action).
    """
    if on_conflict not in ("ignore", "update"):
        raise ValueError("on_conflict must be 'ignore' or 'update'")
    users, creators, tokens = tables["users"], tables["creators"], tables["tokens"]
    owners = catalogue.groupBy("owner_handle").agg(
        F.max_by(F.struct("owner_display_name", "creator_wallet", "creator_bio"), "mint").alias("o"))
    u = users.join(owners, users["handle"] == owners["owner_handle"], "full")
    next_users = u.select(
        F.coalesce("id", key_uuid("user", F.col("owner_handle"))).alias("id"),
        F.coalesce("handle", "owner_handle").alias("handle"),
        F.when(F.col("o").isNotNull(), F.col("o").getField("owner_display_name")).otherwise(
            F.col("display_name")).alias("display_name"),
        "avatar_url", "bio", F.when(F.col("id").isNull(), instant(as_of)).otherwise(F.col("created_at")).alias("created_at"))
    owner_ids = next_users.join(owners, next_users["handle"] == owners["owner_handle"]).select(
        F.col("id").alias("owner_id"), "owner_handle", "o")
    c = creators.join(owner_ids, creators["user_id"] == owner_ids["owner_id"], "left")
    hit = F.col("owner_id").isNotNull()
    updated = c.select(
        "id", "user_id", F.when(hit, F.col("o").getField("creator_wallet")).otherwise(F.col("wallet")).alias("wallet"),
        F.when(hit, F.col("owner_handle")).otherwise(F.col("handle")).alias("handle"), "display_name",
        F.when(hit, F.col("o").getField("creator_bio")).otherwise(F.col("bio")).alias("bio"), "avatar_url",
        "token_mint", "status", "created_at")
    missing = owner_ids.join(creators.select(F.col("user_id").alias("owner_id")), "owner_id", "left_anti").select(
        key_uuid("creator", F.col("owner_id")).alias("id"), F.col("owner_id").alias("user_id"),
        F.col("o").getField("creator_wallet").alias("wallet"), F.col("owner_handle").alias("handle"),
        F.lit(None).cast("string").alias("display_name"), F.col("o").getField("creator_bio").alias("bio"),
        F.lit(None).cast("string").alias("avatar_url"), F.lit(None).cast("string").alias("token_mint"),
        F.lit(0).cast("smallint").alias("status"), instant(as_of).alias("created_at"))
    next_creators = updated.unionByName(missing)
    newest = (next_creators.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by("id", F.struct(-F.unix_micros("created_at"), F.col("id"))).alias("creator_id")))
    cat = catalogue.join(owner_ids.select("owner_id", "owner_handle"), "owner_handle").join(
        newest, F.col("owner_id") == newest["user_id"]).drop("user_id")
    t = tokens.withColumn("_stored", F.lit(True)).join(
        cat.select("mint", F.struct(*[c for c in cat.columns if c != "mint"]).alias("c")), "mint", "full")
    stored, listed = F.coalesce(F.col("_stored"), F.lit(False)), F.col("c").isNotNull()
    refresh = listed & (~stored | F.lit(on_conflict == "update"))

    def pick(col: str, src: str | None = None) -> Column:
        return F.when(refresh, F.col("c").getField(src or col)).otherwise(F.col(col)).alias(col)

    next_tokens = t.select(
        "mint", pick("creator_id"), pick("symbol"), pick("decimals"), pick("initial_supply"),
        F.when(stored, F.col("curve")).otherwise(F.lit("linear-stub")).alias("curve"), pick("base_token"),
        F.when(stored, F.col("created_at")).otherwise(instant(as_of)).alias("created_at"),
        F.when(listed & ~stored, F.lit("inserted")).when(refresh, F.lit("updated"))
        .when(listed, F.lit("unchanged")).alias("action"))
    return {"users": next_users, "creators": next_creators, "tokens": next_tokens.drop("action"),
            "token_actions": next_tokens.filter(F.col("action").isNotNull()).select("mint", "action")}
