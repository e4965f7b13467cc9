"""Tokens, quotes, orders, settlement and the wallet ledger.

Pricing follows the site's stub curve in IEEE doubles:
price = 0.5 + 1e-7 * initial_supply; a buy of ``a`` yields floor(a / price),
a sell floor(a * price). Money is decimal(38,0) and sums exactly. The ledger
is signed: spending is negative. Both legs of an executed order belong to the
payer, in different mints, so deltas are not expected to sum to zero.

Settlement is re-runnable: ledger ids are derived from (order id, leg), so a
rerun after a partial write appends only the missing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.ids import key_uuid
from reelyard.functions.numbers import PRICE_LIMIT, TWO_POW_63, stub_price, stub_raw_out
from reelyard.functions.clock import instant
from reelyard.operators.history import with_earlier
from reelyard.operators.requests import order_key

BASE_TOKEN = "USDC"
MONEY = "decimal(38,0)"


def unique_entries(entries: DataFrame) -> DataFrame:
    """One row per ledger id (rows repeating an id are copies)."""
    return entries.dropDuplicates(["id"])


def wallet_balances(entries: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Exact balance per (owner, mint); zero and negative balances stay."""
    rows = unique_entries(entries) if deduplicate else entries
    return rows.groupBy("owner", "mint").agg(F.sum("delta").cast(MONEY).alias("balance"))


def wallet_holdings(entries: DataFrame, wallet_owners: DataFrame) -> DataFrame:
    """Balances of bound wallets with their user, sorted by owner then mint."""
    owners = wallet_owners.select("owner", "user_id")
    bound = unique_entries(entries).join(owners.select("owner"), "owner", "left_semi")
    return (wallet_balances(bound, deduplicate=False).join(owners, "owner", "inner")
            .select("owner", "user_id", "mint", "balance").orderBy("owner", "mint"))


def price_6(price) -> "F.Column":
    """A double price shown to 6 places from its exact binary value, ties away from zero.

    ``format_number`` rounds the exact binary value (half-even on exact ties);
    exact ties only occur when price * 128 is whole, where the decimal cast
    rounds half-up and is exact.
    """
    tie_free = F.call_function("format_number", price, F.lit("0.000000")).cast("decimal(20,6)")
    exact = (price * 128) == F.floor(price * 128)
    return F.when(exact, price.cast("decimal(20,6)")).otherwise(tie_free)


def quote(requests: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price validated quote requests; returns (quotes, rejects).

    ``requests`` has request_id, accepted, reasons, mint, side, amount.
    """
    supplies = tokens.select("mint", "initial_supply", F.lit(True).alias("is_known"))
    valid = requests.filter("accepted")
    joined = valid.join(supplies, "mint", "left")
    price = stub_price(F.col("initial_supply"))
    raw = stub_raw_out(F.col("side"), F.col("amount"), price)
    priced = joined.withColumns({"price": price, "raw_out": raw})
    good = (F.coalesce(F.col("is_known"), F.lit(False)) & (F.col("raw_out") < TWO_POW_63)
            & (F.col("price") < PRICE_LIMIT))
    out = priced.filter(good).select(
        "request_id", "mint", "side", "amount", "price", price_6(F.col("price")).alias("price_6"),
        F.floor("raw_out").cast("bigint").alias("amount_out"))
    rejects = requests.filter(~F.col("accepted")).select("request_id", "reasons").unionByName(
        priced.filter(~good).select("request_id", F.array(F.when(F.col("is_known").isNull(), F.lit("unknown_mint"))
                                                          .otherwise(F.lit("too_large"))).alias("reasons")))
    return out, rejects


def preview_orders(requests: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored preview orders from validated order requests; returns (orders, rejects).

    Amount 0, unknown mints and outputs of 2^63 or more are rejected. The
    stored price is the double's shortest decimal text rounded half-up to 6.
    """
    info = tokens.select("mint", "initial_supply", "symbol", F.lit(True).alias("is_known"))
    valid = requests.filter("accepted").join(info, "mint", "left")
    price = stub_price(F.col("initial_supply"))
    raw = stub_raw_out(F.col("side"), F.col("amount_in").cast("double"), price)
    priced = valid.withColumns({"price_d": price, "raw_out": raw})
    known = F.coalesce(F.col("is_known"), F.lit(False))
    reason = (F.when(~known, F.lit("unknown_mint")).when(F.col("amount_in") == 0, F.lit("zero_amount"))
              .when(~((F.col("price_d") < PRICE_LIMIT) & (F.col("raw_out") < TWO_POW_63)), F.lit("too_large")))
    priced = priced.withColumn("reject", reason)
    orders = priced.filter(F.col("reject").isNull()).select(
        "request_id", key_uuid("order", F.col("request_id")).alias("id"), "mint", "symbol", "side", "amount_in",
        F.floor("raw_out").cast(MONEY).alias("amount_out"), F.col("price_d").cast("decimal(20,6)").alias("price"),
        "payer", F.lit("preview").alias("status"), F.col("received_at").alias("created_at"))
    rejects = requests.filter(~F.col("accepted")).select("request_id", "reasons").unionByName(
        priced.filter(F.col("reject").isNotNull()).select("request_id", F.array("reject").alias("reasons")))
    return orders, rejects


def settle(executes: DataFrame, orders: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move requested preview orders to executed.

    ``executes`` holds validated execute requests (request_id, received_at,
    accepted, reasons, order_id lower-cased). Returns (changes, next_orders,
    rejects). ``changes`` has one row per requested known order: order_id,
    previous_status, status, applied, executed_at (received_at of the first
    execute request) and the order's columns. Orders with a NULL payer stay
    'preview'. Replaying on the next state applies nothing.
    """
    valid = executes.filter("accepted")
    first = (valid.groupBy("order_id")
             .agg(F.min(order_key()).getField("received_at").alias("executed_at")))
    known = orders.join(tokens.select("mint"), "mint", "left_semi").withColumn("order_id", F.lower("id"))
    hit = known.join(first, "order_id", "inner")
    moves = (F.col("status") == "preview") & F.col("payer").isNotNull()
    changes = hit.select(
        F.col("id").alias("order_id"), F.col("status").alias("previous_status"),
        F.when(moves, F.lit("executed")).otherwise(F.col("status")).alias("status"), moves.alias("applied"),
        "executed_at", "mint", "side", "amount_in", "amount_out", "price", "payer", "created_at")
    applied_ids = changes.filter("applied").select(F.col("order_id").alias("id"), F.lit(True).alias("_moved"))
    next_orders = (orders.join(applied_ids, "id", "left")
                   .withColumn("status", F.when(F.col("_moved"), F.lit("executed")).otherwise(F.col("status")))
                   .drop("_moved").select(*orders.columns))
    unknown = valid.join(known.select("order_id"), "order_id", "left_anti").select(
        "request_id", F.array(F.lit("unknown_order")).alias("reasons"))
    rejects = executes.filter(~F.col("accepted")).select("request_id", "reasons").unionByName(unknown)
    return changes, next_orders, rejects


def order_legs(changes: DataFrame, tokens: DataFrame, side_aware: bool = False) -> DataFrame:
    """Two 'order-exec' legs per applied order, both for the payer.

    By default the side is ignored, as the site books it: the payer spends
    ``amount_in`` of the base token and receives ``amount_out`` of the mint,
    so sells book like buys. With ``side_aware`` a sell spends ``amount_in``
    of the mint and receives ``amount_out`` of the base token. Ids derive
    from (order, leg).
    """
    applied = changes.filter("applied").join(tokens.select("mint", "base_token"), "mint", "left")
    base = F.coalesce("base_token", F.lit(BASE_TOKEN))
    sell = (F.col("side") == "sell") if side_aware else F.lit(False)
    spent_mint = F.when(sell, F.col("mint")).otherwise(base)
    got_mint = F.when(sell, base).otherwise(F.col("mint"))
    legs = applied.select(
        "order_id", "payer", "executed_at",
        F.inline(F.array(
            F.struct(F.lit("base").alias("leg"), spent_mint.alias("leg_mint"),
                     (F.lit(0).cast(MONEY) - F.col("amount_in")).cast(MONEY).alias("delta")),
            F.struct(F.lit("token").alias("leg"), got_mint.alias("leg_mint"),
                     F.col("amount_out").cast(MONEY).alias("delta")))))
    return legs.select(
        "order_id", "leg", key_uuid("ledger", F.col("order_id"), F.col("leg")).alias("id"),
        F.col("payer").alias("owner"), F.col("leg_mint").alias("mint"), "delta",
        F.lit("order-exec").alias("reason"), F.col("executed_at").alias("created_at"))


def faucet_credits(requests: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger entries for validated credit requests on existing mints; returns (entries, rejects)."""
    valid = requests.filter("accepted")
    good = valid.join(tokens.select("mint"), "mint", "left_semi")
    entries = good.select(
        "request_id", key_uuid("faucet", F.col("request_id")).alias("id"), "owner", "mint",
        F.col("amount").cast(MONEY).alias("delta"), F.lit("faucet").alias("reason"),
        F.lit(None).cast("string").alias("order_id"), F.col("received_at").alias("created_at"))
    rejects = requests.filter(~F.col("accepted")).select("request_id", "reasons").unionByName(
        valid.join(tokens.select("mint"), "mint", "left_anti").select(
            "request_id", F.array(F.lit("unknown_mint")).alias("reasons")))
    return entries, rejects


def append_new_entries(entries: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows of ``new_rows`` whose id is not yet in ``entries``: what a rerun still has to append."""
    return new_rows.join(entries.select("id"), "id", "left_anti")


def reconcile(orders: DataFrame, tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """Problems between executed orders and their ledger legs, one row per (order_id, problem)."""
    legs = unique_entries(entries).filter((F.col("reason") == "order-exec") & F.col("order_id").isNotNull())
    per_order = legs.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_entries"))
    executed = (orders.filter(F.col("status") == "executed")
                .join(tokens.select("mint", "base_token"), "mint", "left")
                .select(F.col("id").alias("order_id"), "payer", "mint", "amount_in", "amount_out",
                        F.coalesce("base_token", F.lit(BASE_TOKEN)).alias("base_mint")))
    expected = executed.select(
        "order_id", F.inline(F.array(
            F.struct(F.lit("missing_base_leg").alias("problem"), F.col("payer").alias("owner"),
                     F.col("base_mint").alias("mint"),
                     (F.lit(0).cast(MONEY) - F.col("amount_in")).cast(MONEY).alias("delta")),
            F.struct(F.lit("missing_token_leg").alias("problem"), F.col("payer").alias("owner"),
                     F.col("mint").alias("mint"), F.col("amount_out").cast(MONEY).alias("delta")))))
    matched = legs.select("order_id", "owner", "mint", "delta").distinct()
    missing = expected.join(matched, ["order_id", "owner", "mint", "delta"], "left_anti").select("order_id", "problem")
    status = orders.select(F.col("id").alias("order_id"), "status")
    with_status = per_order.join(status, "order_id", "left")
    wrong = with_status.filter(F.col("status").isNotNull() & (F.col("status") != "executed")).select(
        "order_id", F.lit("not_executed").alias("problem"))
    unknown = with_status.filter(F.col("status").isNull()).select("order_id", F.lit("unknown_order").alias("problem"))
    problems = missing.unionByName(wrong).unionByName(unknown)
    return problems.join(per_order, "order_id", "left").select(
        "order_id", "problem", F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"))


def corrections(orders: DataFrame, tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """What must still be booked or taken back so that every stored order has exactly its due legs.

    Executed orders with a payer are due their two legs, other orders nothing.
    Returns order_id, owner, mint, booked, due, delta and n_entries, the
    number of entries booked so far.
    """
    orders = orders.distinct()
    nothing = F.lit(0).cast(MONEY)
    booked = (unique_entries(entries).filter("reason = 'order-exec'")
              .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
              .select("order_id", "owner", "mint", F.col("delta").alias("booked"), nothing.alias("due"), F.lit(1).alias("n")))
    executed = (orders.filter("status = 'executed' AND payer IS NOT NULL").withColumnRenamed("id", "order_id")
                .withColumns({"applied": F.lit(True), "executed_at": F.col("created_at")}))
    due = order_legs(executed, tokens).select("order_id", "owner", "mint", nothing.alias("booked"), F.col("delta").alias("due"),
                                              F.lit(0).alias("n"))
    sums = booked.unionByName(due).groupBy("order_id", "owner", "mint").agg(
        F.sum("booked").cast(MONEY).alias("booked"), F.sum("due").cast(MONEY).alias("due"), F.sum("n").alias("n_entries"))
    return sums.filter("booked != due").withColumn("delta", (F.col("due") - F.col("booked")).cast(MONEY))


def correction_entries(wrong: DataFrame, as_of) -> DataFrame:
    """One ledger entry per correction; its id tells the state it corrects, so a rerun makes the same entry."""
    parts = [F.col(c) for c in ("order_id", "owner", "mint", "booked", "due", "n_entries")]
    return wrong.select(key_uuid("correction", *parts).alias("id"), "owner", "mint", "delta",
                        F.lit("order-exec").alias("reason"), "order_id", instant(as_of).alias("created_at"))


def launch_mint(handle, received_at) -> "F.Column":
    """'M' + the first 31 characters of unpadded base64url of '<handle>:<epoch ms>' in UTF-8."""
    text = F.concat(handle, F.lit(":"), F.unix_millis(received_at).cast("string"))
    b64 = F.translate(F.base64(F.encode(text, "UTF-8")), "+/=", "-_")
    return F.concat(F.lit("M"), F.substring(b64, 1, 31))


def launch_tokens(requests: DataFrame, creators: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New tokens from validated launch requests; returns (tokens, rejects).

    The creator is matched by handle ignoring case (earliest created_at, then
    smallest id, when several match). A mint already stored, or produced by an
    earlier accepted request, is rejected. The wallet is not checked.
    """
    valid = requests.filter("accepted").withColumn("handle_key", F.lower("handle"))
    owners = (creators.select(F.lower("handle").alias("handle_key"), F.col("id").alias("creator_id"), "created_at")
              .groupBy("handle_key").agg(F.min(F.struct("created_at", "creator_id")).getField("creator_id")
                                         .alias("creator_id")))
    matched = valid.join(owners, "handle_key", "left").withColumn("mint", launch_mint(F.col("handle"),
                                                                                      F.col("received_at")))
    stored = tokens.select("mint", F.lit(True).alias("taken"))
    checked = matched.join(stored, "mint", "left")
    eligible = checked.filter(F.col("creator_id").isNotNull() & F.col("taken").isNull())
    first = eligible.withColumn("_n", F.row_number().over(
        Window.partitionBy("mint").orderBy("received_at", "request_id")))
    new = first.filter(F.col("_n") == 1).select(
        "request_id", "mint", "creator_id", "symbol", "decimals", "initial_supply",
        F.lit("linear-stub").alias("curve"), F.lit(BASE_TOKEN).alias("base_token"),
        F.col("received_at").alias("created_at"))
    rejects = requests.filter(~F.col("accepted")).select("request_id", "reasons").unionByName(
        checked.join(new.select("request_id"), "request_id", "left_anti").select(
            "request_id", F.array(F.when(F.col("creator_id").isNull(), F.lit("unknown_creator"))
                                  .otherwise(F.lit("mint_taken"))).alias("reasons")))
    return new, rejects


def order_receipts(changes: DataFrame, tokens: DataFrame, wallet_owners: DataFrame, users: DataFrame,
                   balances: DataFrame) -> DataFrame:
    """Settled orders as their traders see them: symbol, trader's handle and what the payer then holds of both sides."""
    info = tokens.select("mint", "symbol", F.coalesce("base_token", F.lit(BASE_TOKEN)).alias("base_mint"))
    traders = wallet_owners.join(users.select(F.col("id").alias("user_id"), "handle"), "user_id").select(
        F.col("owner").alias("payer"), F.col("handle").alias("trader_handle"))
    holds = lambda mint, name: balances.select(F.col("owner").alias("payer"), F.col("mint").alias(mint),
                                               F.col("balance").alias(name))
    return (changes.join(info, "mint", "left").join(traders, "payer", "left")
            .join(holds("base_mint", "base_balance"), ["payer", "base_mint"], "left")
            .join(holds("mint", "token_balance"), ["payer", "mint"], "left")
            .select("order_id", "status", "mint", "symbol", "side", "amount_in", "amount_out", "price", "payer", "created_at",
                    "trader_handle", "base_mint", "base_balance", "token_balance"))


def trade_volume(orders: DataFrame, tokens: DataFrame) -> DataFrame:
    """Market summary per mint over executed orders: counts by side, volumes, payers and first/last trade.

    One aggregation keyed by mint with map-side partial aggregation, so a hot
    token does not gather its orders in one task; distinct payers are counted
    through a (mint, payer) pre-aggregation.
    """
    executed = orders.filter(F.col("status") == "executed")
    per_payer = executed.groupBy("mint", "payer").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "buy").alias("buys"),
        F.count_if(F.col("side") == "sell").alias("sells"), F.sum("amount_in").alias("spent"),
        F.sum("amount_out").alias("received"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    per_mint = per_payer.groupBy("mint").agg(
        F.sum("n").cast("bigint").alias("executed_orders"), F.sum("buys").cast("bigint").alias("buy_orders"),
        F.sum("sells").cast("bigint").alias("sell_orders"), F.sum("spent").cast(MONEY).alias("amount_in_total"),
        F.sum("received").cast(MONEY).alias("amount_out_total"),
        F.count("payer").cast("bigint").alias("payers"), F.min("first_at").alias("first_trade_at"),
        F.max("last_at").alias("last_trade_at"))
    return per_mint.join(tokens.select("mint", "symbol"), "mint", "left").select(
        "mint", "symbol", "executed_orders", "buy_orders", "sell_orders", "amount_in_total", "amount_out_total",
        "payers", "first_trade_at", "last_trade_at")


def overdrafts(entries: DataFrame) -> DataFrame:
    """Wallets and mints that ever held less than nothing: when first, how low, when lowest, and the final balance.

    Entries of one instant are booked together. The running balance of a
    wallet with very many entries is worked out by several tasks.
    """
    booked = unique_entries(entries).groupBy("owner", "mint", "created_at").agg(F.sum("delta").cast(MONEY).alias("delta"))
    running = with_earlier(booked, ["owner", "mint"], "created_at", total={"before": F.col("delta")})
    running = running.withColumn("balance", (F.col("before") + F.col("delta")).cast(MONEY))
    return running.groupBy("owner", "mint").agg(
        F.min(F.when(F.col("balance") < 0, F.col("created_at"))).alias("first_overdrawn_at"),
        F.min(F.struct("balance", "created_at")).alias("lowest"), F.sum("delta").cast(MONEY).alias("balance")).filter(
        F.col("first_overdrawn_at").isNotNull()).select(
        "owner", "mint", "first_overdrawn_at", F.col("lowest.balance").alias("lowest_balance"),
        F.col("lowest.created_at").alias("lowest_at"), "balance")
