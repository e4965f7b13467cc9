"""Token, order, settlement and ledger jobs over stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.clock import DEFAULT_AS_OF
from reelyard.operators import feeds, ledger
from reelyard.operators import requests as rq
from reelyard.operators.engagement import follow_edges
from reelyard.plans.common import tables


def wallet_balances(spark: SparkSession, location: str) -> DataFrame:
    """Exact balance of every wallet in every mint."""
    return ledger.wallet_balances(tables(spark, location, "ledger_entries")["ledger_entries"])


def wallet_holdings(spark: SparkSession, location: str) -> DataFrame:
    """Balances of bound wallets with their user, by owner then mint."""
    t = tables(spark, location, "ledger_entries", "wallet_owners")
    return ledger.wallet_holdings(t["ledger_entries"], t["wallet_owners"])


def quotes_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Priced quote requests and the rejected ones."""
    t = tables(spark, location, "api_requests", "tokens")
    return ledger.quote(rq.validate_quote_requests(t["api_requests"]), t["tokens"])


def quote_batch(spark: SparkSession, location: str) -> DataFrame:
    """Quote requests priced on the stub curve as the site shows them."""
    return quotes_with_rejects(spark, location)[0]


def previews_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Preview orders from order requests and the rejected ones."""
    t = tables(spark, location, "api_requests", "tokens")
    return ledger.preview_orders(rq.validate_order_requests(t["api_requests"]), t["tokens"])


def order_preview_batch(spark: SparkSession, location: str) -> DataFrame:
    """Preview orders built from valid order requests."""
    return previews_with_rejects(spark, location)[0]


def settlement(spark: SparkSession, location: str) -> dict:
    """Everything one settlement batch produces: changes, next orders, legs, activities and rejects."""
    t = tables(spark, location, "api_requests", "token_orders", "tokens", "wallet_owners")
    changes, next_orders, rejects = ledger.settle(rq.validate_execute_requests(t["api_requests"]),
                                                  t["token_orders"], t["tokens"])
    applied = changes.filter("applied").withColumnRenamed("order_id", "id")
    return {"changes": changes, "next_orders": next_orders, "rejects": rejects,
            "legs": ledger.order_legs(changes, t["tokens"]),
            "activities": feeds.order_activities(applied, t["wallet_owners"], created_at="executed_at")}


def order_settlement(spark: SparkSession, location: str) -> DataFrame:
    """Requested orders moved from preview to executed, with their previous status."""
    return settlement(spark, location)["changes"].select("order_id", "previous_status", "status", "applied")


def order_ledger_legs(spark: SparkSession, location: str) -> DataFrame:
    """The two ledger legs of each order this batch executes."""
    return settlement(spark, location)["legs"].select("order_id", "leg", "owner", "mint", "delta", "reason",
                                                      "created_at")


def order_activities(spark: SparkSession, location: str) -> DataFrame:
    """One buy activity for each order this batch executes."""
    return settlement(spark, location)["activities"].select(
        "id", "verb", "object_type", "object_id", "actor", "created_at", "mint", "amount_in", "amount_out", "payer")


def trade_feed_fanout(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders executed by this batch, delivered to everyone following the trader."""
    t = tables(spark, location, "follows", "users", "tokens")
    acts = settlement(spark, location)["activities"].filter(F.col("actor").isNotNull())
    handles = t["users"].select(F.col("id").alias("actor"), F.col("handle").alias("actor_handle"))
    symbols = t["tokens"].select("mint", F.col("symbol").alias("token_symbol"))
    enriched = acts.join(handles, "actor", "left").join(symbols, "mint", "left")
    viewers = follow_edges(t["follows"], as_of).select(F.col("follower_id").alias("viewer_id"),
                                                         F.col("followee_id").alias("actor"))
    return viewers.join(enriched, "actor", "inner").select(
        "viewer_id", F.col("id").alias("order_id"), "actor", "actor_handle", "mint", "payer", "token_symbol",
        "amount_in", "amount_out")


def credits_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Ledger entries for accepted faucet credits and the rejected requests."""
    t = tables(spark, location, "api_requests", "tokens")
    return ledger.faucet_credits(rq.validate_credit_requests(t["api_requests"]), t["tokens"])


def faucet_credits_apply(spark: SparkSession, location: str) -> DataFrame:
    """Ledger entries for accepted faucet credits."""
    return credits_with_rejects(spark, location)[0]


def quote_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Quote, order, launch and credit requests that can't be priced or booked, with the reasons."""
    jobs = {"quote": quotes_with_rejects, "order": previews_with_rejects, "launch": launches_with_rejects,
            "credit": credits_with_rejects}
    parts = [job(spark, location)[1].select("request_id", F.lit(route).alias("route"), "reasons")
             for route, job in jobs.items()]
    return reduce(DataFrame.unionByName, parts)


def order_receipts(spark: SparkSession, location: str) -> DataFrame:
    """Every order named in an execute request after this batch, with symbol, trader and resulting balances."""
    t = tables(spark, location, "tokens", "wallet_owners", "users")
    return ledger.order_receipts(settlement(spark, location)["changes"], t["tokens"], t["wallet_owners"], t["users"],
                                 balances_after_settlement(spark, location))


def balances_after_settlement(spark: SparkSession, location: str) -> DataFrame:
    """Balances once this batch's legs and faucet credits are booked on the stored ledger."""
    cols = ["id", "owner", "mint", "delta", "reason", "order_id", "created_at"]
    stored = tables(spark, location, "ledger_entries")["ledger_entries"]
    legs = settlement(spark, location)["legs"].select(*cols)
    credits = credits_with_rejects(spark, location)[0].select(*cols)
    # Ids of legs derive from (order, leg), so the id deduplication inside the
    # balance also absorbs legs a partial earlier run already stored.
    entries = stored.unionByName(legs).unionByName(credits)
    return ledger.wallet_balances(entries)


def ledger_order_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Missing, misplaced and unknown order legs in the ledger."""
    t = tables(spark, location, "token_orders", "tokens", "ledger_entries")
    return ledger.reconcile(t["token_orders"], t["tokens"], t["ledger_entries"])


def ledger_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Where the ledger differs from what its orders are due, and by how much."""
    t = tables(spark, location, "token_orders", "tokens", "ledger_entries")
    return ledger.corrections(t["token_orders"], t["tokens"], t["ledger_entries"]).drop("n_entries")


def launches_with_rejects(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Tokens from valid launch requests and the rejected requests."""
    t = tables(spark, location, "api_requests", "creators", "tokens")
    return ledger.launch_tokens(rq.validate_launch_requests(t["api_requests"]), t["creators"], t["tokens"])


def token_launch_batch(spark: SparkSession, location: str) -> DataFrame:
    """Tokens from valid launch requests."""
    return launches_with_rejects(spark, location)[0]


def token_trade_volume(spark: SparkSession, location: str) -> DataFrame:
    """Per mint: executed orders by side, base spent, tokens received, distinct payers, first and last trade."""
    t = tables(spark, location, "token_orders", "tokens")
    return ledger.trade_volume(t["token_orders"], t["tokens"])


def wallet_overdrafts(spark: SparkSession, location: str) -> DataFrame:
    """Every wallet and mint that ever spent more than it held."""
    return ledger.overdrafts(tables(spark, location, "ledger_entries")["ledger_entries"])
