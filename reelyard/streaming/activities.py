"""Streaming order activities.

Order states stream in; every order seen with status 'executed' yields one
'buy' activity, however often it is redelivered (its id is kept in the state
store). The actor comes from a stream-static join to the wallet bindings.
The Parquet file sink commits each micro-batch exactly once, so a restart
never emits an activity twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.feeds import order_activities
from reelyard.streaming.sinks import run_to_end, stream_table

COLUMNS = ["id", "verb", "object_type", "object_id", "actor", "created_at", "mint", "payer", "amount_in",
           "amount_out"]


def activity_stream(orders: DataFrame, wallet_owners: DataFrame) -> DataFrame:
    executed = orders.filter(F.col("status") == "executed").dropDuplicates(["id"])
    return order_activities(executed, wallet_owners).select(*COLUMNS)


def start_order_activities(spark: SparkSession, orders_path: str, wallet_owners: DataFrame, state_root: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    orders = stream_table(spark, orders_path, "token_orders", max_files_per_trigger)
    root = state_root.rstrip("/")
    writer = (activity_stream(orders, wallet_owners).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/activities"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def order_activities_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The activity sink, read through its commit log (only committed files)."""
    return spark.read.parquet(f"{state_root.rstrip('/')}/activities")


def run_order_activities(spark: SparkSession, orders_path: str, wallet_owners: DataFrame, state_root: str
                         ) -> DataFrame:
    run_to_end(start_order_activities(spark, orders_path, wallet_owners, state_root))
    return order_activities_result(spark, state_root)
