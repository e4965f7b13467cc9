"""Streaming wallet balances.

Entries are deduplicated by id with no watermark (an entry must count
however late it arrives, so ids stay in the state store) and summed per
(owner, mint) in update mode. Each micro-batch's changed balances are stored
under the batch id; the current balances are the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelyard.streaming.sinks import compact, latest_per_key, read_latest, run_to_end, stream_table, write_batch

BALANCE_SCHEMA = T.StructType([T.StructField("owner", T.StringType()), T.StructField("mint", T.StringType()),
                               T.StructField("balance", T.DecimalType(38, 0))])


def balance_updates(entries: DataFrame) -> DataFrame:
    return (entries.dropDuplicates(["id"]).groupBy("owner", "mint")
            .agg(F.sum("delta").cast("decimal(38,0)").alias("balance")))


def start_wallet_balances(spark: SparkSession, entries_path: str, state_root: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    entries = stream_table(spark, entries_path, "ledger_entries", max_files_per_trigger)
    out = f"{state_root.rstrip('/')}/output"
    writer = (balance_updates(entries).writeStream.outputMode("update")
              .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def wallet_balances_result(spark: SparkSession, state_root: str) -> DataFrame:
    return read_latest(spark, f"{state_root.rstrip('/')}/output", BALANCE_SCHEMA, ["owner", "mint"])


def compact_wallet_balances(spark: SparkSession, state_root: str) -> None:
    """Fold the finished batches into one row per wallet and mint, also while the stream and its readers run."""
    compact(spark, f"{state_root.rstrip('/')}/output", BALANCE_SCHEMA, lambda rows: latest_per_key(rows, ["owner", "mint"]))


def run_wallet_balances(spark: SparkSession, entries_path: str, state_root: str) -> DataFrame:
    run_to_end(start_wallet_balances(spark, entries_path, state_root))
    return wallet_balances_result(spark, state_root)
