"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelyard.sources.tables import load_table


def tables(spark: SparkSession, location: str, *names: str) -> dict:
    """Typed scans of the named tables, by name."""
    return {n: load_table(spark, location, n) for n in names}
