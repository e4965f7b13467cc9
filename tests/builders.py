"""Small hand-built tables with the declared schemas, for golden and edge-case tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from reelyard.schemas import TABLES

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def hours_ago(h: float) -> datetime:
    return AS_OF - timedelta(hours=h)


def frame(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Store each table as <folder>/<name>.parquet so the plans can read them."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
