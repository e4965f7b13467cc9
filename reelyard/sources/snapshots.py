"""Trending snapshot sinks, written without deleting anything.

The snapshot folder holds one sub-folder per refresh,
``window_hours=<w>/run=<id>``, and a manifest ``_runs`` listing every
refresh that completed (window_hours, run, computed_at, written_at).
Readers only see runs the manifest lists, so a refresh that failed half way
is invisible.

* ``replace_snapshot`` writes a new run for one window; readers take the
  newest run per window, so the window's slice is replaced, other windows
  stay, and an empty refresh empties the slice.
* ``append_snapshot`` keeps a history: each ``computed_at`` is written once,
  and rerunning a refresh time that the manifest already lists adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelyard.functions.clock import epoch_micros, instant
from reelyard.schemas import TABLES
from reelyard.sources.store import nothing_stored

MANIFEST = T.StructType([T.StructField("window_hours", T.IntegerType()), T.StructField("run", T.StringType()),
                         T.StructField("computed_at", T.TimestampType()),
                         T.StructField("written_at", T.TimestampType())])


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST).parquet(f"{path.rstrip('/')}/_runs")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], MANIFEST)


def _write_run(scores: DataFrame, path: str, window_hours: int, as_of, run: str) -> None:
    rows = scores.filter(F.col("window_hours") == int(window_hours)).withColumn("computed_at", instant(as_of))
    cols = [f.name for f in TABLES["trending_cache"].fields if f.name != "window_hours"]
    rows.select(*cols).write.mode("errorifexists").parquet(
        f"{path.rstrip('/')}/window_hours={int(window_hours)}/run={run}")
    spark = scores.sparkSession
    entry = spark.createDataFrame([(int(window_hours), run)], "window_hours int, run string").select(
        "window_hours", "run", instant(as_of).alias("computed_at"), F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{path.rstrip('/')}/_runs")


def replace_snapshot(scores: DataFrame, path: str, window_hours: int, as_of) -> None:
    """Make ``scores`` the current slice of ``window_hours`` in the snapshot at ``path``."""
    _write_run(scores, path, window_hours, as_of, uuid.uuid4().hex)


def append_snapshot(scores: DataFrame, path: str, as_of) -> None:
    """Add one refresh per window to the history at ``path``, unless that refresh time is already there."""
    spark = scores.sparkSession
    done = {(r.window_hours, r.computed_at) for r in _manifest(spark, path).select(
        "window_hours", F.unix_micros("computed_at").alias("computed_at")).distinct().collect()}
    windows = [r.window_hours for r in scores.select("window_hours").distinct().collect()]
    at = epoch_micros(as_of)
    for w in windows:
        if (w, at) not in done:
            _write_run(scores, path, w, as_of, f"{at}-{uuid.uuid4().hex}")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    full = T.StructType(TABLES["trending_cache"].fields[:-2] + [TABLES["trending_cache"]["computed_at"],
                                                               T.StructField("window_hours", T.IntegerType()),
                                                               T.StructField("run", T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/window_hours=*/run=*")


def read_snapshot(spark: SparkSession, path: str, window_hours: int | None = None) -> DataFrame:
    """The current slice of every window (or of one): rows of the newest listed run per window."""
    current = _manifest(spark, path).groupBy("window_hours").agg(F.max_by("run", "written_at").alias("run"))
    if window_hours is not None:
        current = current.filter(F.col("window_hours") == int(window_hours))
    return _rows(spark, path).join(current, ["window_hours", "run"], "left_semi").drop("run")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every listed refresh of an appended history."""
    listed = _manifest(spark, path).select("window_hours", "run")
    return _rows(spark, path).join(listed, ["window_hours", "run"], "left_semi").drop("run")


def latest_refresh(history: DataFrame) -> DataFrame:
    """Rows of the greatest computed_at per window, for readers of an appended history."""
    newest = history.groupBy("window_hours").agg(F.max("computed_at").alias("computed_at"))
    return history.join(newest, ["window_hours", "computed_at"], "left_semi")
