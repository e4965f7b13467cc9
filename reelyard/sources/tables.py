"""Typed scans of stored tables and plain Parquet writes.

A table lives at ``<location>/<name>.parquet`` (a file or a folder of files).
The scan uses the declared schema, so Spark never infers types, and the file
footer is checked first: a missing column or an incompatible type is an error
instead of a silent column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelyard.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    widen = {T.ShortType: (T.ByteType,), T.IntegerType: (T.ByteType, T.ShortType),
             T.LongType: (T.ByteType, T.ShortType, T.IntegerType)}
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale == declared.scale and stored.precision <= declared.precision)
    return isinstance(stored, widen.get(type(declared), ()))


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_CHECKED: dict[tuple, bool] = {}


def load_table(spark: SparkSession, location: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table with its declared schema, failing on a mismatch.

    The stored schema is read from the file footers once per session and path.
    """
    declared = schema or TABLES[name]
    path = table_path(location, name)
    key = (id(spark), path, declared.json())
    if key not in _CHECKED:
        # Reading the footer schema touches metadata only, not the data.
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED[key] = True
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, location, n) for n in names]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a table state as Parquet. Next states go to new paths by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read one table from a live PostgreSQL database, typed like the Parquet tables.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    Columns are cast to the declared types (uuid and text become strings;
    PostgreSQL's numeric(39,0) amounts are narrowed to decimal(38,0), and a
    value that does not fit fails the read instead of turning NULL).
    """
    declared = TABLES[name]
    reader = spark.read.option("fetchsize", 10_000)
    if partition_column is not None:
        df = reader.jdbc(url, name, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=properties)
    else:
        df = reader.jdbc(url, name, properties=properties)
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
