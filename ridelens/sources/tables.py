"""The three input tables: declared schemas and scans.

Every scan reads Parquet with the declared schema, so a file whose column
cannot be read as the declared type fails instead of turning into nulls,
and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

DRIVERS_SCHEMA = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("driver_onboard_date", TimestampNTZType()),
    ]
)

RIDES_SCHEMA = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("ride_id", StringType()),
        StructField("ride_distance", LongType()),
        StructField("ride_duration", LongType()),
        StructField("ride_prime_time", LongType()),
    ]
)

RIDE_EVENTS_SCHEMA = StructType(
    [
        StructField("ride_id", StringType()),
        StructField("event", StringType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)


def table_path(folder: str, name: str, spark: SparkSession | None = None) -> str:
    """Path of table ``name`` inside ``folder``: ``name.parquet`` if present, else ``name``.

    With a session the check goes through the Hadoop file system, so it
    works for cluster storage as well as local folders.
    """
    base = folder.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if spark is not None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    else:
        exists = "://" in base or os.path.exists(candidate)
    return candidate if exists else f"{base}/{name}"


class MissingColumn(ValueError):
    """A file lacks a declared column."""


@functools.cache
def _require_columns(spark: SparkSession, paths: tuple[str, ...], schema: StructType) -> None:
    """Fail if the files lack a declared column, which would otherwise be read as nulls; looks at one file's footer."""
    found = spark.read.parquet(*paths).columns
    if missing := [c for c in schema.fieldNames() if c not in found]:
        raise MissingColumn(f"{', '.join(missing)} missing from {paths[0]}")


def require_columns_everywhere(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail if any single file below ``path`` lacks a declared column.

    Only files in which a column holds nothing but nulls can lack it, so the
    footers of these alone are looked at.
    """
    filled = [F.count(c).alias(c) for c in schema.fieldNames()]
    per_file = spark.read.schema(schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg(*filled)
    for row in per_file.where(F.least(*schema.fieldNames()) == 0).toLocalIterator():
        _require_columns(spark, (row["_file"],), schema)


def _read(spark: SparkSession, paths: tuple[str, ...], schema: StructType) -> DataFrame:
    _require_columns(spark, paths[:1], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def read_drivers(spark: SparkSession, *paths: str) -> DataFrame:
    """Driver roster: driver_id, driver_onboard_date."""
    return _read(spark, paths, DRIVERS_SCHEMA)


def read_rides(spark: SparkSession, *paths: str) -> DataFrame:
    """Ride facts: driver_id, ride_id, ride_distance, ride_duration, ride_prime_time."""
    return _read(spark, paths, RIDES_SCHEMA)


def read_ride_events(spark: SparkSession, *paths: str) -> DataFrame:
    """Long-form ride event log: ride_id, event, timestamp."""
    return _read(spark, paths, RIDE_EVENTS_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The three inputs every report is built from."""

    drivers: DataFrame
    rides: DataFrame
    ride_events: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Scan drivers, rides and ride_events from one folder."""
    return Tables(
        drivers=read_drivers(spark, table_path(folder, "drivers", spark)),
        rides=read_rides(spark, table_path(folder, "rides", spark)),
        ride_events=read_ride_events(spark, table_path(folder, "ride_events", spark)),
    )
