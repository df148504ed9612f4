"""Loading and rewriting the three input tables.

Loaders read source files with the declared schema -- a column that cannot
be read as its declared type fails the job instead of turning into nulls --
and write the table the reports read.  Values are never altered: no
trimming, case folding or time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.operators.pricing import ride_versions
from ridelens.operators.roster import require_unique_roster
from ridelens.session import checkpointed
from ridelens.sources.storage import write_version
from ridelens.sources.tables import (
    DRIVERS_SCHEMA,
    RIDE_EVENTS_SCHEMA,
    RIDES_SCHEMA,
    read_drivers,
    read_ride_events,
    read_rides,
    require_columns_everywhere,
)

EVENT_ORDER = ["event_date", "ride_id", "timestamp", "event"]


def load_drivers(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Read roster files, fail on a repeated driver_id, write the roster table; returns it as written."""
    require_columns_everywhere(spark, source, DRIVERS_SCHEMA)
    drivers = read_drivers(spark, source)
    require_unique_roster(drivers)
    return read_drivers(spark, write_version(drivers, table_root))


def load_rides(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Read ride export files and write them as given, repeats included; returns the written table."""
    require_columns_everywhere(spark, source, RIDES_SCHEMA)
    return read_rides(spark, write_version(read_rides(spark, source), table_root))


def load_ride_events(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Read event log files and write them as given, late and repeated rows kept."""
    require_columns_everywhere(spark, source, RIDE_EVENTS_SCHEMA)
    return read_ride_events(spark, write_version(read_ride_events(spark, source), table_root))


def compacted_events(ride_events: DataFrame) -> DataFrame:
    """Distinct log rows (nulls equal, exact text) with ``event_date``, in the order of :func:`ordered_events`.

    The order puts equal rows side by side in one partition, so repeats are dropped
    there and the log is shuffled once.
    """
    events = ordered_events(ride_events.withColumn("event_date", to_date("timestamp")))
    equal = Window.partitionBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("copy", F.count(F.lit(1)).over(equal)).where("copy = 1").drop("copy")


def compact_ride_events(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Rewrite the log without exact repeats, partitioned by event date.

    Rows are range-partitioned on all columns before the write: every task
    writes a contiguous slice of one or a few dates, so a busy date, or a busy
    ride id on it, is spread over many tasks and files, and each file is
    ordered by ride id for pruning.  The new version becomes visible only once
    every date has been written.
    """
    path = write_version(compacted_events(read_ride_events(spark, source)), table_root, ["event_date"])
    return spark.read.parquet(path).select("ride_id", "event", "timestamp", "event_date")


def ordered_events(events: DataFrame) -> DataFrame:
    """Log rows dealt out and sorted by date, ride, time and name."""
    return events.repartitionByRange(*EVENT_ORDER).sortWithinPartitions(*EVENT_ORDER)


def judged_events(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Log rows with mended names, equal ones once with their number, and what makes a row unusable, if anything.

    Few rows repeat, so counting them by hash would hold nearly the whole log in
    memory.  It is dealt out and sorted by ride instead, which puts equal rows side by
    side and serves the match with the rides too.
    """
    name = F.nullif(F.lower(F.btrim("event", F.lit(" \t\r\n"))), F.lit(""))
    equal = Window.partitionBy("ride_id", "event_name", "timestamp").orderBy("timestamp")
    copies = F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = (
        ride_events.select("ride_id", name.alias("event_name"), "timestamp")
        .repartition("ride_id")
        .withColumns({"log_rows": copies, "copy": F.row_number().over(equal)})
        .where("copy = 1")
    )
    known = rides.select("ride_id").distinct().withColumn("known", F.lit(True))
    problem = (
        F.when(F.col("timestamp").isNull(), "no time")
        .when(F.col("event_name").isNull(), "no name")
        .when(F.col("known").isNull(), "unknown ride")
    )
    return rows.join(known, "ride_id", "left").select("ride_id", "event_name", "timestamp", "log_rows", problem.alias("problem"))


def curate_ride_events(rides: DataFrame, ride_events: DataFrame, curated_root: str, quarantine_root: str) -> DataFrame:
    """Mend event names, collapse repeats, and set aside the rows that no analysis can use; returns both parts.

    Names lose capitals and surrounding white space.  Each row says how many
    log rows it stands for, and unusable ones why: no time, no name, or a ride
    that isn't known.  Either part is written as a new version of its table.
    """
    judged = checkpointed(judged_events(rides, ride_events))
    parts = {curated_root: judged.where("problem is null"), quarantine_root: judged.where("problem is not null")}
    paths = [write_version(part, root) for root, part in parts.items()]
    return ride_events.sparkSession.read.schema(judged.schema).parquet(*paths)


def dedup_rides(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Write the rides table with exact repeats collapsed and each ride's version count."""
    versions = ride_versions(read_rides(spark, source))
    return spark.read.schema(versions.schema).parquet(write_version(versions, table_root)).select(*RIDES_SCHEMA.fieldNames(), "versions")


def write_ride_facts(facts: DataFrame, table_root: str) -> str:
    """Write the ride fact table partitioned by activity week.

    Range partitioning on (week, ride id) spreads each week over many tasks
    of similar size instead of sending a whole week to one task.
    """
    ordered = facts.repartitionByRange("weekly", "ride_id").sortWithinPartitions("weekly", "ride_id")
    return write_version(ordered, table_root, ["weekly"])


__all__ = [
    "compact_ride_events",
    "compacted_events",
    "curate_ride_events",
    "dedup_rides",
    "judged_events",
    "load_drivers",
    "load_ride_events",
    "load_rides",
    "ordered_events",
    "write_ride_facts",
]
