"""Structured Streaming over the ride event log.

Rows may arrive days after their timestamp and every row counts, so no state is
ever dropped.  The jobs differ in what they keep per key; see
:mod:`ridelens.streaming.follow` for how it is kept.  The same root again goes
on where the last run stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import seconds_between, to_date
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff
from ridelens.operators.lifecycle import ACCEPTED, MILESTONES, acceptance_pivot, milestone_pivot
from ridelens.plans import reports
from ridelens.sources.storage import write_version
from ridelens.streaming.follow import FollowedLog
from ridelens.streaming.merge import follow_driver_days

#: Milestones that show a driver at work.
WORKING = MILESTONES[1:]


def stream_ride_lifecycle(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the log into each ride's latest milestone times; returns the current table."""
    log = FollowedLog(spark, source, root, files_per_batch)
    return log.keep(milestone_pivot(log.events()), ["ride_id"])


def stream_daily_acceptances(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream acceptances into per-date counts of rows and distinct rides.

    A count per date and ride is kept, from which distinct rides are counted.
    """
    log = FollowedLog(spark, source, root, files_per_batch)
    accepted = log.events().where((F.col("event") == ACCEPTED) & F.col("timestamp").isNotNull())
    per_ride = accepted.groupBy(to_date("timestamp").alias("accepted_date"), "ride_id").agg(F.count(F.lit(1)).alias("acceptances"))
    return log.keep(per_ride, ["accepted_date", "ride_id"]).groupBy("accepted_date").agg(
        F.sum("acceptances").alias("acceptances"), F.count(F.lit(1)).alias("rides")
    )


def stream_event_quality(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the log into per-date row counts by raw event name, flagging unknown names."""
    log = FollowedLog(spark, source, root, files_per_batch)
    named = log.events().groupBy(to_date("timestamp").alias("event_date"), "event").agg(F.count(F.lit(1)).alias("row_count"))
    known = F.coalesce(F.col("event").isin(*MILESTONES), F.lit(False))
    return log.keep(named, ["event_date", "event"]).withColumn("known", known)


def stream_driver_daily_rollup(
    spark: SparkSession, rides: DataFrame, source: str, root: str, tariff: Tariff = DEFAULT_TARIFF, files_per_batch: int = 1000
) -> DataFrame:
    """Stream acceptances against the ride table into a table of daily rides and revenue per driver.

    A later acceptance moves its ride to the new date.
    """
    return follow_driver_days(FollowedLog(spark, source, root, files_per_batch), rides, keep_surge=True, tariff=tariff)


def stream_weekly_activity(
    spark: SparkSession, drivers: DataFrame, rides: DataFrame, source: str, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Keep the weekly activity report current while the log streams in; returns the report as written.

    The report depends on the log only through each ride's latest acceptance,
    so that is what the stream maintains.  The report is built from it once
    all that has arrived is taken in, and written as a new version under
    ``<root>/report``.
    """
    log = FollowedLog(spark, source, root, files_per_batch)
    accepted = log.keep(acceptance_pivot(log.events()), ["ride_id"])
    events = accepted.select("ride_id", F.lit(ACCEPTED).alias("event"), F.col(ACCEPTED).alias("timestamp"))
    report = reports.weekly_activity(drivers, rides, events)
    return spark.read.schema(report.schema).parquet(write_version(report, f"{root.rstrip('/')}/report"))


def stream_driver_sessions(
    spark: SparkSession,
    rides: DataFrame,
    source: str,
    root: str,
    max_gap: dt.timedelta = dt.timedelta(hours=4),
    files_per_batch: int = 1000,
) -> DataFrame:
    """Find drivers' shifts while the log streams in; returns them as written.

    Times at which a driver was at work belong to one shift if they are at most
    ``max_gap`` apart, and so on from one to the next.  All times in one slot of that width
    are close enough, so the stream keeps the first and the last time of each ride in each
    slot.  Late rows widen a slot or add one, whenever they come.  A driver's slots are
    then linked to shifts, which are written as a new version under ``<root>/shifts``.
    """
    log, gap = FollowedLog(spark, source, root, files_per_batch), max_gap.total_seconds()
    driven = rides.where("driver_id is not null").select("driver_id", "ride_id").distinct()
    at_work = log.events().where(F.col("event").isin(*WORKING) & F.col("timestamp").isNotNull()).join(driven, "ride_id")
    slot = F.floor(seconds_between("timestamp", F.lit("1970-01-01").cast("timestamp_ntz")) / gap).alias("slot")
    per_ride = at_work.groupBy("driver_id", "ride_id", slot).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    kept = log.keep(per_ride, ["driver_id", "ride_id", "slot"], lambda c: F.min(c) if c == "first" else F.max(c))

    in_order = Window.partitionBy("driver_id").orderBy("slot")  # a driver's slots, not its rides
    begins = F.coalesce(seconds_between("first", F.lag("last").over(in_order)) > gap, F.lit(True))
    slots = (
        kept.groupBy("driver_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", begins.cast("int"))
        .withColumn("shift", F.sum("begins").over(in_order))
        .drop("begins")
    )
    shifts = slots.groupBy("driver_id", "shift").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"))
    counts = (
        kept.select("driver_id", "slot", "ride_id")
        .join(slots.select("driver_id", "slot", "shift"), ["driver_id", "slot"])
        .groupBy("driver_id", "shift")
        .agg(F.countDistinct("ride_id").alias("rides"))
    )
    result = shifts.join(counts, ["driver_id", "shift"]).select("driver_id", "started_at", "ended_at", "rides")
    return spark.read.schema(result.schema).parquet(write_version(result, f"{root.rstrip('/')}/shifts"))
