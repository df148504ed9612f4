"""The acceptance calendar and observation windows.

The calendar is read from the raw log: every acceptance row counts, whatever
its ride (unknown ride ids and superseded acceptances included).  It holds
one row per distinct date, so its size is bounded by the time span of the
log and not by its volume; joins against it broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import days_between, to_date
from ridelens.operators.lifecycle import ACCEPTED


def acceptance_rows(ride_events: DataFrame) -> DataFrame:
    """Log rows named exactly 'accepted_at' (pushed into the scan)."""
    return ride_events.filter(F.col("event") == F.lit(ACCEPTED))


def activity_calendar(ride_events: DataFrame) -> DataFrame:
    """Distinct acceptance dates; a null time gives one null date."""
    return acceptance_rows(ride_events).select(to_date("timestamp").alias("accepted_date")).distinct()


def log_end(ride_events: DataFrame):
    """Column: the latest acceptance date of the whole log (null if none).

    A scalar subquery: Spark computes the one value once, with a partial
    max on every task, and inlines it; no join is planned.
    """
    return acceptance_rows(ride_events).agg(F.max(to_date("timestamp")).alias("log_end")).scalar()


def with_log_end(df: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Add ``log_end`` to every row."""
    return df.withColumn("log_end", log_end(ride_events))


def eligible_driver_days(ride_events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every (calendar date, roster driver onboarded on or before it) pair.

    The calendar is broadcast into an inner range join, so the roster side
    keeps its own partitioning however large it is; calendar dates that pair
    with no driver (the null date, or dates before every onboarding) are
    appended once each with null driver columns.
    """
    cal = activity_calendar(ride_events).select(F.col("accepted_date").alias("calendar_date"))
    roster = drivers.select(
        "driver_id", F.col("driver_onboard_date").cast("date").alias("driver_onboard_date")
    ).filter(F.col("driver_onboard_date").isNotNull())
    pairs = roster.join(F.broadcast(cal), F.col("driver_onboard_date") <= F.col("calendar_date"), "inner")
    pairs = pairs.select(
        "calendar_date",
        "driver_id",
        "driver_onboard_date",
        days_between("calendar_date", "driver_onboard_date").alias("days_since_onboard"),
    )
    earliest = roster.agg(F.min("driver_onboard_date")).scalar()
    unpaired = (
        cal.filter(F.col("calendar_date").isNull() | earliest.isNull() | (F.col("calendar_date") < earliest))
        .select(
            "calendar_date",
            F.lit(None).cast("string").alias("driver_id"),
            F.lit(None).cast("date").alias("driver_onboard_date"),
            F.lit(None).cast("bigint").alias("days_since_onboard"),
        )
    )
    return pairs.unionByName(unpaired)


def driver_observation_window(drivers: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per roster row: days from onboarding to the end of the log."""
    roster = drivers.select("driver_id", F.col("driver_onboard_date").cast("date").alias("driver_onboard_date"))
    return with_log_end(roster, ride_events).select(
        "driver_id",
        "driver_onboard_date",
        "log_end",
        days_between("log_end", "driver_onboard_date").alias("days_since_onboard"),
    )
