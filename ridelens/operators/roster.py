"""Matching rides to the driver roster.

Every report assumes a roster with one row per driver_id; callers can check
that with :func:`roster_duplicates` / :func:`require_unique_roster`.

The roster is matched with a left join from the ride side plus a separate
anti join for drivers without rides, rather than one full outer join: a
left join lets adaptive execution split the partition of a hot driver,
which it cannot do for a full outer join.  Spark broadcasts the roster on
its own when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot

ON_ROSTER = "onboard_date_available"
OFF_ROSTER = "unknown_onboard_date"


class RosterNotUnique(ValueError):
    """Raised when a driver_id occurs on more than one roster row."""


def roster_duplicates(drivers: DataFrame) -> DataFrame:
    """Non-null driver_ids on two or more roster rows, with copies and distinct onboarding times."""
    return (
        drivers.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("driver_onboard_date").alias("onboard_dates"),
        )
        .filter(F.col("copies") > 1)
    )


def require_unique_roster(drivers: DataFrame) -> None:
    """Fail when the roster repeats a driver_id (one small action)."""
    dup = roster_duplicates(drivers).select("driver_id").limit(5).collect()
    if dup:
        ids = ", ".join(r.driver_id for r in dup)
        raise RosterNotUnique(f"driver_id repeated on the roster: {ids}")


def onboard_dates(drivers: DataFrame) -> DataFrame:
    """Roster driver_id with the date part of its onboarding time."""
    return drivers.select("driver_id", F.col("driver_onboard_date").cast("date").alias("driver_onboard_date"))


def roster_keys(drivers: DataFrame) -> DataFrame:
    """Roster driver_id with its onboarding date part, under ``roster_*`` names."""
    return drivers.select(
        F.col("driver_id").alias("roster_driver_id"),
        F.col("driver_onboard_date").cast("date").alias("driver_onboard_date"),
    )


def attach_roster(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Ride rows with ``roster_driver_id``, ``driver_onboard_date`` and ``onboard_data_flag``.

    A ride whose driver has a roster row gets that row's values (flag
    'onboard_date_available', even with a null onboarding date); others get
    nulls and 'unknown_onboard_date'.  A null driver_id matches nothing.
    """
    roster = roster_keys(drivers)
    joined = rides.join(roster, rides["driver_id"] == roster["roster_driver_id"], "left")
    flag = F.when(F.col("roster_driver_id").isNotNull(), F.lit(ON_ROSTER)).otherwise(F.lit(OFF_ROSTER))
    return joined.withColumn("onboard_data_flag", flag)


def drivers_without_rides(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Roster rows whose driver_id appears on no rides row."""
    ride_drivers = rides.select("driver_id").filter(F.col("driver_id").isNotNull()).distinct()
    return drivers.join(ride_drivers, "driver_id", "left_anti")


def rostered(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose driver_id has a roster row (left semi join)."""
    return df.join(drivers.select("driver_id"), "driver_id", "left_semi")


def reconcile_with_roster(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rides matched to the roster both ways.

    Matched pairs and unrostered rides come from :func:`attach_roster`;
    roster drivers without rides are appended with a null ride side, which
    together equal a full outer match on driver_id.
    """
    matched = attach_roster(rides, drivers)
    ride_cols = [c for c in rides.columns if c != "driver_id"]
    left = matched.select(
        F.col("driver_id").alias("ride_driver_id"),
        *ride_cols,
        "roster_driver_id",
        "driver_onboard_date",
        "onboard_data_flag",
    )
    lonely = drivers_without_rides(drivers, rides).select(
        F.lit(None).cast("string").alias("ride_driver_id"),
        *[F.lit(None).cast(rides.schema[c].dataType).alias(c) for c in ride_cols],
        F.col("driver_id").alias("roster_driver_id"),
        F.col("driver_onboard_date").cast("date").alias("driver_onboard_date"),
        F.lit(ON_ROSTER).alias("onboard_data_flag"),
    )
    return left.unionByName(lonely)


def curated_roster(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Every driver known from the roster or from rides, with an onboarding time that its rides allow.

    A missing onboarding time, or one after the driver's first activity, becomes
    midnight of that day; ``date_source`` tells which it is.  Curating the result again
    changes nothing.
    """
    known = rides.where("driver_id is not null").select("driver_id", "ride_id")
    active = (
        known.join(acceptance_pivot(ride_events), "ride_id", "left")
        .groupBy("driver_id")
        .agg(F.min(to_date(ACCEPTED)).alias("first_active_date"))
        .select("driver_id", "first_active_date", F.lit(False).alias("on_roster"), F.lit(None).cast("timestamp_ntz").alias("onboarded"))
    )
    listed = drivers.where("driver_id is not null").select(
        "driver_id", F.lit(None).cast("date"), F.lit(True), F.col("driver_onboard_date").cast("timestamp_ntz")
    )
    every = active.union(listed).groupBy("driver_id").agg(
        F.max("first_active_date").alias("first_active_date"), F.max("on_roster").alias("on_roster"), F.min("onboarded").alias("onboarded")
    )
    first = F.col("first_active_date")
    possible = F.when(F.coalesce(to_date("onboarded") <= first, F.lit(True)), F.col("onboarded"))
    return every.select(
        "driver_id",
        F.coalesce(possible, first.cast("timestamp_ntz")).alias("driver_onboard_date"),
        F.when(possible.isNotNull(), "roster").when(first.isNotNull(), "first ride").alias("date_source"),
        "on_roster",
        "first_active_date",
    )
