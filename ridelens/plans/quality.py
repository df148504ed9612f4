"""Data-quality checks over the three raw tables.

Each check returns the offending keys with enough context to act on them;
an empty result means the table is clean in that respect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import days_between, seconds_between, to_date
from ridelens.operators.activity import driver_lifetime
from ridelens.operators.lifecycle import ACCEPTED, MILESTONES, milestone_pivot, ride_activity
from ridelens.operators.roster import drivers_without_rides as _drivers_without_rides
from ridelens.operators.roster import roster_duplicates


def roster_uniqueness_check(drivers: DataFrame) -> DataFrame:
    """driver_ids on more than one roster row (the precondition of every report)."""
    return roster_duplicates(drivers)


def ride_attribute_conflicts(rides: DataFrame) -> DataFrame:
    """Ride ids exported with two or more distinct (driver, distance, duration, surge) combinations."""
    versions = (
        rides.groupBy("ride_id", "driver_id", "ride_distance", "ride_duration", "ride_prime_time")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        versions.groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("rows").alias("row_count"),
            F.countDistinct("driver_id").alias("drivers"),
            (F.max("ride_distance") - F.min("ride_distance")).alias("distance_spread"),
        )
        .filter(F.col("variants") > 1)
    )


def unknown_event_names(ride_events: DataFrame) -> DataFrame:
    """Log rows per raw event name that is none of the five milestones (null included)."""
    known = F.col("event").isin(*MILESTONES)
    return (
        ride_events.filter(known.isNull() | ~known)
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("ride_id").alias("rides"))
    )


def orphan_event_rides(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Ride ids of the log unknown to the rides table, with counts and time span."""
    per_ride = ride_events.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event") == F.lit(ACCEPTED), F.lit(1))).alias("acceptances"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    return per_ride.join(rides.select("ride_id").distinct(), "ride_id", "left_anti")


def rides_without_events(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Ride ids with no log row of any name."""
    logged = ride_events.select("ride_id").distinct()
    return (
        rides.join(logged, "ride_id", "left_anti")
        .groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("driver_id").alias("drivers"))
    )


def unrostered_drivers(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Drivers on rides without a roster row, with distinct rides and active days."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True)
    life = driver_lifetime(act.filter(F.col("driver_id").isNotNull()))
    return life.join(drivers.select("driver_id"), "driver_id", "left_anti").select(
        "driver_id", "distinct_rides", "active_days"
    )


def drivers_without_rides(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Roster rows whose driver_id is on no rides row."""
    return _drivers_without_rides(drivers, rides).select("driver_id", "driver_onboard_date")


def busiest_event_ride_ids(rides: DataFrame, ride_events: DataFrame, k: int = 20) -> DataFrame:
    """The k ride ids with the most log rows, their share of the log and whether rides knows them.

    The top k is taken with a sort-and-limit (a bounded top-k on every task,
    then a merge of k rows per task); rides are filtered to those k ids before
    anything else happens to them.
    """
    total = ride_events.agg(F.count(F.lit(1))).scalar()
    top = (
        ride_events.groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("ride_id").asc())
        .limit(k)
    )
    known = rides.select("ride_id").join(F.broadcast(top.select("ride_id")), "ride_id", "left_semi")
    known = known.distinct().withColumn("in_rides", F.lit(True))
    ranked = top.join(known, "ride_id", "left").withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("ride_id").asc()))
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "ride_id",
        "events",
        (F.col("events") / total).alias("share"),
        F.coalesce("in_rides", F.lit(False)).alias("in_rides"),
    )


def milestone_order_violations(ride_events: DataFrame) -> DataFrame:
    """Rides whose latest milestone times are out of lifecycle order, with the first bad milestone."""
    wide = milestone_pivot(ride_events)
    bad = []
    for i, name in enumerate(MILESTONES[1:], start=1):
        earlier = [F.col(m) for m in MILESTONES[:i]]
        latest_before = earlier[0] if len(earlier) == 1 else F.greatest(*earlier)
        bad.append(F.when(F.col(name) < latest_before, F.lit(name)))
    first_bad = F.coalesce(*bad)
    return wide.select("ride_id", *MILESTONES, first_bad.alias("first_bad")).filter(F.col("first_bad").isNotNull())


def repeated_acceptances(ride_events: DataFrame) -> DataFrame:
    """Rides accepted at two or more distinct times."""
    acc = ride_events.filter((F.col("event") == F.lit(ACCEPTED)) & F.col("timestamp").isNotNull())
    per_ride = acc.groupBy("ride_id").agg(
        F.countDistinct("timestamp").alias("acceptances"),
        F.min("timestamp").alias("first_accepted_at"),
        F.max("timestamp").alias("last_accepted_at"),
    )
    return per_ride.filter(F.col("acceptances") > 1).withColumn(
        "date_changed", to_date("first_accepted_at") != to_date("last_accepted_at")
    )


def duplicate_event_rows(ride_events: DataFrame) -> DataFrame:
    """Log rows repeated with identical ride_id, event and timestamp (nulls equal).

    Most rows occur once.  Counting hashes tells which may not, in less memory
    than the rows themselves would take; only those are counted in full.
    """
    row = ["ride_id", "event", "timestamp"]
    hashes = ride_events.groupBy(F.xxhash64(*row).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    candidates = ride_events.withColumn("hash", F.xxhash64(*row)).join(hashes.where("n > 1").select("hash"), "hash", "left_semi")
    return candidates.groupBy(*row).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def rides_before_onboarding(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Rides of rostered drivers dated before the driver's onboarding date."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True).select(
        "driver_id", "ride_id", "activity_date"
    ).distinct()
    roster = drivers.select(
        "driver_id", F.col("driver_onboard_date").cast("date").alias("driver_onboard_date")
    ).filter(F.col("driver_onboard_date").isNotNull())
    return (
        act.join(roster, "driver_id", "inner")
        .filter(F.col("activity_date") < F.col("driver_onboard_date"))
        .select(
            "driver_id",
            "ride_id",
            "activity_date",
            "driver_onboard_date",
            days_between("driver_onboard_date", "activity_date").alias("days_before"),
        )
    )


def ride_milestone_durations(ride_events: DataFrame) -> DataFrame:
    """Seconds spent in each lifecycle stage, from the latest milestone times."""
    wide = milestone_pivot(ride_events)
    return wide.select(
        "ride_id",
        seconds_between("accepted_at", "requested_at").alias("accept_wait_s"),
        seconds_between("arrived_at", "accepted_at").alias("arrival_s"),
        seconds_between("picked_up_at", "arrived_at").alias("boarding_s"),
        seconds_between("dropped_off_at", "picked_up_at").alias("trip_s"),
        seconds_between("dropped_off_at", "requested_at").alias("total_s"),
    )
