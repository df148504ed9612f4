"""Trips under way at the same time: the fleet's load per hour, and drivers with several trips at once.

A trip runs from a ride's latest pickup to its latest drop-off, the end
excluded.  Trips are cut at full hours or days, so how many are under way can
be counted within each hour, or each day of a driver, on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import seconds_between
from ridelens.operators.lifecycle import milestone_pivot

NAMES = ("picked_up_at", "dropped_off_at")


#: Seconds of a clock hour and of a day.
HOUR, DAY = 3600, 86400


def _steps(first: Column | str, last: Column | str, seconds: int) -> Column:
    """The times from ``first`` to ``last`` in steps of an hour or a day, on the wall clock."""
    count = F.floor(seconds_between(last, first) / seconds).cast("int")
    first = F.col(first) if isinstance(first, str) else first
    return F.transform(F.sequence(F.lit(0), count), lambda i: first + F.make_dt_interval(F.lit(0), i * (seconds // HOUR)))


def trips(ride_events: DataFrame) -> DataFrame:
    """(ride_id, started, ended) of every ride picked up before it was dropped off."""
    times = milestone_pivot(ride_events.filter(F.col("event").isin(*NAMES)), NAMES)
    return times.where("picked_up_at < dropped_off_at").toDF("ride_id", "started", "ended")


def cut_trips(trips: DataFrame, seconds: int) -> DataFrame:
    """Each trip as one row per clock hour or day that it touches: ``period``, and ``started`` and ``ended`` within it."""
    day = F.col("started").cast("date").cast("timestamp_ntz")
    first = day if seconds == DAY else day + F.make_dt_interval(F.lit(0), F.hour("started"))
    last = F.col("ended") - F.expr("interval 0.000001 second")
    return (
        trips.withColumn("period", F.explode(_steps(first, last, seconds)))
        .withColumn("started", F.greatest("started", "period"))
        .withColumn("ended", F.least("ended", F.col("period") + F.make_dt_interval(F.lit(0), F.lit(seconds // HOUR))))
    )


def under_way(pieces: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, until, trips): how many pieces are under way from each change to the next, per group of ``keys``."""
    change = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("n"))
    changes = pieces.select(*keys, F.explode(F.array(change("started", 1), change("ended", -1))).alias("change"))
    moments = changes.groupBy(*keys, "change.at").agg(F.sum("change.n").alias("n"))
    in_order = Window.partitionBy(*keys).orderBy("at")
    return moments.select(
        *keys,
        "at",
        F.lead("at").over(in_order).alias("until"),
        F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("trips"),
    )


def hourly_fleet_load(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per clock hour of the log: trips begun, and the average and largest number under way."""
    known = trips(ride_events).join(rides.select("ride_id").distinct(), "ride_id", "left_semi")
    pieces = cut_trips(known.withColumn("pickup", F.col("started")), HOUR)
    load = pieces.groupBy("period").agg(
        F.count_if(F.col("started") == F.col("pickup")).alias("pickups"), F.sum(seconds_between("ended", "started")).alias("seconds")
    )
    peaks = under_way(pieces, "period").groupBy("period").agg(F.max("trips").alias("peak_trips"))
    hours = load.agg(F.min("period").alias("first"), F.max("period").alias("last")).where("first is not null")
    hours = hours.select(F.explode(_steps("first", "last", HOUR)).alias("period"))
    return (
        hours.join(load, "period", "left")
        .join(peaks, "period", "left")
        .select(
            F.col("period").alias("hour_start"),
            F.coalesce("pickups", F.lit(0)).alias("pickups"),
            (F.coalesce("seconds", F.lit(0.0)) / HOUR).alias("mean_trips"),
            F.coalesce("peak_trips", F.lit(0)).alias("peak_trips"),
        )
    )


def overlapping_driver_trips(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Drivers with several trips under way at once: how many, how long and since when."""
    driven = rides.where("driver_id is not null").select("driver_id", "ride_id").join(trips(ride_events), "ride_id").distinct()
    pieces = cut_trips(driven, DAY)

    # Two trips overlap if one starts before the other, begun earlier, has ended.
    in_order = Window.partitionBy("driver_id", "period").orderBy("started", "ended", "ride_id")
    still_on = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("started")
    next_on = F.lead("started").over(in_order) < F.col("ended")
    per_trip = (
        pieces.withColumn("overlaps", F.coalesce(still_on, F.lit(False)) | F.coalesce(next_on, F.lit(False)))
        .groupBy("driver_id", "ride_id")
        .agg(F.max("overlaps").alias("overlaps"))
    )
    counts = per_trip.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("overlaps").alias("overlapping_trips")
    )
    several = (
        under_way(pieces, "driver_id", "period")
        .where("trips >= 2")
        .groupBy("driver_id")
        .agg(
            F.max("trips").alias("most_at_once"),
            F.sum(seconds_between("until", "at")).alias("overlap_s"),
            F.min("at").alias("first_overlap_at"),
        )
    )
    return counts.join(several, "driver_id").select(
        "driver_id", "trips", "overlapping_trips", "most_at_once", "overlap_s", "first_overlap_at"
    )
