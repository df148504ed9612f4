"""Ride lifecycle: the long event log turned into one wide row per ride.

Each of the five milestones becomes a column holding the latest non-null
time logged under exactly that name; a re-logged acceptance therefore
supersedes the earlier one, and other names (other case, trailing blanks,
unrelated events) fill nothing.  A ride's *activity date* is the date of its
latest acceptance.

The log is reduced to one row per ride_id *before* it meets the rides
table.  ``max`` is combinable, so the partial aggregate on each map task
collapses a hot ride id (a placeholder id logged by a faulty client) to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff
from ridelens.operators.pricing import distinct_ride_keys, price_rides

# The five ride milestones, in lifecycle order; event names must match exactly.
MILESTONES = ("requested_at", "accepted_at", "arrived_at", "picked_up_at", "dropped_off_at")
ACCEPTED = "accepted_at"


def latest_time_of(name: str) -> Column:
    """Aggregate: latest non-null timestamp among events named exactly ``name``."""
    return F.max(F.when(F.col("event") == F.lit(name), F.col("timestamp")))


def milestone_pivot(ride_events: DataFrame, milestones: tuple[str, ...] = MILESTONES) -> DataFrame:
    """One row per ride_id of the log (any event name) with its latest milestone times."""
    return ride_events.groupBy("ride_id").agg(*[latest_time_of(m).alias(m) for m in milestones])


def acceptance_pivot(ride_events: DataFrame) -> DataFrame:
    """ride_id and its latest acceptance time, for rides with a non-null acceptance.

    The name filter reaches the Parquet scan, so only acceptance rows are read.
    """
    return (
        ride_events.filter((F.col("event") == F.lit(ACCEPTED)) & F.col("timestamp").isNotNull())
        .groupBy("ride_id")
        .agg(F.max("timestamp").alias(ACCEPTED))
    )


def ride_lifecycle(
    rides: DataFrame,
    ride_events: DataFrame,
    surge: bool = True,
    keep_surge: bool = True,
    observed_only: bool = False,
    tariff: Tariff = DEFAULT_TARIFF,
    milestones: tuple[str, ...] = MILESTONES,
) -> DataFrame:
    """Distinct priced ride versions with their latest milestone times.

    ``observed_only`` keeps only rides with at least one log row of any name
    (an inner match); otherwise rides without events stay, with null
    milestones.  Log rows of ride ids absent from rides never appear.

    The raw rides are matched to the per-ride pivot first and deduplicated
    afterwards: the distinct then runs on the ride_id partitioning the join
    already produced, saving a shuffle.
    """
    priced = price_rides(rides, surge, tariff)
    keys = distinct_ride_keys(keep_surge)
    wide = milestone_pivot(ride_events, milestones)
    how = "inner" if observed_only else "left"
    return priced.select(*keys).join(wide, "ride_id", how).select(*keys, *milestones).distinct()


def with_activity_date(lifecycle: DataFrame, name: str = "activity_date") -> DataFrame:
    """Add the ride's activity date: the date of its latest acceptance."""
    return lifecycle.withColumn(name, to_date(ACCEPTED))


def ride_activity(
    rides: DataFrame,
    ride_events: DataFrame,
    surge: bool = True,
    keep_surge: bool = True,
    observed_only: bool = False,
    tariff: Tariff = DEFAULT_TARIFF,
) -> DataFrame:
    """Distinct priced ride versions with ``activity_date`` only.

    The narrow form most reports need: only acceptances are pivoted, so the
    scan reads acceptance rows alone, unless ``observed_only`` needs every
    ride id of the log.
    """
    keys = distinct_ride_keys(keep_surge)
    priced = price_rides(rides, surge, tariff).select(*keys)
    if observed_only:
        wide = milestone_pivot(ride_events, (ACCEPTED,))
        joined = priced.join(wide, "ride_id", "inner")
    else:
        joined = priced.join(acceptance_pivot(ride_events), "ride_id", "left")
    return joined.select(*keys, to_date(ACCEPTED).alias("activity_date")).distinct()
