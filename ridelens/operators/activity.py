"""Per-driver activity built from dated ride versions.

Inputs are rows of :func:`ridelens.operators.lifecycle.ride_activity`:
distinct ride versions with ``driver_id``, ``ride_id``, raw measures,
``ride_cost`` and ``activity_date``.

Everything here aggregates by driver (or driver and date) first.  Partial
aggregation on the map side reduces a hot driver to one row per task before
the shuffle, and windows only ever run over a driver's *days*, which are
bounded by the length of the log, never over its rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import days_between
from ridelens.functions.fares import money, round_money


def driver_daily_rollup(activity: DataFrame) -> DataFrame:
    """Totals per (driver_id, activity date) in raw units; nulls form their own groups."""
    return activity.groupBy("driver_id", F.col("activity_date").alias("accepted_at")).agg(
        F.countDistinct("ride_id").alias("total_rides"),
        round_money(F.sum(money("ride_cost"))).alias("total_cost"),
        F.sum("ride_distance").alias("total_distance"),
        F.sum("ride_duration").alias("total_duration"),
    )


def driver_days(activity: DataFrame) -> DataFrame:
    """Distinct (driver_id, activity_date) pairs with both values present."""
    return (
        activity.filter(F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull())
        .select("driver_id", "activity_date")
        .distinct()
    )


def driver_day_totals(activity: DataFrame) -> DataFrame:
    """Per (driver_id, activity_date), null date included: distinct rides and exact sums.

    ``revenue_exact`` stays a decimal so callers can sum it further before
    rounding.
    """
    aggs = [
        F.countDistinct("ride_id").alias("distinct_rides"),
        F.sum(money("ride_cost")).alias("revenue_exact"),
        F.sum("ride_distance").alias("total_distance"),
        F.sum("ride_duration").alias("total_duration"),
    ]
    if "ride_prime_time" in activity.columns:
        aggs.append(F.sum("ride_prime_time").alias("total_prime_time"))
    return activity.groupBy("driver_id", "activity_date").agg(*aggs)


def driver_lifetime(activity: DataFrame) -> DataFrame:
    """Per driver_id: first and last activity date, active days, distinct rides, exact sums.

    A ride's activity date is a function of its ride_id, so the rides of
    one driver on different dates are disjoint and per-day distinct counts
    add up.  Aggregating to driver-days first therefore needs a single
    distinct count on the large input (no row expansion for several
    distinct counts); the second step only sees driver-days.
    """
    daily = driver_day_totals(activity)
    aggs = [
        F.max("activity_date").alias("max_accepted_at"),
        F.min("activity_date").alias("min_accepted_at"),
        F.count("activity_date").alias("active_days"),
        F.sum("distinct_rides").alias("distinct_rides"),
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_duration").alias("total_duration"),
    ]
    if "total_prime_time" in daily.columns:
        aggs.append(F.sum("total_prime_time").alias("total_prime_time"))
    return daily.groupBy("driver_id").agg(*aggs)


def tenure_days(last_date: str, onboard_date: str):
    """Days from onboarding to the last activity; 0 when either is missing."""
    return F.coalesce(days_between(last_date, onboard_date), F.lit(0).cast("bigint"))


def driver_activity_summary(activity: DataFrame, drivers: DataFrame) -> DataFrame:
    """Lifetime summary of each rostered driver with at least one ride."""
    life = driver_lifetime(activity)
    roster = drivers.select("driver_id", F.col("driver_onboard_date").cast("date").alias("driver_onboard_date"))
    return life.join(roster, "driver_id", "inner").select(
        "driver_id",
        "driver_onboard_date",
        "max_accepted_at",
        tenure_days("max_accepted_at", "driver_onboard_date").alias("max_min_day_diff"),
        "active_days",
        "distinct_rides",
    )


def ranked_active_days(daily: DataFrame, date_col: str = "accepted_at") -> DataFrame:
    """Add ``day_date_ranked`` (dense rank of the date, null date last) and ``active_days``.

    ``daily`` holds one row per driver and date, so each window partition is
    one driver's days.
    """
    by_driver = Window.partitionBy("driver_id")
    ordered = by_driver.orderBy(F.col(date_col).asc_nulls_last())
    return daily.withColumn("day_date_ranked", F.dense_rank().over(ordered).cast("bigint")).withColumn(
        "active_days", F.count(date_col).over(by_driver)
    )


def shared_ride_rows(activity: DataFrame) -> DataFrame:
    """(ride_id, driver_id, activity_date) of rides found under two or more drivers.

    A null driver_id counts as a driver of its own.  These rides are the
    only ones that per-driver ride counts count more than once; they are
    rare, and grouping by ride_id reuses the partitioning of the ride
    lifecycle join.
    """
    pairs = activity.select("ride_id", "driver_id", "activity_date").distinct()
    shared = pairs.groupBy("ride_id").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") > 1)
    return pairs.join(shared, "ride_id", "left_semi")


def excess_ride_counts(labelled_shared: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: how many times summing per-driver ride counts over-counts shared rides."""
    per_ride = labelled_shared.groupBy(*group_cols, "ride_id").agg(F.count(F.lit(1)).alias("holders"))
    return per_ride.groupBy(*group_cols).agg(F.sum(F.col("holders") - F.lit(1)).alias("excess"))


def subtract_excess(totals: DataFrame, excess: DataFrame, group_cols: list[str], ride_sum: str, out: str) -> DataFrame:
    """Replace ``ride_sum`` by ``ride_sum`` minus the group's excess, matching null group keys too."""
    renamed = excess
    cond = None
    for c in group_cols:
        renamed = renamed.withColumnRenamed(c, f"_excess_{c}")
    for c in group_cols:
        term = totals[c].eqNullSafe(renamed[f"_excess_{c}"])
        cond = term if cond is None else cond & term
    joined = totals.join(renamed, cond, "left")
    keep = [c for c in totals.columns if c != ride_sum]
    return joined.select(
        *keep, (F.col(ride_sum) - F.coalesce("excess", F.lit(0))).cast("bigint").alias(out)
    )
