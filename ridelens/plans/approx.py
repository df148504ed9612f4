"""Approximate weekly dashboards: sketch-based distinct counts and quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches across tasks, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import seconds_between, to_date, week_start
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff
from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot, milestone_pivot, ride_activity

# Relative standard deviation of the distinct-count sketches: 1.5% keeps
# estimates within 5% of the exact count with more than three sigma to spare.
DISTINCT_RSD = 0.015
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_weekly_active_drivers(rides: DataFrame, ride_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate weekly distinct drivers, rides and driver-days."""
    dated = (
        rides.filter(F.col("driver_id").isNotNull())
        .select("driver_id", "ride_id")
        .join(acceptance_pivot(ride_events), "ride_id", "inner")
        .withColumn("activity_date", to_date(ACCEPTED))
    )
    return dated.groupBy(week_start("activity_date").alias("weekly")).agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
        F.approx_count_distinct("ride_id", rsd).alias("rides"),
        F.approx_count_distinct(F.concat_ws("|", "driver_id", F.col("activity_date").cast("string")), rsd).alias(
            "driver_days"
        ),
    )


def approx_weekly_fare_quantiles(
    rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Weekly exact fare count and approximate median, 90th and 99th percentile fare."""
    act = ride_activity(rides, ride_events, tariff=tariff).filter(
        F.col("activity_date").isNotNull() & F.col("ride_cost").isNotNull()
    )
    q = F.percentile_approx("ride_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        act.groupBy(week_start("activity_date").alias("weekly"))
        .agg(F.count(F.lit(1)).alias("fares"), q.alias("q"))
        .select("weekly", "fares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_accept_wait_quantiles(rides: DataFrame, ride_events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Weekly count of request-to-acceptance waits with approximate median and 90th percentile."""
    names = ("requested_at", ACCEPTED)
    # Rides without a request are dropped, so only the two names need reading.
    wide = milestone_pivot(ride_events.filter(F.col("event").isin(*names)), names).join(
        rides.select("ride_id").distinct(), "ride_id", "left_semi"
    )
    waits = wide.filter(F.col("requested_at").isNotNull() & F.col(ACCEPTED).isNotNull()).select(
        week_start(to_date("requested_at")).alias("request_week"),
        seconds_between(ACCEPTED, "requested_at").alias("wait"),
    )
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return (
        waits.groupBy("request_week")
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
        .select("request_week", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


__all__ = ["approx_accept_wait_quantiles", "approx_weekly_active_drivers", "approx_weekly_fare_quantiles"]
