"""Distinct drivers over any periods, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date, week_start
from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot

#: Summaries are exact up to 2 ** 14 drivers; beyond, a count is off by less than 1% of all drivers in two of three cases.
PRECISION = 14


def daily_summaries(rides: DataFrame, ride_events: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One row per activity date with a theta sketch of the drivers active on it, 128 KB at most.

    Summaries of any dates can be united and intersected; uniting a date twice
    changes nothing.
    """
    active = rides.where("driver_id is not null").select("driver_id", "ride_id").join(acceptance_pivot(ride_events), "ride_id")
    return active.groupBy(to_date(ACCEPTED).alias("activity_date")).agg(F.theta_sketch_agg("driver_id", precision).alias("drivers"))


def weekly_reach(summaries: DataFrame, precision: int = PRECISION) -> DataFrame:
    """How many distinct drivers each two weeks reach together and share, from daily summaries alone.

    Every week is paired with itself, too.  Both counts are estimates.
    """
    weeks = summaries.groupBy(week_start("activity_date").alias("week")).agg(F.theta_union_agg("drivers", precision).alias("drivers"))
    first, second = (weeks.select(F.col("week").alias(f"{n}_week"), F.col("drivers").alias(n)) for n in ("first", "second"))
    pairs = first.join(F.broadcast(second), F.col("first_week") <= F.col("second_week"))  # one row per week of the log
    return pairs.select(
        "first_week",
        "second_week",
        F.theta_sketch_estimate(F.theta_union("first", "second", precision)).alias("either_drivers"),
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).alias("both_drivers"),
    )
