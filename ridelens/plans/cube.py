"""Activity by week, roster status and surge with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import week_start
from ridelens.functions.fares import money, round_money
from ridelens.operators.lifecycle import ride_activity
from ridelens.operators.roster import OFF_ROSTER, ON_ROSTER, attach_roster
from ridelens.session import checkpointed

DIMENSIONS = ["weekly", "onboard_data_flag", "ride_prime_time"]


def driver_totals(days: DataFrame) -> DataFrame:
    """Drivers, driver-days and revenue of the cube, from one row per driver, date and combination.

    A driver has one roster status and a date one week, so a driver recurs only
    in totals over the week or the surge, and a driver-day only in those over the
    surge.  Each is marked on its first row in every such total.  The marks add up, so
    they are summed per combination before the few sums are cubed.  A task sorts the
    rows of whole drivers; a busy one has no more of them than dates and surge levels.
    """

    def first(*keys: str, then: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("driver_id", *keys).orderBy(*then)) == 1).cast("int")

    driver, day = F.col("driver_id").isNotNull(), F.col("activity_date").isNotNull()
    marks = {
        "driver": (driver, first(then=["weekly", "activity_date", "ride_prime_time"])),
        "driver_week": (driver, first("weekly", then=["activity_date", "ride_prime_time"])),
        "day": (driver & day, first("weekly", "activity_date", then=["ride_prime_time"])),
        "driver_surge": (driver, first("ride_prime_time", then=["weekly", "activity_date"])),
        "driver_week_surge": (driver, first("ride_prime_time", "weekly", then=["activity_date"])),
        "day_surge": (driver & day, F.lit(1)),
    }
    marked = days.repartition("driver_id").select(*DIMENSIONS, "revenue", *(F.when(*mark).otherwise(0).alias(name) for name, mark in marks.items()))
    sums = marked.groupBy(*DIMENSIONS).agg(F.sum("revenue").alias("revenue"), *(F.sum(name).alias(name) for name in marks))
    all_weeks, all_surges = F.grouping("weekly") == 1, F.grouping("ride_prime_time") == 1
    return sums.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.when(all_weeks & all_surges, F.sum("driver"))
        .when(all_weeks, F.sum("driver_surge"))
        .when(all_surges, F.sum("driver_week"))
        .otherwise(F.sum("driver_week_surge"))
        .alias("drivers"),
        F.when(all_surges, F.sum("day")).otherwise(F.sum("day_surge")).alias("driver_days"),
        round_money(F.sum("revenue")).alias("revenue"),
    )


def activity_cube(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Drivers, rides, driver-days and revenue for every combination of the dimensions and all of their subtotals.

    ``totalled`` tells which dimensions a row totals over: 4 for the week, 2 for the
    roster status, 1 for the surge; others that are null hold the rides without a value.

    Distinct counts don't add up over a cube, and expanding every ride into eight
    rows would shuffle eight times the data.  Drivers are therefore counted on their
    days (see :func:`driver_totals`).  Rides are counted by what their versions
    cover: nearly all cover one combination, so a few distinct patterns stand for
    all rides, and only these are expanded.
    """
    activity = attach_roster(ride_activity(rides, ride_events), drivers).withColumn("weekly", week_start("activity_date"))
    cells = checkpointed(activity.select("ride_id", "driver_id", "activity_date", *DIMENSIONS, "ride_cost"))
    days = cells.groupBy("driver_id", "activity_date", *DIMENSIONS).agg(F.sum(money("ride_cost")).alias("revenue"))
    per_cell = driver_totals(days)
    on_roster = (F.col("onboard_data_flag") == ON_ROSTER).alias("on_roster")  # shorter than the text, which each ride would hold
    patterns = (
        cells.groupBy("ride_id", "weekly")
        .agg(F.sort_array(F.collect_set(F.struct(on_roster, "ride_prime_time"))).alias("covers"))
        .groupBy("weekly", "covers")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    total = lambda keep, value: value if keep else F.lit(None)
    subtotals = F.flatten(
        F.array(
            *(
                F.array_distinct(
                    F.transform(
                        "covers",
                        lambda cell: F.struct(
                            total(flag, F.when(cell["on_roster"], ON_ROSTER).otherwise(OFF_ROSTER)).cast("string").alias("flag"),
                            total(surge, cell["ride_prime_time"]).cast("bigint").alias("surge"),
                            F.lit(2 * (not flag) + (not surge)).alias("totalled"),
                        ),
                    )
                )
                for flag, surge in product((True, False), repeat=2)
            )
        )
    )
    counted = patterns.select("weekly", "rides", F.explode(subtotals).alias("cell"))
    week = lambda value, over: F.struct(value.alias("weekly"), F.lit(over).alias("over"))
    weeks = F.explode(F.array(week(F.col("weekly"), 0), week(F.lit(None).cast("date"), 4)))
    per_pattern = (
        counted.select("rides", "cell", weeks.alias("week"))
        .groupBy(
            F.col("week.weekly").alias("week_"),
            F.col("cell.flag").alias("flag_"),
            F.col("cell.surge").alias("surge_"),
            (F.col("week.over") + F.col("cell.totalled")).alias("totalled_"),
        )
        .agg(F.sum("rides").alias("rides"))
    )
    same = F.lit(True)
    for left, right in zip([*DIMENSIONS, "totalled"], ["week_", "flag_", "surge_", "totalled_"]):
        same = same & F.col(left).eqNullSafe(F.col(right))
    return per_cell.join(per_pattern, same).select(*DIMENSIONS, "totalled", "drivers", "rides", "driver_days", "revenue")
