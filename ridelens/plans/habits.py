"""Weekdays and hours that drivers habitually combine."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot
from ridelens.session import checkpointed

BLOCK_HOURS = 4
SCHEMA = "slots string, drivers bigint, driver_share double, lift double"


def driver_slots(rides: DataFrame, ride_events: DataFrame, least_rides: int = 10, one_in: int = 10) -> DataFrame:
    """Per driver with enough accepted rides, the slots that hold at least one in ``one_in`` of them.

    A slot is a weekday (1 is Monday) and the first hour of a four-hour block, such as '1-08'.
    """
    driven = rides.where("driver_id is not null").select("driver_id", "ride_id").distinct().join(acceptance_pivot(ride_events), "ride_id")
    block = F.floor(F.hour(ACCEPTED) / BLOCK_HOURS) * BLOCK_HOURS
    slot = F.format_string("%d-%02d", F.weekday(ACCEPTED) + 1, block)
    counts = driven.groupBy("driver_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("rides"))
    per_driver = counts.groupBy("driver_id").agg(F.sum("rides").alias("all"), F.collect_list(F.struct("slot", "rides")).alias("slots"))
    habits = F.filter("slots", lambda s: s["rides"] * one_in >= F.col("all"))
    return per_driver.where(F.col("all") >= least_rides).select("driver_id", F.transform(habits, lambda s: s["slot"]).alias("slots"))


def driver_habits(rides: DataFrame, ride_events: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Every set of slots that at least ``least_share`` of the drivers have as habits together.

    ``lift`` tells how many times as many drivers have them as would if habits were
    independent.  A driver has at most ten habits, so its sets are few.
    """
    drivers = checkpointed(driver_slots(rides, ride_events))
    total, with_habits = drivers.agg(F.count(F.lit(1)), F.count_if(F.size("slots") > 0)).first()
    if not with_habits:
        return rides.sparkSession.createDataFrame([], SCHEMA)
    least = max(1, math.ceil(round(least_share * total, 6)))
    # Half a driver less, so that rounding can't turn a share back into one driver more.
    learner = FPGrowth(itemsCol="slots", minSupport=(least - 0.5) / with_habits, minConfidence=1.0)
    sets = checkpointed(learner.fit(drivers.where(F.size("slots") > 0)).freqItemsets)
    single = {row["items"][0]: row["freq"] / total for row in sets.where(F.size("items") == 1).collect()}  # 42 slots at most
    shares = F.create_map(*(F.lit(x) for pair in single.items() for x in pair))
    expected = F.aggregate("items", F.lit(1.0), lambda product, slot: product * shares[slot])
    share = F.col("freq") / total
    lift = F.when(F.size("items") == 1, 1.0).otherwise(share / expected)
    return sets.select(F.array_join(F.array_sort("items"), ",").alias("slots"), F.col("freq").alias("drivers"), share.alias("driver_share"), lift.alias("lift"))
