"""Tables that are merged with the log batch by batch: ride milestones and driver-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, money, round_money
from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot, milestone_pivot
from ridelens.operators.pricing import distinct_ride_keys, price_rides
from ridelens.streaming.follow import FollowedLog


def upsert_ride_lifecycle(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000) -> DataFrame:
    """Merge what is new in the log into the ride milestone table under ``root``; returns the current table."""
    log = FollowedLog(spark, source, root, files_per_batch)
    return log.keep(milestone_pivot(log.events()), ["ride_id"])


def driver_day_changes(
    rides: DataFrame, accepted: DataFrame, before: DataFrame, keep_surge: bool, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """What new acceptances change per driver and date: rides, fares and revenue to be added.

    ``accepted`` holds the latest acceptance of rides that have a new one, ``before`` those known
    until then.  A ride counts on the date of its latest acceptance.  Only rides
    that get a date or move to another are looked up and priced: they are added
    on the new date and taken off the old one.
    """
    known = before.join(accepted.select("ride_id"), "ride_id", "left_semi").groupBy("ride_id").agg(to_date(F.max(ACCEPTED)).alias("old_date"))
    moved = (
        accepted.select("ride_id", to_date(ACCEPTED).alias("new_date"))
        .join(known, "ride_id", "left")
        .where("old_date is null or new_date > old_date")
    )
    priced = price_rides(rides.where("driver_id is not null"), True, tariff).select(*distinct_ride_keys(keep_surge))
    totals = (
        priced.join(moved, "ride_id")
        .distinct()
        .groupBy("ride_id", "driver_id", "old_date", "new_date")
        .agg(F.count("ride_cost").alias("priced"), F.sum(money("ride_cost")).alias("revenue"))
    )
    change = lambda date, sign: F.struct(F.col(date).alias("activity_date"), F.lit(sign).alias("sign"))
    signed = lambda value: F.when(F.col("change.sign") > 0, value).otherwise(-value)
    return (
        totals.select("*", F.explode(F.array(change("new_date", 1), change("old_date", -1))).alias("change"))
        .where("change.activity_date is not null")
        .groupBy("driver_id", "change.activity_date")
        .agg(
            F.sum("change.sign").alias("rides"),
            F.sum(signed(F.col("priced"))).alias("priced"),
            F.sum(signed(F.col("revenue"))).cast("decimal(38,10)").alias("revenue"),
        )
    )


def follow_driver_days(log: FollowedLog, rides: DataFrame, keep_surge: bool, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Rides and revenue per driver and activity date, kept current with the log; dates that all rides have left are absent."""
    accepted = acceptance_pivot(log.events())
    nothing = rides.sparkSession.createDataFrame([], accepted.schema)
    days = driver_day_changes(rides, nothing, nothing, keep_surge, tariff).schema

    def merge(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        before = log.changes("accepted", accepted.schema).where(F.col("batch") < batch).drop("batch")
        log.append(driver_day_changes(rides, rows, before, keep_surge, tariff), "driver_days", batch)
        log.append(rows, "accepted", batch)
        rows.unpersist()

    log.run(accepted, merge)
    # A repeated batch makes the same changes, which count once.
    changes = log.changes("driver_days", days).dropDuplicates(["driver_id", "activity_date", "batch"])
    revenue = F.when(F.sum("priced") > 0, round_money(F.sum("revenue"))).alias("revenue")
    totals = changes.groupBy("driver_id", "activity_date").agg(F.sum("rides").alias("rides"), revenue)
    return totals.where("rides > 0")


def upsert_driver_daily_rollup(
    spark: SparkSession, rides: DataFrame, source: str, root: str, tariff: Tariff = DEFAULT_TARIFF, files_per_batch: int = 1000
) -> DataFrame:
    """Keep per-driver daily rides and fare current with what is new in the log; returns the current table."""
    log = FollowedLog(spark, source, root, files_per_batch)
    return follow_driver_days(log, rides, keep_surge=False, tariff=tariff).toDF("driver_id", "accepted_at", "total_rides", "total_cost")
