"""Segments of drivers who drive alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import days_between
from ridelens.operators.lifecycle import ride_activity
from ridelens.session import checkpointed

MEASURES = ["active_share", "rides_per_day", "surge_share", "weekend_share"]


def driving_measures(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per driver: how regularly, how much per active day, and which part at surge and at weekends."""
    activity = ride_activity(rides.where("driver_id is not null"), ride_events).where("activity_date is not null")
    days = activity.groupBy("driver_id", "activity_date").agg(
        F.countDistinct("ride_id").alias("rides"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ride_prime_time") > 0).alias("surged"),
    )
    span = days_between(F.max("activity_date"), F.min("activity_date")) + 1
    at_weekend = F.when(F.weekday("activity_date") >= 5, F.col("rows")).otherwise(0)
    return days.groupBy("driver_id").agg(
        (F.count(F.lit(1)) / span).alias("active_share"),
        (F.sum("rides") / F.count(F.lit(1))).alias("rides_per_day"),
        (F.sum("surged") / F.sum("rows")).alias("surge_share"),
        (F.sum(at_weekend) / F.sum("rows")).alias("weekend_share"),
    )


def driver_segments(rides: DataFrame, ride_events: DataFrame, k: int = 5, attempts: int = 3) -> DataFrame:
    """Divide the drivers into ``k`` segments, numbered from the one with the most rides per active day.

    k-means over the four measures, standardised, rides per day as their
    logarithm.  Drivers with equal measures count as one weighted point, so the
    starting centres always differ; the tightest of some attempts is taken.
    Fewer than ``k`` different drivers make fewer segments.
    """
    drivers = checkpointed(driving_measures(rides, ride_events))
    value = {m: F.log(m) if m == "rides_per_day" else F.col(m) for m in MEASURES}
    stats = drivers.agg(*(f(value[m]).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.min, F.max, F.avg, F.stddev_pop))).first()
    if stats[0] is None:
        return drivers.withColumn("segment", F.lit(None).cast("int"))

    def standardised(m: str):
        if stats[f"min_{m}"] == stats[f"max_{m}"]:
            return F.lit(0.0)
        return (value[m] - stats[f"avg_{m}"]) / stats[f"stddev_pop_{m}"]

    scaled = [f"scaled_{m}" for m in MEASURES]
    vectors = VectorAssembler(inputCols=scaled, outputCol="features")
    placed = vectors.transform(drivers.select("*", *(standardised(m).alias(c) for m, c in zip(MEASURES, scaled))))
    points = placed.groupBy(*scaled).agg(F.count(F.lit(1)).cast("double").alias("drivers")).sortWithinPartitions(*scaled)
    points = checkpointed(vectors.transform(points))
    k = min(k, points.count())
    if k == 1:
        return drivers.withColumn("segment", F.lit(1))
    fits = [
        KMeans(k=k, initMode="random", weightCol="drivers", maxIter=300, tol=1e-6, seed=seed).fit(points) for seed in range(attempts)
    ]
    best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))

    found = best.transform(placed).select("driver_id", *MEASURES, "prediction")
    busiest_first = Window.orderBy(F.desc("mean"), "prediction")  # over one row per segment
    numbers = found.groupBy("prediction").agg(F.avg("rides_per_day").alias("mean"))
    numbers = numbers.select("prediction", F.row_number().over(busiest_first).alias("segment"))
    return found.join(F.broadcast(numbers), "prediction").select("driver_id", *MEASURES, "segment")
