"""Trips that took unusually long or short for their distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.bands import quantile_band
from ridelens.session import checkpointed


def trip_outliers(rides: DataFrame, share: float = 0.01, most_bands: int = 100, trips_per_band: int = 500) -> DataFrame:
    """Trips beyond the usual duration for their distance, with its bounds.

    Of the trips of any distance, a ``share`` is shorter than ``shortest_s`` and a ``share`` longer than
    ``longest_s``.  Trips are cut by distance into up to ``most_bands`` equal bands.  In each,
    the bounds are quantiles of the seconds per metre times the distance, so they
    also grow within the wide bands of rare distances.
    """
    trips = checkpointed(
        rides.where("ride_distance > 0 and ride_duration > 0").select("driver_id", "ride_id", "ride_distance", "ride_duration").distinct()
    )
    bands = max(1, min(most_bands, trips.count() // trips_per_band))
    banded = quantile_band(trips, "ride_distance", bands)
    pace = F.col("ride_duration") / F.col("ride_distance")
    usual = banded.groupBy("band").agg(F.percentile_approx(pace, [share, 1 - share], 10000).alias("pace"))
    bound = lambda i: F.col("pace")[i] * F.col("ride_distance")
    problem = F.when(F.col("ride_duration") > F.col("longest_s"), "too long").when(F.col("ride_duration") < F.col("shortest_s"), "too short")
    return (
        banded.join(F.broadcast(usual), "band")  # at most most_bands rows
        .select(*trips.columns, bound(0).alias("shortest_s"), bound(1).alias("longest_s"))
        .withColumn("problem", problem)
        .where("problem is not null")
    )
