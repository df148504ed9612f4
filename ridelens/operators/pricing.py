"""Ride pricing and ride deduplication.

A rides table may carry exact repeat rows (one ride exported twice) and
corrected re-exports (the same ride_id with other values).  Reports count a
ride once per distinct version and sum each version's fare, so rows collapse
only when every priced attribute is equal -- never on ride_id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, base_fare, surge_fare

RIDE_COLUMNS = ("driver_id", "ride_id", "ride_distance", "ride_duration", "ride_prime_time")


def price_rides(rides: DataFrame, surge: bool = True, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Every rides row, repeats included, plus ``ride_cost``.

    With ``surge`` the fare is multiplied by the surge factor before the
    bounds; without it surge is ignored, so a null surge prices normally.
    """
    cost = surge_fare(tariff=tariff) if surge else base_fare(tariff=tariff)
    return rides.select(*RIDE_COLUMNS, cost.alias("ride_cost"))


def distinct_ride_keys(keep_surge: bool) -> list[str]:
    """Columns whose equality makes two priced rides rows one ride version.

    Without ``keep_surge`` the surge percent is dropped and rows equal in
    driver, ride, distance, duration and fare collapse; with it all five
    input columns must match.
    """
    keys = ["driver_id", "ride_id", "ride_distance", "ride_duration"]
    if keep_surge:
        keys.append("ride_prime_time")
    keys.append("ride_cost")
    return keys


def distinct_rides(
    rides: DataFrame,
    surge: bool = True,
    keep_surge: bool = True,
    tariff: Tariff = DEFAULT_TARIFF,
) -> DataFrame:
    """Priced, distinct ride versions (see :func:`distinct_ride_keys`)."""
    return price_rides(rides, surge, tariff).select(*distinct_ride_keys(keep_surge)).distinct()


def ride_versions(rides: DataFrame) -> DataFrame:
    """Distinct rides rows (all five columns) with ``versions``: distinct rows per ride_id."""
    rows = rides.select(*RIDE_COLUMNS).distinct()
    # An aggregate joined back, not a window: partial aggregation and the
    # skew-aware join keep a ride_id with very many versions off one task.
    counts = rows.groupBy("ride_id").agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(counts, "ride_id").select(*RIDE_COLUMNS, "versions")
