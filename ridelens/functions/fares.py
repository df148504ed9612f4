"""Fare expressions.

A ride is priced from its distance (metres), duration (seconds) and surge
(percent).  The subtotal is a base charge, a per-mile and a per-minute
charge and a service fee; surge multiplies the whole subtotal, fee
included; the result is then bounded to a minimum and maximum fare.  No
rounding to cents happens per ride.

Any null input gives a null fare.  The bound is written with ``when`` and
not ``least``/``greatest`` on purpose: those skip nulls and would price an
unknown ride at the minimum fare.

Money is summed exactly: each fare is computed in double precision, cast to
``DECIMAL(20,10)`` and summed as a decimal; totals are rounded to six places
only on output.  That makes totals independent of row order and
partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type each per-ride fare is cast to before summing.
MONEY_TYPE = "decimal(20,10)"
# Decimal places kept in every money total.
MONEY_SCALE = 6


@dataclass(frozen=True)
class Tariff:
    """Pricing parameters.

    The defaults are the service's tariff: 2.00 base, 1.15 per mile,
    0.22 per minute, 1.75 service fee, 0.0006214 miles per metre, fares
    bounded to [5, 400].  ``integer_division`` reproduces databases that
    truncate integer division: surge percent div 100, and summed seconds
    div 60 in minute totals.
    """

    base_charge: float = 2.0
    per_mile: float = 1.15
    per_minute: float = 0.22
    service_fee: float = 1.75
    miles_per_metre: float = 0.0006214
    min_fare: float = 5.0
    max_fare: float = 400.0
    integer_division: bool = False


DEFAULT_TARIFF = Tariff()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_charge(distance: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Per-mile charge of a distance in metres."""
    return F.lit(tariff.per_mile) * _col(distance) * F.lit(tariff.miles_per_metre)


def time_charge(duration: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Per-minute charge of a duration in seconds; fractional minutes count."""
    return F.lit(tariff.per_minute) * _col(duration) / F.lit(60.0)


def subtotal(distance: Column | str, duration: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Base charge + distance charge + time charge + service fee, before surge."""
    return (
        F.lit(tariff.base_charge)
        + distance_charge(distance, tariff)
        + time_charge(duration, tariff)
        + F.lit(tariff.service_fee)
    )


def surge_multiplier(surge_percent: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """1 + percent / 100, or 1 + (percent div 100) under integer division."""
    p = _col(surge_percent)
    if tariff.integer_division:
        return F.lit(1.0) + (p.cast("bigint") / F.lit(100)).cast("bigint").cast("double")
    return F.lit(1.0) + p / F.lit(100.0)


def bounded(x: Column, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Bound a fare to [min_fare, max_fare], keeping null as null."""
    return (
        F.when(x < F.lit(tariff.min_fare), F.lit(tariff.min_fare))
        .when(x > F.lit(tariff.max_fare), F.lit(tariff.max_fare))
        .otherwise(x)
    )


def unbounded_surge_fare(
    distance: Column | str = "ride_distance",
    duration: Column | str = "ride_duration",
    surge_percent: Column | str = "ride_prime_time",
    tariff: Tariff = DEFAULT_TARIFF,
) -> Column:
    """Subtotal times surge multiplier, before the fare bounds."""
    return subtotal(distance, duration, tariff) * surge_multiplier(surge_percent, tariff)


def surge_fare(
    distance: Column | str = "ride_distance",
    duration: Column | str = "ride_duration",
    surge_percent: Column | str = "ride_prime_time",
    tariff: Tariff = DEFAULT_TARIFF,
) -> Column:
    """Fare with surge, bounded; null when any input is null."""
    return bounded(unbounded_surge_fare(distance, duration, surge_percent, tariff), tariff)


def base_fare(
    distance: Column | str = "ride_distance",
    duration: Column | str = "ride_duration",
    tariff: Tariff = DEFAULT_TARIFF,
) -> Column:
    """Fare without surge, bounded; null when distance or duration is null."""
    return bounded(subtotal(distance, duration, tariff), tariff)


def money(x: Column | str) -> Column:
    """A per-ride amount as an exact decimal, ready to be summed."""
    return _col(x).cast(MONEY_TYPE)


def money_total(x: Column | str) -> Column:
    """Aggregate: exact sum of amounts, rounded to six places, as double.

    Null when no amount is present.
    """
    return F.round(F.sum(money(x)), MONEY_SCALE).cast("double")


def round_money(x: Column | str) -> Column:
    """Round an already summed decimal amount to six places, as double."""
    return F.round(_col(x), MONEY_SCALE).cast("double")


def miles(total_metres: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Convert summed metres to miles."""
    return _col(total_metres) * F.lit(tariff.miles_per_metre)


def minutes(total_seconds: Column | str, tariff: Tariff = DEFAULT_TARIFF) -> Column:
    """Convert summed seconds to minutes (truncated under integer division)."""
    s = _col(total_seconds)
    if tariff.integer_division:
        return (s / F.lit(60)).cast("bigint").cast("double")
    return s / F.lit(60.0)
