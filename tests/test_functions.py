"""Column expressions: fares, bands and date differences, including their edges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelens.functions.bands import active_days_cohort, eligibility_band, onboard_age_band
from ridelens.functions.fares import Tariff, base_fare, minutes, surge_fare
from ridelens.operators.roster import RosterNotUnique, require_unique_roster
from ridelens.sources.tables import DRIVERS_SCHEMA


def one(spark, expr, schema="x bigint", rows=((1,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "distance, duration, surge, expected",
    [
        (100, 60, 50, 6.0621915),  # surge is applied before the minimum fare
        (-10000, 600, 0, 5.0),  # negative distances are priced, then bounded
        (10000, 600, None, None),  # unknown surge: no fare
        (600000, 18000, 0, 400.0),
        (10000, 600, 0, 13.0961),
    ],
)
def test_surge_fare(spark, distance, duration, surge, expected):
    schema = "ride_distance bigint, ride_duration bigint, ride_prime_time bigint"
    got = one(spark, surge_fare(), schema, [(distance, duration, surge)])
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=1e-12)


def test_base_fare_ignores_surge(spark):
    schema = "ride_distance bigint, ride_duration bigint, ride_prime_time bigint"
    assert math.isclose(one(spark, base_fare(), schema, [(10000, 600, None)]), 13.0961, rel_tol=1e-12)


def test_integer_division_tariff(spark):
    schema = "ride_distance bigint, ride_duration bigint, ride_prime_time bigint"
    tariff = Tariff(integer_division=True)
    assert math.isclose(one(spark, surge_fare(tariff=tariff), schema, [(10000, 600, 75)]), 13.0961, rel_tol=1e-12)
    assert math.isclose(one(spark, surge_fare(tariff=tariff), schema, [(10000, 600, 150)]), 26.1922, rel_tol=1e-12)
    assert one(spark, minutes(F.col("x"), tariff), "x bigint", [(18090,)]) == 301.0


@pytest.mark.parametrize(
    "days, band", [(-1, None), (0, None), (1, 0), (10, 0), (11, 10), (80, 70), (81, 80), (500, 80), (None, None)]
)
def test_eligibility_band(spark, days, band):
    assert one(spark, eligibility_band("x"), rows=[(days,)]) == band


@pytest.mark.parametrize(
    "days, label",
    [
        (-5, "onboarded in 10 days"),
        (10, "onboarded in 10 days"),
        (11, "onboarded in 10 - 20 days"),
        (20, "onboarded in 10 - 20 days"),
        (21, "onboarded in 20 - 30 days"),
        (31, "onboarded in 30 - 40 days"),
        (40, "onboarded in 30 - 40 days"),
        (41, "onboarded more than 41 days ago"),
        (None, "Unknown"),
    ],
)
def test_onboard_age_band(spark, days, label):
    assert one(spark, onboard_age_band("x"), rows=[(days,)]) == label


@pytest.mark.parametrize(
    "days, label",
    [
        (0, "less or equal to 7 active days"),
        (7, "less or equal to 7 active days"),
        (8, "between 7 - 15 active days"),
        (15, "between 7 - 15 active days"),
        (16, "between 16 - 25 active days"),
        (26, "between 26 - 35 active days"),
        (35, "between 26 - 35 active days"),
        (36, "more than 35 days active"),
    ],
)
def test_active_days_cohort(spark, days, label):
    assert one(spark, active_days_cohort("x"), rows=[(days,)]) == label


def test_repeated_roster_id_fails(spark):
    import datetime as dt

    roster = spark.createDataFrame([("d1", dt.datetime(2024, 1, 1)), ("d1", None)], DRIVERS_SCHEMA)
    with pytest.raises(RosterNotUnique):
        require_unique_roster(roster)
