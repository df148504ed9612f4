"""Analyses against rows worked out by hand from the fixture tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture_tables import EVENTS, RIDES, fixture_frames, ts
from ridelens.plans import cohorts, revenue
from ridelens.plans import drivers as drivers_plans

ON, OFF = "onboard_date_available", "unknown_onboard_date"


def day(month, number, year=2024):
    return dt.date(year, month, number)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rolling_active_drivers(spark):
    _, rides, events = fixture_frames(spark)
    assert rows(drivers_plans.rolling_active_drivers(rides, events)) == [
        (day(12, 31, 2023), 1, 1, 1),
        (day(1, 1), 1, 2, 2),
        (day(1, 2), 1, 2, 2),
        (day(1, 3), 1, 3, 3),
        (day(1, 4), 0, 3, 3),
        (day(1, 5), 0, 3, 3),
        (day(1, 6), 0, 3, 3),
        (day(1, 7), 1, 2, 3),  # d4 drove eight days ago
        (day(1, 8), 1, 2, 3),
    ]


def test_driver_activity_rhythm(spark):
    _, rides, events = fixture_frames(spark)
    assert rows(drivers_plans.driver_activity_rhythm(rides, events)) == [
        ("d1", 3, 2, day(1, 1), 5),
        ("d2", 2, 1, day(1, 3), 3),  # of equal runs the first
        ("d4", 1, 1, day(12, 31, 2023), 0),
    ]


def test_weekly_cohort_retention_ends_with_the_last_week_of_any_driver(spark):
    nobody = (None, "r10", 10000, 600, 0)
    drivers, rides, events = fixture_frames(
        spark, rides=[*RIDES, nobody], events=[*EVENTS, ("r10", "accepted_at", ts("2024-01-20 12:00:00"))]
    )
    assert rows(cohorts.weekly_cohort_retention(drivers, rides, events)) == [
        (day(1, 1), 0, 3, 2),
        (day(1, 1), 1, 3, 1),
        (day(1, 8), 0, 1, 0),
    ]


def test_monthly_activity(spark):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in revenue.monthly_activity(*fixture_frames(spark)).collect()}
    assert found == {
        (day(12, 1, 2023), OFF): (1, 1, pytest.approx(13.0961), 1),
        (day(1, 1), ON): (2, 5, pytest.approx(13.0961 + 19.64415 + 5 + 400), 5),  # r3 raised to 5, r5 capped, r6 unpriced
        (None, ON): (1, 1, pytest.approx(26.1922), 0),
    }
