"""Trips, lifetimes, snapshots and the curated log against brute force in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixture_tables import fixture_frames, ts
from ridelens.operators.activity import driver_day_totals
from ridelens.operators.lifecycle import ride_activity
from ridelens.plans import trips
from ridelens.sources import loaders
from ridelens.sources.tables import load_tables

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def near(x, y):
    return x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def ride_times(tables):
    """Latest pickup and drop-off of every ride that has both in order."""
    latest = defaultdict(dict)
    for ride, event, at in tables.ride_events.where("event in ('picked_up_at', 'dropped_off_at') and timestamp is not null").collect():
        latest[ride][event] = max(at, latest[ride].get(event, at))
    spans = {ride: (t.get("picked_up_at"), t.get("dropped_off_at")) for ride, t in latest.items()}
    return {ride: (a, b) for ride, (a, b) in spans.items() if a and b and a < b}


def most_at_once(spans):
    changes = sorted([(b, -1) for _, b in spans] + [(a, 1) for a, _ in spans])
    now = most = 0
    for _, change in changes:
        now += change
        most = max(most, now)
    return most


def test_hourly_fleet_load(tables, ride_times):
    known = {r.ride_id for r in tables.rides.select("ride_id").distinct().collect()}
    by_hour, pickups = defaultdict(list), defaultdict(int)
    for ride, (start, end) in ride_times.items():
        if ride in known:
            hour = start.replace(minute=0, second=0, microsecond=0)
            pickups[hour] += 1
            while hour < end:
                by_hour[hour].append((max(start, hour), min(end, hour + HOUR)))
                hour += HOUR
    found = {r.hour_start: r for r in trips.hourly_fleet_load(tables.rides, tables.ride_events).collect()}
    assert len(found) == (max(by_hour) - min(by_hour)) // HOUR + 1 and min(found) == min(by_hour)
    for hour, row in found.items():
        spans = by_hour.get(hour, [])
        assert row.pickups == pickups.get(hour, 0) and row.peak_trips == most_at_once(spans)
        assert near(row.mean_trips, sum((b - a).total_seconds() for a, b in spans) / 3600)


def test_overlapping_driver_trips(tables, ride_times):
    driven = defaultdict(set)
    for driver, ride in tables.rides.where("driver_id is not null").select("driver_id", "ride_id").collect():
        if ride in ride_times:
            driven[driver].add(ride_times[ride] + (ride,))
    expected = {}
    for driver, spans in driven.items():
        spans = sorted(spans)
        overlapping = {
            s for i, s in enumerate(spans) for other in spans[max(0, i - 60) : i + 60] if other != s and s[0] < other[1] and other[0] < s[1]
        }
        if overlapping:
            expected[driver] = (len(spans), len(overlapping), most_at_once([s[:2] for s in spans]))
    found = trips.overlapping_driver_trips(tables.rides, tables.ride_events).collect()
    assert {r.driver_id: (r.trips, r.overlapping_trips, r.most_at_once) for r in found} == expected


def test_overlaps_by_hand(spark):
    """Across midnight, one within another, one ending as the next starts, and equal trips."""
    spans = {
        "a": [("r1", "01 23:00", "02 01:00"), ("r2", "02 00:30", "02 02:00")],
        "b": [("r3", "01 10:00", "01 11:00"), ("r4", "01 11:00", "01 12:00")],
        "c": [("r5", "01 10:00", "01 14:00"), ("r6", "01 11:00", "01 12:00"), ("r7", "01 13:00", "01 15:00"), ("r8", "03 10:00", "03 11:00")],
        "d": [("r9", "01 10:00", "01 10:30"), ("r10", "01 10:00", "01 10:30"), ("r11", "01 10:00", "01 10:30")],
    }
    at = lambda text: ts(f"2024-01-{text}:00")
    rides = [(driver, ride, 1, 1, 0) for driver, found in spans.items() for ride, _, _ in found]
    events = [e for found in spans.values() for r, a, b in found for e in ((r, "picked_up_at", at(a)), (r, "dropped_off_at", at(b)))]
    _, rides, events = fixture_frames(spark, rides=rides, events=events)
    assert sorted(map(tuple, trips.overlapping_driver_trips(rides, events).collect())) == [
        ("a", 2, 2, 2, 1800.0, at("02 00:30")),
        ("c", 4, 3, 2, 7200.0, at("01 11:00")),
        ("d", 3, 3, 3, 1800.0, at("01 10:00")),
    ]


@pytest.fixture(scope="module")
def known_days(tables):
    """Per driver: rides and revenue by activity date; and the first and last date of the log."""
    activity = ride_activity(tables.rides, tables.ride_events).where("driver_id is not null and activity_date is not null")
    days = defaultdict(dict)
    for row in driver_day_totals(activity).collect():
        days[row.driver_id][row.activity_date] = (row.distinct_rides, row.revenue_exact)
    dates = tables.ride_events.where("event = 'accepted_at'").agg(F.min("timestamp"), F.max("timestamp")).first()
    return days, dates[0].date(), dates[1].date()


def test_curated_log(spark, tmp_path):
    at = ts("2024-01-01 08:00:00")
    log = [
        ("r1", "accepted_at", at),
        ("r1", " ACCEPTED_AT\t\n", at),
        ("r1", "Cancelled_At", at),
        ("r1", None, at),
        ("r1", " \r\n", at),
        ("r1", None, None),
        ("gone", "accepted_at", at),
        ("R1", "accepted_at", at),
    ]
    _, rides, events = fixture_frames(spark, events=log)
    found = loaders.curate_ride_events(rides, events, f"{tmp_path}/curated", f"{tmp_path}/quarantine")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("r1", "accepted_at", at, 2, None),
            ("r1", "cancelled_at", at, 1, None),
            ("r1", None, at, 2, "no name"),
            ("r1", None, None, 1, "no time"),
            ("gone", "accepted_at", at, 1, "unknown ride"),
            ("R1", "accepted_at", at, 1, "unknown ride"),
        ],
        key=str,
    )
    assert spark.read.parquet(f"{tmp_path}/curated/*").count() == 2
    assert spark.read.parquet(f"{tmp_path}/quarantine/*").where("problem is null").isEmpty()


def test_repeated_log_rows_are_counted(spark):
    at = ts("2024-01-01 08:00:00")
    log = [("r1", "accepted_at", at)] * 3 + [("r1", None, None)] * 2 + [("r1", "accepted_at", None), ("gone", "", at), ("gone", None, at)]
    _, rides, events = fixture_frames(spark, events=log)
    judged = loaders.judged_events(rides.union(rides), events)
    assert sorted(map(tuple, judged.collect()), key=str) == sorted(
        [
            ("r1", "accepted_at", at, 3, None),
            ("r1", None, None, 2, "no time"),
            ("r1", "accepted_at", None, 1, "no time"),
            ("gone", None, at, 2, "no name"),
        ],
        key=str,
    )


def test_log_is_shuffled_once_to_be_curated(spark):
    _, rides, events = fixture_frames(spark)
    plan = loaders.judged_events(rides, events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for the log, one for the ride ids
    assert plan.count("HashAggregate") == 2  # of the ride ids alone
