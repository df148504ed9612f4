"""Forecasts and driver segments: known values against plain Python, forecasts against the average."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from fixture_tables import fixture_frames
from ridelens.plans import segments
from ridelens.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def accepted(tables):
    """Date of the latest acceptance of each ride, and the first and last date of any."""
    rows = tables.ride_events.where("event = 'accepted_at' and timestamp is not null").select("ride_id", "timestamp").collect()
    latest = {}
    for ride, at in rows:
        latest[ride] = max(at, latest.get(ride, at))
    return {ride: at.date() for ride, at in latest.items()}, min(r[1] for r in rows).date(), max(r[1] for r in rows).date()


def fare(metres, seconds, surge):
    if None in (metres, seconds, surge):
        return 0
    return min(max((2 + 1.15 * metres * 0.0006214 + 0.22 * seconds / 60 + 1.75) * (1 + surge / 100), 5), 400)


def test_driver_segments(tables, accepted):
    dates = accepted[0]
    driven = defaultdict(list)
    for driver, ride, _, _, surge in set(map(tuple, tables.rides.collect())):
        if driver is not None and ride in dates:
            driven[driver].append((dates[ride], ride, surge or 0))
    found = {r.driver_id: r for r in segments.driver_segments(tables.rides, tables.ride_events).collect()}
    assert found.keys() == driven.keys()
    for driver, rides in driven.items():
        days = {date for date, _, _ in rides}
        assert tuple(found[driver])[1:5] == pytest.approx((
            len(days) / ((max(days) - min(days)).days + 1),
            len({ride for _, ride, _ in rides}) / len(days),
            sum(surge > 0 for *_, surge in rides) / len(rides),
            sum(date.weekday() >= 5 for date, *_ in rides) / len(rides),
        ))
    measures = np.array([tuple(r)[1:5] for r in found.values()])
    segment = np.array([r.segment for r in found.values()])
    means = [measures[segment == s, 1].mean() for s in range(1, 6)]
    assert set(segment) == {1, 2, 3, 4, 5} and means == sorted(means, reverse=True)
    measures[:, 1] = np.log(measures[:, 1])
    scaled = (measures - measures.mean(axis=0)) / measures.std(axis=0)
    centres = np.array([scaled[segment == s].mean(axis=0) for s in range(1, 6)])
    nearest = ((scaled[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == segment).mean() >= 0.99


def test_segments_of_few_drivers(spark):
    """As many segments as drivers differ, down to none."""
    _, rides, events = fixture_frames(spark)
    assert segments.driver_segments(rides, events.limit(0)).collect() == []
    few = {r.driver_id: r.segment for r in segments.driver_segments(rides, events).collect()}
    assert sorted(few) == ["d1", "d2", "d4"] and set(few.values()) == {1, 2, 3}
    alike = segments.driver_segments(rides.where("ride_id = 'r7'"), events).collect()
    assert [r.segment for r in alike] == [1]
