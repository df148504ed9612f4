"""Dates on which daily demand or revenue shifted to a new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import to_date
from ridelens.functions.fares import money
from ridelens.operators.lifecycle import milestone_pivot, ride_activity

SCHEMA = "metric string, starts_on date, ends_on date, daily_mean double, change double"


def daily_requests(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Rides by the date of their latest request."""
    times = milestone_pivot(ride_events.where("event = 'requested_at'"), ("requested_at",)).where("requested_at is not null")
    requested = times.join(rides.select("ride_id").distinct(), "ride_id", "left_semi")
    return requested.groupBy(to_date("requested_at").alias("date")).agg(F.count(F.lit(1)).cast("double").alias("value"))


def daily_revenue(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Fares by activity date."""
    priced = ride_activity(rides, ride_events).where("activity_date is not null and ride_cost is not null")
    return priced.groupBy(F.col("activity_date").alias("date")).agg(F.sum(money("ride_cost")).cast("double").alias("value"))


def level_segments(values: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> list[tuple[int, int]]:
    """Cut a series into segments (first, end) around steady levels, at the lowest possible cost.

    The cost is the squared distance of all values from their segment's mean, plus,
    per segment, ``penalty`` times the series' noise (half the mean squared change
    from day to day) times the logarithm of its length.  Of equally good cuts
    the one with fewest segments is taken.  All cuts are compared, which takes the
    square of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)] if n else []
    per_segment = penalty * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    equal = 1e-9 * max(squares[-1], 1e-300)
    best, parts, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        cost = best[first] + np.maximum(spread, 0) + per_segment
        if not np.isfinite(cost.min()):
            continue
        good = first[cost <= cost.min() + equal]
        cut[end] = good[parts[good].argmin()]
        best[end], parts[end] = cost[cut[end]], parts[cut[end]] + 1
    segments, end = [], n
    while end:
        segments.append((int(cut[end]), end))
        end = int(cut[end])
    return segments[::-1]


def _changes(metric: str, daily: DataFrame) -> Iterator[tuple]:
    """Segments of one metric; its first and last date are left out, as they may be incomplete."""
    found = {row["date"]: row["value"] for row in daily.collect()}  # one row per date of the log
    if not found:
        return
    start, days = min(found) + dt.timedelta(1), (max(found) - min(found)).days - 1
    values = np.array([found.get(start + dt.timedelta(d), 0.0) for d in range(days)])
    before = None
    for first, end in level_segments(values):
        mean = float(values[first:end].mean())
        yield metric, start + dt.timedelta(first), start + dt.timedelta(end - 1), mean, None if before is None else mean - before
        before = mean


def metric_change_points(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """One row per metric and period with a steady level: its days, daily mean and change from the period before."""
    rows = [*_changes("requests", daily_requests(rides, ride_events)), *_changes("revenue", daily_revenue(rides, ride_events))]
    return rides.sparkSession.createDataFrame(rows, SCHEMA)
