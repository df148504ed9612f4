"""Analyses without a plain SQL statement, checked by brute force in Python or by their promises."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from fixture_tables import fixture_frames
from ridelens.operators.lifecycle import ride_activity
from ridelens.plans import approx, groups
from ridelens.sources.tables import RIDES_SCHEMA, load_tables


def components(pairs):
    """Union-find over drivers sharing a ride id."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ride = {}
    for driver, ride in pairs:
        if driver is not None:
            by_ride.setdefault(ride, set()).add(driver)
    for drivers in by_ride.values():
        first, *rest = sorted(drivers)
        for other in rest:
            parent[find(other)] = find(first)
    groups_ = {}
    for drivers in by_ride.values():
        if len(drivers) > 1:
            for x in drivers:
                groups_.setdefault(find(x), set()).add(x)
    shared = {}
    for ride, drivers in by_ride.items():
        if len(drivers) > 1:
            for x in drivers:
                shared.setdefault(x, set()).add(ride)
    out = {}
    for members in groups_.values():
        gid = min(members)
        for x in members:
            out[x] = (gid, len(members), len(shared.get(x, ())))
    return out


def test_shared_ride_driver_groups_on_made_up_chain(spark):
    # Made-up rides: a-b share r1, b-c share r2 (a chain), d-e share r3, f drives alone; r4 has a null driver.
    rows = [
        ("a", "r1", 1, 1, 0), ("b", "r1", 2, 1, 0), ("b", "r2", 1, 1, 0), ("c", "r2", 1, 1, 0),
        ("c", "r2", 1, 1, 0), ("d", "r3", 1, 1, 0), ("e", "r3", 1, 1, 0), ("f", "r5", 1, 1, 0),
        (None, "r4", 1, 1, 0), ("f", "r4", 1, 1, 0),
    ]
    rides = spark.createDataFrame(rows, RIDES_SCHEMA)
    got = {r.driver_id: (r.group_id, r.group_size, r.shared_rides) for r in groups.shared_ride_driver_groups(rides).collect()}
    assert got == components([(r[0], r[1]) for r in rows])
    assert got["c"] == ("a", 3, 1)


def test_shared_ride_driver_groups_on_long_made_up_chain(spark):
    # Made-up rides: driver i and driver i + 1 share ride i, a chain of 150
    # drivers whose smallest id sits at one end, plus a separate pair.
    rows = [(f"d{i:03d}", f"c{i:03d}", 1, 1, 0) for i in range(149)]
    rows += [(f"d{i + 1:03d}", f"c{i:03d}", 1, 1, 0) for i in range(149)]
    rows += [("x1", "p1", 1, 1, 0), ("x2", "p1", 1, 1, 0)]
    rides = spark.createDataFrame(rows, RIDES_SCHEMA).repartition(4)
    got = {r.driver_id: (r.group_id, r.group_size, r.shared_rides) for r in groups.shared_ride_driver_groups(rides).collect()}
    assert got == components([(r[0], r[1]) for r in rows])
    assert got["d149"] == ("d000", 150, 1)


def test_size_estimates_do_not_grow_with_the_rounds_of_driver_groups(spark, capsys):
    # Made-up links: a chain of 150 drivers.
    groups.connected_components(spark.range(149).selectExpr("id as a", "id + 1 as b")).explain("cost")
    assert re.findall(r"sizeInBytes=(\S+ \w+)", capsys.readouterr().out) == ["8.0 EiB"]


def test_shared_ride_driver_groups_on_odd_tables(spark, odd):
    t = load_tables(spark, odd)
    got = {r.driver_id: (r.group_id, r.group_size, r.shared_rides) for r in groups.shared_ride_driver_groups(t.rides).collect()}
    pairs = [(r.driver_id, r.ride_id) for r in t.rides.select("driver_id", "ride_id").distinct().collect()]
    assert got == components(pairs)


def test_approx_weekly_active_drivers_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r.weekly: r for r in approx.approx_weekly_active_drivers(t.rides, t.ride_events).collect()}
    act = ride_activity(t.rides, t.ride_events).filter(F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull())
    exact = act.groupBy(F.date_trunc("week", "activity_date").cast("date").alias("weekly")).agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("ride_id").alias("rides"),
        F.countDistinct("driver_id", "activity_date").alias("driver_days"),
    )
    exact_rows = {r.weekly: r for r in exact.collect()}
    assert set(got) == set(exact_rows)
    for week, e in exact_rows.items():
        for col in ("drivers", "rides", "driver_days"):
            assert abs(got[week][col] - e[col]) <= 0.05 * e[col], (week, col)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_fare_quantiles_within_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    out = approx.approx_weekly_fare_quantiles(t.rides, t.ride_events).collect()
    act = ride_activity(t.rides, t.ride_events).filter(F.col("activity_date").isNotNull() & F.col("ride_cost").isNotNull())
    fares = {}
    for r in act.select(F.date_trunc("week", "activity_date").cast("date").alias("w"), "ride_cost").collect():
        fares.setdefault(r.w, []).append(r.ride_cost)
    assert {r.weekly for r in out} == set(fares)
    for r in out:
        assert r.fares == len(fares[r.weekly])
        assert 5 <= r.p50 <= r.p90 <= r.p99 <= 400
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(fares[r.weekly], q, v)


def test_approx_accept_wait_quantiles_within_rank_error(spark, sf001):
    from compare import duck

    t = load_tables(spark, sf001)
    out = approx.approx_accept_wait_quantiles(t.rides, t.ride_events).collect()
    # Exact waits computed independently: latest request and acceptance per ride id on rides.
    rows = duck(sf001).execute(
        """
        WITH w AS (
          SELECT ride_id,
                 max(CASE WHEN event = 'requested_at' THEN "timestamp" END) AS req,
                 max(CASE WHEN event = 'accepted_at' THEN "timestamp" END) AS acc
          FROM ride_events GROUP BY ride_id
        )
        SELECT CAST(date_trunc('week', req) AS DATE), (epoch_us(acc) - epoch_us(req)) / 1000000.0
        FROM w WHERE req IS NOT NULL AND acc IS NOT NULL AND ride_id IN (SELECT ride_id FROM rides)
        """
    ).fetchall()
    waits = {}
    for week, wait in rows:
        waits.setdefault(week, []).append(wait)
    assert {r.request_week for r in out} == set(waits)
    for r in out:
        assert r.rides == len(waits[r.request_week])
        assert r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(waits[r.request_week], q, v)


def test_activity_date_ignores_session_time_zone(spark):
    frames = fixture_frames(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(ride_activity(frames[1], frames[2]).select("ride_id", "activity_date").collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(ride_activity(frames[1], frames[2]).select("ride_id", "activity_date").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo
    assert dict((r.ride_id, r.activity_date) for r in utc)["r2"] == dt.date(2024, 1, 2)
