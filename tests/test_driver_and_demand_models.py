"""Models of acceptance, demand, paths and habits against planted effects and plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixture_tables import fixture_frames, ts
from ridelens.operators.roster import curated_roster
from ridelens.plans import change_points, habits, outliers, reach, ride_paths, surge_effect
from ridelens.sources.tables import load_tables

STAGES = ["requested_at", "accepted_at", "arrived_at", "picked_up_at", "dropped_off_at"]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def latest(tables):
    """Latest acceptance of each ride."""
    found = {}
    for ride, at in tables.ride_events.where("event = 'accepted_at' and timestamp is not null").select("ride_id", "timestamp").collect():
        found[ride] = max(at, found.get(ride, at))
    return found


@pytest.mark.parametrize("effect", [-0.15, 0.0, 0.2])
def test_surge_effect_apart_from_busy_hours_and_distance(spark, effect):
    """Made-up rides: at busy hours and on short trips surge is frequent and acceptance rare, whatever the surge."""
    draw = np.random.default_rng(3)
    n = 30000
    minutes, distance = draw.integers(0, 28 * 1440, n), draw.exponential(5000, n).astype(int)
    busy, short = (minutes // 60 % 24 >= 17) | (minutes // 1440 % 7 == 5), distance < 3000
    surged = draw.random(n) < 0.1 + 0.4 * busy + 0.3 * short
    accepted = draw.random(n) < 0.75 - 0.3 * busy - 0.2 * (short & busy) + effect * surged
    start = ts("2024-01-01 00:00:00")
    rides = [("d", f"r{i}", int(distance[i]), 60, 50 if surged[i] else 0) for i in range(n)]
    events = [(f"r{i}", "requested_at", start + dt.timedelta(minutes=int(minutes[i]))) for i in range(n)]
    events += [(f"r{i}", "accepted_at", start) for i in range(n) if accepted[i]]
    odd = [("d", "r0", 1, 60, 0), ("d", "x", None, 60, 0), ("d", "y", 5, 60, 0)]  # disputed, unknown distance, never requested
    _, rides, events = fixture_frames(spark, rides=rides + odd + rides[1:9], events=events + [("x", "requested_at", start)])
    found = surge_effect.surge_effect(rides, events).first()
    assert (found.rides, found.surged_rides) == (n - 1, surged[1:].sum())
    assert abs(found.effect - effect) < 4 * found.std_error < 0.05
    assert abs(found.raw_effect - effect) > 4 * found.std_error


def test_no_surge_effect_without_surge(spark):
    _, rides, events = fixture_frames(spark, rides=[("d", "r1", 5, 5, 0)])
    assert tuple(surge_effect.surge_effect(rides, events).first()) == (1, 0, None, None, None)
    assert tuple(surge_effect.surge_effect(rides.limit(0), events).first()) == (0, 0, None, None, None)


def test_weekly_reach_is_close_to_exact_counts(tables, latest):
    active = defaultdict(set)
    for driver, ride in tables.rides.select("driver_id", "ride_id").collect():
        if driver is not None and ride in latest:
            date = latest[ride].date()
            active[date - dt.timedelta(date.weekday())].add(driver)
    summaries = reach.daily_summaries(tables.rides, tables.ride_events)
    twice = reach.weekly_reach(summaries.union(summaries)).collect()
    found = {(r.first_week, r.second_week): (r.either_drivers, r.both_drivers) for r in twice}
    weeks = sorted(active)
    assert found == {(a, b): (len(active[a] | active[b]), len(active[a] & active[b])) for a in weeks for b in weeks if a <= b}


def test_ride_path_model(tables):
    known = {r.ride_id for r in tables.rides.select("ride_id").collect()}
    paths = defaultdict(set)
    for ride, event, at in tables.ride_events.collect():
        if ride in known and event in STAGES and at is not None:
            paths[ride].add((at, STAGES.index(event)))
    follows, seconds = Counter(), Counter()
    for steps in paths.values():
        steps = sorted(steps)
        steps = steps[: next((i + 1 for i, (_, s) in enumerate(steps) if s == 4), len(steps))]
        for (at, stage), (then, after) in zip(steps, [*steps[1:], (None, None)]):
            follows[stage, after] += 1
            seconds[stage] += (then - at).total_seconds() if then else 0
    visits = Counter()
    for (stage, _), times in follows.items():
        visits[stage] += times
    chance, left = {4: 1.0}, {4: 0.0}
    for _ in range(500):
        for s in range(4):
            chance[s] = sum(n * chance.get(after, 0) for (stage, after), n in follows.items() if stage == s) / visits[s]
            left[s] = (seconds[s] + sum(n * left.get(after, 0) for (stage, after), n in follows.items() if stage == s)) / visits[s]
    found = {r.stage: r for r in ride_paths.ride_path_model(ride_paths.stage_transitions(tables.rides, tables.ride_events)).collect()}
    assert len(found) == 5
    for i, stage in enumerate(STAGES):
        lost = 0 if i == 4 else follows[i, None]
        assert tuple(found[stage])[1:3] == (visits[i], lost)
        assert tuple(found[stage])[3:] == pytest.approx((chance[i], left[i]))


def test_paths_that_cross_midnight_and_end_at_the_first_drop_off(spark):
    """A made-up ride over three days with two drop-offs, and one that is lost."""
    events = [("r1", "requested_at", ts("2024-01-01 23:00:00")), ("r1", "accepted_at", ts("2024-01-03 01:00:00"))]
    events += [("r1", "dropped_off_at", ts("2024-01-03 01:00:00")), ("r1", "dropped_off_at", ts("2024-01-04 01:00:00"))]
    _, rides, events = fixture_frames(spark, events=[*events, ("r2", "requested_at", ts("2024-01-01 00:00:00"))])
    transitions = ride_paths.stage_transitions(rides, events)
    assert sorted(map(tuple, transitions.collect()), key=str) == [
        ("accepted_at", "dropped_off_at", 1, 0.0), ("dropped_off_at", None, 1, None),
        ("requested_at", "accepted_at", 1, 93600.0), ("requested_at", None, 1, None),
    ]
    found = {r.stage: tuple(r)[1:] for r in ride_paths.ride_path_model(transitions).collect()}
    assert found == {"requested_at": (2, 1, 0.5, 46800.0), "accepted_at": (1, 0, 1.0, 0.0), "dropped_off_at": (1, 0, 1.0, 0.0)}
    assert ride_paths.ride_path_model(transitions.limit(0)).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=13), st.integers(2, 4))
def test_no_other_cut_costs_less(values, shortest):
    values = np.array(values, dtype=float)
    found = change_points.level_segments(values, shortest, penalty=1.0)
    if len(values) < 2 * shortest:
        assert found == ([(0, len(values))] if len(values) else [])
        return
    price = (np.diff(values) ** 2).mean() / 2 * math.log(len(values))
    cost = lambda cut: round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in cut), 6)
    cuts = []
    for k in range(len(values) // shortest):
        for inner in combinations(range(1, len(values)), k):
            cut = [*zip((0, *inner), (*inner, len(values)))]
            if all(b - a >= shortest for a, b in cut):
                cuts.append((cost(cut), len(cut)))
    assert (cost(found), len(found)) == min(cuts)


def test_change_points(tables, spark):
    """The log's busy weeks stand out; a made-up log of three days keeps its middle one."""
    rows = change_points.metric_change_points(tables.rides, tables.ride_events).collect()
    for metric in ("requests", "revenue"):
        found = [r for r in rows if r.metric == metric]
        assert all(b.starts_on - a.ends_on == dt.timedelta(1) and b.change == b.daily_mean - a.daily_mean for a, b in zip(found, found[1:]))
        assert found[0].change is None and len(found) > 1
    events = [(f"r{i}", "requested_at", ts(f"2024-01-0{i} 08:00:00")) for i in (1, 3)]
    _, rides, events = fixture_frames(spark, events=events)
    assert [tuple(r) for r in change_points.metric_change_points(rides, events).collect()] == [
        ("requests", dt.date(2024, 1, 2), dt.date(2024, 1, 2), 0.0, None)
    ]


def test_trip_outliers_are_as_rare_at_any_distance(tables):
    trips = {tuple(r)[:4] for r in tables.rides.collect() if (r.ride_distance or 0) > 0 and (r.ride_duration or 0) > 0}
    found = {tuple(r)[:4]: r for r in outliers.trip_outliers(tables.rides.union(tables.rides)).collect()}
    assert found.keys() <= trips
    for row in found.values():
        assert row.shortest_s <= row.longest_s
        assert row.problem == ("too long" if row.ride_duration > row.longest_s else "too short")
    by_distance = sorted(trips, key=lambda t: t[2])
    for group in np.array_split(np.arange(len(trips)), 10):
        problems = Counter(found[by_distance[i]].problem for i in group if by_distance[i] in found)
        assert all(0.005 <= problems[p] / len(group) <= 0.02 for p in ("too long", "too short"))
    assert outliers.trip_outliers(tables.rides.limit(0)).collect() == []


def test_driver_habits(tables, latest):
    slots = defaultdict(Counter)
    for driver, ride in {tuple(r) for r in tables.rides.select("driver_id", "ride_id").collect()}:
        if driver is not None and ride in latest:
            at = latest[ride]
            slots[driver][f"{at.weekday() + 1}-{at.hour // 4 * 4:02d}"] += 1
    counting = [c for c in slots.values() if c.total() >= 10]
    sets = Counter()
    for counts in counting:
        own = sorted(s for s, n in counts.items() if 10 * n >= counts.total())
        sets.update(",".join(some) for k in range(1, len(own) + 1) for some in combinations(own, k))
    share = {s: n / len(counting) for s, n in sets.items() if 100 * n >= len(counting)}
    found = {r.slots: tuple(r)[1:] for r in habits.driver_habits(tables.rides, tables.ride_events).collect()}
    assert found.keys() == share.keys()
    for s, values in found.items():
        assert values == pytest.approx((sets[s], share[s], share[s] / math.prod(share[x] for x in s.split(","))))


def test_no_habits_without_drivers(spark):
    _, rides, events = fixture_frames(spark)
    assert habits.driver_habits(rides, events).collect() == []


def test_curating_a_curated_roster_changes_nothing(tables):
    once = curated_roster(tables.drivers, tables.rides, tables.ride_events)
    again = curated_roster(once.select("driver_id", "driver_onboard_date"), tables.rides, tables.ride_events)
    assert sorted(map(tuple, once.select("driver_id", "driver_onboard_date").collect()), key=str) == sorted(
        map(tuple, again.select("driver_id", "driver_onboard_date").collect()), key=str)
    assert once.where("cast(driver_onboard_date as date) > first_active_date").count() == 0
