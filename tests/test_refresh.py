"""The entry job writes all six reports, and its reduced event log changes none of them."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows, spark_rows
from fixture_tables import fixture_frames
from ridelens.plans import refresh
from ridelens.sources.tables import Tables, load_tables


def test_reduced_log_gives_the_same_reports(spark, odd):
    t = load_tables(spark, odd)
    reduced = refresh.report_event_log(t.ride_events)
    assert reduced.count() < t.ride_events.count()
    for build in refresh.REPORTS.values():
        assert_same_rows(spark_rows(build(t.drivers, t.rides, reduced)), spark_rows(build(t.drivers, t.rides, t.ride_events)))


def test_reduced_log_on_hand_made_tables(spark):
    drivers, rides, events = fixture_frames(spark)
    reduced = refresh.report_event_log(events)
    for build in refresh.REPORTS.values():
        assert_same_rows(spark_rows(build(drivers, rides, reduced)), spark_rows(build(drivers, rides, events)))


def test_refresh_writes_every_report(spark, sf001):
    t = load_tables(spark, sf001)
    out = refresh.refresh_all_reports(spark, Tables(t.drivers, t.rides, t.ride_events), tempfile.mkdtemp())
    rows = {r.report: r.rows for r in out.collect()}
    assert set(rows) == set(refresh.REPORTS)
    for name, build in refresh.REPORTS.items():
        assert rows[name] == build(t.drivers, t.rides, t.ride_events).count()


def test_bucketed_inputs_join_without_shuffle(spark, sf001):
    t = load_tables(spark, sf001)
    root = tempfile.mkdtemp()
    events = refresh.write_bucketed(spark, refresh.report_event_log(t.ride_events), f"{root}/e", "e", 8)
    rides = refresh.write_bucketed(spark, t.rides, f"{root}/r", "r", 8)
    from ridelens.operators.lifecycle import ride_activity

    df = ride_activity(rides, events)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ride_id" not in plan
    assert_same_rows(spark_rows(df), spark_rows(ride_activity(t.rides, t.ride_events)))
