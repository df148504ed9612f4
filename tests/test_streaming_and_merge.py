"""Streaming and batch-merge jobs end with the same rows as their batch counterparts.

The event log is split into several files (the way new files arrive), the
streams run over them, are stopped, fed more files and restarted from their
saved progress.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, canon_rows, spark_rows
from fixture_tables import fixture_frames, ts
from ridelens import jobs
from ridelens.functions.fares import round_money
from ridelens.operators.activity import driver_day_totals
from ridelens.operators.lifecycle import MILESTONES, milestone_pivot, ride_activity
from ridelens.plans import reports
from ridelens.plans import rides as rides_plans
from ridelens.plans.revenue import driver_weekly_activity
from ridelens.sources.storage import read_latest
from ridelens.sources.tables import load_tables
from ridelens.streaming import merge, streams
from ridelens.streaming.follow import FollowedLog

PARTS = 4


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    """The sf0.01 log written as PARTS files in storage order, plus the tables."""
    tables = load_tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="ridelens-log-")
    events = tables.ride_events.withColumn("_pos", F.monotonically_increasing_id())
    bounds = events.agg(F.min("_pos"), F.max("_pos")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // PARTS + 1
    paths = []
    for i in range(PARTS):
        part = events.filter((F.col("_pos") >= lo + i * step) & (F.col("_pos") < lo + (i + 1) * step)).drop("_pos")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return tables, paths


def _feed(paths, upto, into):
    """Expose the first ``upto`` log parts as files of one watched folder."""
    os.makedirs(into, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            target = os.path.join(into, f"{i:03d}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(path, name), target)


def test_stream_ride_lifecycle_restarts_without_loss(spark, split_log):
    tables, paths = split_log
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    source = os.path.join(work, "incoming")
    _feed(paths, 2, source)
    streams.stream_ride_lifecycle(spark, source, os.path.join(work, "state"))
    _feed(paths, PARTS, source)
    result = streams.stream_ride_lifecycle(spark, source, os.path.join(work, "state"))
    expected = milestone_pivot(tables.ride_events).select("ride_id", *MILESTONES)
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_weekly_activity_equals_batch_report(spark, split_log):
    tables, paths = split_log
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    source = os.path.join(work, "incoming")
    _feed(paths, 1, source)
    streams.stream_weekly_activity(spark, tables.drivers, tables.rides, source, os.path.join(work, "state"))
    _feed(paths, PARTS, source)
    result = streams.stream_weekly_activity(spark, tables.drivers, tables.rides, source, os.path.join(work, "state"))
    expected = spark_rows(reports.weekly_activity(tables.drivers, tables.rides, tables.ride_events))
    assert_same_rows(spark_rows(result), expected)
    assert_same_rows(spark_rows(read_latest(spark, os.path.join(work, "state", "report"))), expected)


def test_stream_daily_acceptances_counts_every_row(spark, split_log):
    tables, paths = split_log
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    source = os.path.join(work, "incoming")
    _feed(paths, 3, source)
    streams.stream_daily_acceptances(spark, source, os.path.join(work, "state"))
    _feed(paths, PARTS, source)
    result = streams.stream_daily_acceptances(spark, source, os.path.join(work, "state"))
    acc = tables.ride_events.filter((F.col("event") == "accepted_at") & F.col("timestamp").isNotNull())
    expected = acc.groupBy(F.to_date("timestamp").alias("accepted_date")).agg(
        F.count(F.lit(1)).alias("acceptances"), F.countDistinct("ride_id").alias("rides")
    )
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_event_quality(spark, split_log):
    tables, paths = split_log
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    source = os.path.join(work, "incoming")
    _feed(paths, PARTS, source)
    result = streams.stream_event_quality(spark, source, os.path.join(work, "state"))
    expected = (
        tables.ride_events.groupBy(F.to_date("timestamp").alias("event_date"), "event")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("known", F.coalesce(F.col("event").isin(*MILESTONES), F.lit(False)))
    )
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_driver_daily_rollup(spark, split_log):
    tables, paths = split_log
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    source = os.path.join(work, "incoming")
    _feed(paths, 2, source)
    streams.stream_driver_daily_rollup(spark, tables.rides, source, os.path.join(work, "state"))
    _feed(paths, PARTS, source)
    result = streams.stream_driver_daily_rollup(spark, tables.rides, source, os.path.join(work, "state"))
    # Distinct rows on all five columns; only dated rides of known drivers count.
    act = ride_activity(tables.rides, tables.ride_events).filter(
        F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    expected = driver_day_totals(act).select(
        "driver_id", "activity_date", F.col("distinct_rides").alias("rides"), round_money("revenue_exact").alias("revenue")
    )
    assert_same_rows(spark_rows(result), spark_rows(expected))


def _merge_in_steps(paths, upsert):
    """Run ``upsert(source, root)`` as more and more of the log arrives, file by file; returns the last result and its root."""
    work = tempfile.mkdtemp(prefix="ridelens-merge-")
    source, root = os.path.join(work, "incoming"), os.path.join(work, "state")
    for upto in (2, 3, PARTS, PARTS):
        _feed(paths, upto, source)
        result = upsert(source, root)
    return result, root


def _batches(spark, root, name="changes"):
    """Numbers of the batches that changed a table, in its only build."""
    (build,) = [n for n in os.listdir(root) if n.startswith("generation=")]
    return sorted(r.batch for r in spark.read.parquet(f"{root}/{build}/{name}").select("batch").distinct().collect())


def test_upsert_ride_lifecycle_takes_each_file_once(spark, split_log):
    tables, paths = split_log
    result, root = _merge_in_steps(paths, lambda source, root: merge.upsert_ride_lifecycle(spark, source, root, files_per_batch=1))
    expected = milestone_pivot(tables.ride_events).select("ride_id", *MILESTONES)
    assert_same_rows(spark_rows(result), spark_rows(expected))
    assert _batches(spark, root) == list(range(PARTS))


def _daily_rollup(tables):
    return (
        rides_plans.driver_daily_rollup(tables.rides, tables.ride_events)
        .filter(F.col("driver_id").isNotNull() & F.col("accepted_at").isNotNull())
        .select("driver_id", "accepted_at", "total_rides", "total_cost")
    )


def test_upsert_driver_daily_rollup_moves_rides(spark, split_log):
    tables, paths = split_log
    upsert = lambda source, root: merge.upsert_driver_daily_rollup(spark, tables.rides, source, root, files_per_batch=1)
    assert_same_rows(spark_rows(_merge_in_steps(paths, upsert)[0]), spark_rows(_daily_rollup(tables)))


def test_a_log_partitioned_by_date_is_read_in_few_batches(spark, split_log):
    tables, _ = split_log
    work = tempfile.mkdtemp(prefix="ridelens-merge-")
    dated = tables.ride_events.withColumn("event_date", F.to_date("timestamp"))
    dated.repartition("event_date").write.partitionBy("event_date").parquet(f"{work}/log")
    result = merge.upsert_driver_daily_rollup(spark, tables.rides, f"{work}/log", f"{work}/state")
    assert_same_rows(spark_rows(result), spark_rows(_daily_rollup(tables)))
    assert _batches(spark, f"{work}/state", "accepted") == [0]


def test_a_log_in_one_file_is_merged_in_several_batches_and_anew_when_replaced(spark, split_log):
    tables, paths = split_log
    folder = tempfile.mkdtemp(prefix="ridelens-tables-")
    tables.rides.write.parquet(f"{folder}/rides")
    file = lambda part: next(os.path.join(paths[part], n) for n in os.listdir(paths[part]) if n.endswith(".parquet"))
    shutil.copy(file(0), f"{folder}/ride_events.parquet")
    for part in (0, 3):
        shutil.copy(file(part), f"{folder}/ride_events.parquet")
        events = spark.read.parquet(file(part))
        for job in (jobs.upsert_ride_lifecycle, jobs.stream_ride_lifecycle):
            expected = milestone_pivot(events).select("ride_id", *MILESTONES)
            assert_same_rows(spark_rows(job(spark, folder)), spark_rows(expected))
    root = jobs._progress_root(spark, "ride_lifecycle_table", folder)
    assert sorted(n for n in os.listdir(root) if n != "_seen") == ["generation=0", "generation=1"]
    for build in (0, 1):
        changes = spark.read.parquet(f"{root}/generation={build}/changes")
        assert changes.select("batch").distinct().count() == 4


def test_a_registered_job_goes_on_after_a_stop(spark, split_log, monkeypatch):
    """Stopped in the third of four batches, after one of its two tables was written."""
    tables, paths = split_log
    folder = tempfile.mkdtemp(prefix="ridelens-tables-")
    tables.rides.write.parquet(f"{folder}/rides")
    _feed(paths, PARTS, f"{folder}/ride_events")
    monkeypatch.setattr(merge.upsert_driver_daily_rollup, "__defaults__", (merge.DEFAULT_TARIFF, 1))
    append, done = FollowedLog.append, []

    def stops(self, rows, name, batch):
        append(self, rows, name, batch)
        done.append((name, batch))
        if len(done) == 5:
            raise OSError("made up for the test")

    monkeypatch.setattr(FollowedLog, "append", stops)
    with pytest.raises(Exception, match="made up for the test"):
        jobs.upsert_driver_daily_rollup(spark, folder)
    result = jobs.upsert_driver_daily_rollup(spark, folder)
    both = ("driver_days", "accepted")
    assert done == [*((name, batch) for batch in (0, 1) for name in both), ("driver_days", 2), *((name, batch) for batch in (2, 3) for name in both)]
    assert_same_rows(spark_rows(result), spark_rows(_daily_rollup(tables)))


def test_driver_sessions_equal_shifts_found_at_once(spark, split_log):
    tables, paths = split_log
    drivers, times = defaultdict(set), defaultdict(set)
    for driver, ride in tables.rides.select("driver_id", "ride_id").collect():
        if driver is not None:
            drivers[ride].add(driver)
    for ride, event, at in tables.ride_events.collect():
        if event in MILESTONES[1:] and at is not None:
            for driver in drivers[ride]:
                times[driver].add((at, ride))
    expected = []
    for driver, signs in times.items():
        shift = []
        for at, ride in [*sorted(signs), (dt.datetime.max, None)]:
            if shift and at - shift[-1][0] > dt.timedelta(hours=4):
                expected.append((driver, shift[0][0], shift[-1][0], len({r for _, r in shift})))
                shift = []
            shift.append((at, ride))
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    for upto in (1, 3, PARTS):
        _feed(paths, upto, f"{work}/incoming")
        result = streams.stream_driver_sessions(spark, tables.rides.union(tables.rides), f"{work}/incoming", f"{work}/state", files_per_batch=1)
    assert_same_rows(spark_rows(result), canon_rows(expected))


def test_shifts_that_a_late_row_joins(spark):
    """Made-up times exactly four hours apart, and a gap that a row in the second file closes."""
    _, rides, events = fixture_frames(spark, events=[
        ("r1", "accepted_at", ts("2024-01-01 03:59:59")), ("r2", "arrived_at", ts("2024-01-01 07:59:59")),
        ("r2", "dropped_off_at", ts("2024-01-01 14:00:00")), ("r2", "requested_at", ts("2024-01-01 11:00:00")),
    ])
    work = tempfile.mkdtemp(prefix="ridelens-stream-")
    events.write.parquet(f"{work}/log")
    run = lambda: spark_rows(streams.stream_driver_sessions(spark, rides, f"{work}/log", f"{work}/state"))
    first, last = ts("2024-01-01 03:59:59"), ts("2024-01-01 14:00:00")
    assert run() == [("d1", first, ts("2024-01-01 07:59:59"), 2), ("d1", last, last, 1)]
    late = spark.createDataFrame([("r1", "picked_up_at", ts("2024-01-01 10:30:00"))], events.schema)
    late.write.mode("append").parquet(f"{work}/log")
    assert run() == [("d1", first, last, 2)]


def test_weekly_revenue_is_consistent(spark, sf001):
    t = load_tables(spark, sf001)
    per = driver_weekly_activity(t.rides, t.ride_events)
    assert per.filter((F.col("active_days") < 1) | (F.col("active_days") > 7)).count() == 0
