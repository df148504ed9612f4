"""Loaders and rewrites: exact round trips, failures that write nothing, partitioned layouts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from ridelens.operators.roster import RosterNotUnique
from ridelens.plans import rides as rides_plans
from ridelens.sources import loaders
from ridelens.sources.storage import latest_version, list_dirs
from ridelens.sources.tables import DRIVERS_SCHEMA, RIDE_EVENTS_SCHEMA, load_tables, read_ride_events, read_rides, table_path


def fresh():
    return tempfile.mkdtemp(prefix="ridelens-io-")


def test_load_round_trips_every_table(spark, odd):
    root = fresh()
    t = load_tables(spark, odd)
    got = loaders.load_drivers(spark, table_path(odd, "drivers"), f"{root}/drivers")
    assert_same_rows(spark_rows(got), spark_rows(t.drivers))
    got = loaders.load_rides(spark, table_path(odd, "rides"), f"{root}/rides")
    assert_same_rows(spark_rows(got), spark_rows(t.rides))
    got = loaders.load_ride_events(spark, table_path(odd, "ride_events"), f"{root}/events")
    assert_same_rows(spark_rows(got), spark_rows(t.ride_events))


def test_repeated_roster_id_writes_nothing(spark):
    root = fresh()
    src = os.path.join(root, "src")
    # Made-up roster with one id on two rows.
    rows = [("a", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 2, 1)), (None, None)]
    spark.createDataFrame(rows, DRIVERS_SCHEMA).write.parquet(src)
    with pytest.raises(RosterNotUnique):
        loaders.load_drivers(spark, src, f"{root}/drivers")
    assert latest_version(spark, f"{root}/drivers") is None


def test_unreadable_type_fails(spark):
    root = fresh()
    src = os.path.join(root, "src")
    # Made-up ride export whose distance column is text.
    spark.createDataFrame([("d", "r", "far", 1, 0)], "driver_id string, ride_id string, ride_distance string, "
                          "ride_duration bigint, ride_prime_time bigint").write.parquet(src)
    with pytest.raises(Exception):
        loaders.load_rides(spark, src, f"{root}/rides").collect()


def test_compact_ride_events_keeps_every_distinct_row(spark, odd):
    root = fresh()
    out = loaders.compact_ride_events(spark, table_path(odd, "ride_events"), f"{root}/events")
    raw = read_ride_events(spark, table_path(odd, "ride_events"))
    assert out.count() == raw.distinct().count()
    assert out.filter(~F.col("event_date").eqNullSafe(F.to_date("timestamp"))).count() == 0
    version = latest_version(spark, f"{root}/events")
    assert any(name.startswith("event_date=") for name in os.listdir(version.replace("file:", "")))


def test_compacted_events_drop_only_equal_rows(spark):
    at, later = dt.datetime(2026, 3, 2, 8), dt.datetime(2026, 3, 2, 9)
    log = [("r", "accepted_at", at), ("r", "Accepted_at", at), ("r", "accepted_at ", at), ("r", None, at), ("r", "accepted_at", later)]
    log += [("r", "accepted_at", None), ("r", None, None), (None, None, None), ("", "", at)]
    events = spark.createDataFrame(log + log[::-1] + log[:4] * 5, RIDE_EVENTS_SCHEMA)
    found = loaders.compacted_events(events).collect()
    assert sorted(map(repr, found)) == sorted(repr(Row(ride_id=r, event=e, timestamp=t, event_date=t and t.date())) for r, e, t in log)


def test_log_is_shuffled_and_sorted_once_to_be_compacted(spark, odd):
    events = read_ride_events(spark, table_path(odd, "ride_events"))
    plan = loaders.compacted_events(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Sort [") == 1


def test_dedup_rides_counts_versions(spark, odd):
    root = fresh()
    out = loaders.dedup_rides(spark, table_path(odd, "rides"), f"{root}/rides")
    raw = read_rides(spark, table_path(odd, "rides"))
    assert out.count() == raw.distinct().count()
    per_id = raw.distinct().groupBy("ride_id").count()
    joined = out.join(per_id, "ride_id").filter(F.col("versions") != F.col("count"))
    assert joined.count() == 0


def test_ride_facts_written_by_week(spark, sf001):
    root = fresh()
    t = load_tables(spark, sf001)
    facts = rides_plans.ride_facts(t.drivers, t.rides, t.ride_events)
    path = loaders.write_ride_facts(facts, f"{root}/facts")
    names = list_dirs(spark, path)
    assert names and all(n.startswith("weekly=") for n in names)
    back = spark.read.parquet(path).select(*facts.columns)
    assert_same_rows(spark_rows(back), spark_rows(facts))


def test_versions_are_never_overwritten(spark, sf001):
    root = fresh()
    loaders.load_rides(spark, table_path(sf001, "rides"), f"{root}/rides")
    loaders.load_rides(spark, table_path(sf001, "rides"), f"{root}/rides")
    assert len([n for n in list_dirs(spark, f"{root}/rides") if n.startswith("version=")]) == 2


def test_tables_in_folders_of_files(spark, sf001):
    from ridelens.plans import reports

    root = fresh()
    t = load_tables(spark, sf001)
    t.drivers.write.parquet(f"{root}/drivers")
    t.rides.repartition(3).write.parquet(f"{root}/rides")
    t.ride_events.repartition(4).write.parquet(f"{root}/ride_events")
    again = load_tables(spark, root)
    assert_same_rows(
        spark_rows(reports.weekly_activity(again.drivers, again.rides, again.ride_events)),
        spark_rows(reports.weekly_activity(t.drivers, t.rides, t.ride_events)),
    )
