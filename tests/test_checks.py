"""Checks that must fail on bad input, and plans that must keep to their promises."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from fixture_tables import DRIVERS, EVENTS, RIDES, fixture_frames, ts
from ridelens import jobs, session
from ridelens.operators.roster import RosterNotUnique
from ridelens.plans import quality, revenue
from ridelens.plans import rides as rides_plans
from ridelens.sources import loaders
from ridelens.sources.tables import DRIVERS_SCHEMA, RIDES_SCHEMA, MissingColumn, load_tables


def _write(spark, folder, drivers=DRIVERS):
    for name, frame in zip(("drivers", "rides", "ride_events"), fixture_frames(spark, drivers)):
        frame.write.parquet(f"{folder}/{name}")
    return str(folder)


def test_roster_check_fails_on_a_repeated_id_and_lists_it(spark, tmp_path):
    folder = _write(spark, tmp_path, [*DRIVERS, ("d2", ts("2024-02-01 00:00:00"))])
    with pytest.raises(RosterNotUnique) as failure:
        jobs.roster_uniqueness_check(spark, folder)
    listed = spark.read.parquet(str(failure.value).rsplit(" ", 1)[-1]).collect()
    assert [tuple(r) for r in listed] == [("d2", 2, 2)]
    assert jobs.roster_uniqueness_check(spark, _write(spark, tmp_path / "good")).collect() == []


def test_loading_fails_if_any_file_lacks_a_column(spark, tmp_path):
    rides = spark.createDataFrame(RIDES, RIDES_SCHEMA)
    rides.write.parquet(f"{tmp_path}/rides")
    rides.drop("ride_prime_time").write.mode("append").parquet(f"{tmp_path}/rides")
    with pytest.raises(MissingColumn, match="ride_prime_time"):
        loaders.load_rides(spark, f"{tmp_path}/rides", f"{tmp_path}/out")


def test_a_column_of_nulls_is_no_missing_column(spark, tmp_path):
    drivers = spark.createDataFrame([("a", None)], DRIVERS_SCHEMA)
    drivers.write.parquet(f"{tmp_path}/drivers")
    assert loaders.load_drivers(spark, f"{tmp_path}/drivers", f"{tmp_path}/out").collect() == drivers.collect()


@pytest.mark.parametrize("values", [[], [5], [1, 1, 1, 1], list(range(1, 250)), [7] * 99 + [3] * 101, [2**k for k in range(40)]])
@pytest.mark.parametrize("share, accuracy", [(0.01, 10000), (0.1, 10000), (0.1, 20)])
def test_sum_of_top_equals_sorting(spark, values, share, accuracy):
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.col("v").cast("decimal(20,2)")).repartition(3)
    found = revenue.sum_of_top(rows, "v", share, accuracy).first()["sum"]
    top = sorted(values, reverse=True)[: math.ceil(len(values) * share)]
    assert (found or 0) == sum(top)


def test_checkpoints_need_no_configured_folder_locally(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: None)
    before = spark.sparkContext.getCheckpointDir()
    assert session.checkpointed(spark.range(3)).count() == 3
    spark.sparkContext.setCheckpointDir(before)


def _plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_compacting_spreads_a_busy_ride_over_tasks(spark):
    events = fixture_frames(spark)[2]
    assert re.search(r"rangepartitioning\(event_date.*ride_id.*timestamp.*event", _plan(loaders.ordered_events(loaders.compacted_events(events))))


def test_repeated_log_rows_are_found_by_hash_first(spark):
    at = ts("2024-01-01 10:00:00")
    # Made-up rows that differ only in where they have nulls, two of them repeated.
    rows = [("r1", "a", at), ("r1", "a", at), ("r1", None, None), ("r1", None, None), ("r1", None, None), ("r1", "a", None), ("r1", None, at), ("a", None, at)]
    found = quality.duplicate_event_rows(fixture_frames(spark, events=rows)[2])
    assert {tuple(row) for row in found.collect()} == {("r1", "a", at, 2), ("r1", None, None, 3)}
    assert re.search(r"hashpartitioning\(hash", _plan(found))


def test_busiest_rides_are_looked_up_before_any_shuffle(spark):
    _, rides, events = fixture_frames(spark)
    plan = _plan(quality.busiest_event_ride_ids(rides, events, k=3))
    assert "BroadcastHashJoin [ride_id" in plan and "LeftSemi" in plan


def test_rides_are_joined_before_they_are_made_distinct(spark, sf001):
    t = load_tables(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (revenue.fare_component_breakdown, revenue.hourly_surge_profile):
            plan = _plan(build(t.rides, t.ride_events))
            assert plan.count("Exchange hashpartitioning(ride_id") == 2  # rides and the log, once each
        facts = _plan(rides_plans.ride_facts(t.drivers, t.rides, t.ride_events))
        assert facts.count("Exchange hashpartitioning(ride_id") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_milestone_is_out_of_order_only_against_earlier_ones(spark):
    at = lambda name, clock: (name, ts(f"2024-01-01 {clock}:00"))
    rides = {
        "early acceptance": [at("requested_at", "10:00"), at("accepted_at", "09:59")],
        "equal times": [at("requested_at", "10:00"), at("accepted_at", "10:00")],
        "gap": [at("requested_at", "10:00"), at("arrived_at", "09:50")],
        "two": [at("requested_at", "10:00"), at("accepted_at", "11:00"), at("arrived_at", "10:30"), at("picked_up_at", "10:40")],
        "latest counts": [at("requested_at", "10:00"), at("accepted_at", "09:00"), at("accepted_at", "10:05")],
        "no time": [at("requested_at", "10:00"), ("accepted_at", None)],
    }
    events = fixture_frames(spark, events=[(ride, *event) for ride, found in rides.items() for event in found])[2]
    found = {r.ride_id: r.first_bad for r in quality.milestone_order_violations(events).collect()}
    assert found == {"early acceptance": "accepted_at", "gap": "arrived_at", "two": "arrived_at"}


def test_fixture_events_are_in_order(spark):
    events = fixture_frames(spark, events=EVENTS)[2]
    assert quality.milestone_order_violations(events).where(F.col("ride_id") == "r1").isEmpty()
