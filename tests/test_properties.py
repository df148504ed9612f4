"""Generated small tables: the queries agree with their plain SQL on arbitrary messy inputs.

Hypothesis builds tables from tiny key pools, so ride ids repeat across
drivers and versions, drivers go missing from the roster, names are
misspelled and values are null; every generated value is made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows, duck, duck_rows, spark_rows
from ridelens import jobs
from ridelens.plans import plain_sql, statement_names

DRIVER_IDS = ["a", "b", "c", "d", "e"]
RIDE_IDS = [f"r{i}" for i in range(8)]
NAMES = [
    "requested_at",
    "accepted_at",
    "arrived_at",
    "picked_up_at",
    "dropped_off_at",
    "cancelled_at",
    "driver_rated_at",
    "fare_adjusted_at",
    "ACCEPTED_AT",
    "accepted_at ",
    None,
]
START = dt.datetime(2026, 3, 1)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


times = st.integers(min_value=0, max_value=40 * 24 * 3600).map(lambda s: START + dt.timedelta(seconds=s))
drivers_rows = st.lists(
    st.tuples(st.sampled_from(DRIVER_IDS), maybe(st.integers(-20, 30).map(lambda d: START + dt.timedelta(days=d)))),
    max_size=5,
    unique_by=lambda r: r[0],
)
rides_rows = st.lists(
    st.tuples(
        maybe(st.sampled_from(DRIVER_IDS + ["z"])),
        st.sampled_from(RIDE_IDS),
        maybe(st.sampled_from([-500, 0, 100, 5000, 800000])),
        maybe(st.sampled_from([30, 600, 3600])),
        maybe(st.sampled_from([0, 50, 200])),
    ),
    max_size=12,
)
events_rows = st.lists(
    st.tuples(st.sampled_from(RIDE_IDS + ["x0"]), st.sampled_from(NAMES), maybe(times)),
    max_size=25,
)


def write_tables(folder, drivers, rides, events):
    pq.write_table(
        pa.table(
            {"driver_id": [r[0] for r in drivers], "driver_onboard_date": [r[1] for r in drivers]},
            schema=pa.schema([("driver_id", pa.string()), ("driver_onboard_date", pa.timestamp("us"))]),
        ),
        os.path.join(folder, "drivers.parquet"),
    )
    cols = ["driver_id", "ride_id", "ride_distance", "ride_duration", "ride_prime_time"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    pq.write_table(
        pa.table({c: [r[i] for r in rides] for i, c in enumerate(cols)}, schema=pa.schema(list(zip(cols, types)))),
        os.path.join(folder, "rides.parquet"),
    )
    pq.write_table(
        pa.table(
            {"ride_id": [r[0] for r in events], "event": [r[1] for r in events], "timestamp": [r[2] for r in events]},
            schema=pa.schema([("ride_id", pa.string()), ("event", pa.string()), ("timestamp", pa.timestamp("us"))]),
        ),
        os.path.join(folder, "ride_events.parquet"),
    )


CHECKED = [n for n in statement_names() if n not in ("revenue_concentration", "busiest_event_ride_ids")]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drivers=drivers_rows, rides=rides_rows, events=events_rows)
def test_queries_match_sql_on_generated_tables(spark, drivers, rides, events):
    folder = tempfile.mkdtemp(prefix="ridelens-gen-")
    write_tables(folder, drivers, rides, events)
    con = duck(folder)
    for name in CHECKED:
        try:
            assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)), duck_rows(con, plain_sql(name)))
        except AssertionError as err:
            raise AssertionError(f"{name}: {err}") from None


@pytest.mark.parametrize("name", ["revenue_concentration", "busiest_event_ride_ids"])
def test_ranking_queries_on_tiny_tables(spark, name):
    folder = tempfile.mkdtemp(prefix="ridelens-gen-")
    rides = [("a", "r1", 100, 60, 0), ("b", "r2", 5000, 600, 50), ("b", "r2", 5000, 600, 50), ("c", "r3", None, 60, 0)]
    events = [("r1", "accepted_at", START), ("r2", "accepted_at", START), ("r2", "requested_at", START)]
    write_tables(folder, [("a", START)], rides, events)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)), duck_rows(duck(folder), plain_sql(name)))


def test_queries_match_sql_on_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="ridelens-empty-")
    write_tables(folder, [], [], [])
    con = duck(folder)
    for name in statement_names():
        try:
            assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)), duck_rows(con, plain_sql(name)))
        except AssertionError as err:
            raise AssertionError(f"{name}: {err}") from None
