"""A small hand-made set of the three tables; every row is made up for the tests.

2024-01-01 is a Monday.  Drivers d3 and d5 have no rides, d4 is not on the
roster, r4 has no events, r6 has no distance, r2 is accepted twice (the
later acceptance, just after midnight, counts) and r9 is known only to the
event log, where it sets the end of the log.
"""

from __future__ import annotations

import datetime as dt

from ridelens.sources.tables import DRIVERS_SCHEMA, RIDE_EVENTS_SCHEMA, RIDES_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DRIVERS = [
    ("d1", ts("2024-01-01 00:00:00")),
    ("d2", ts("2024-01-03 00:00:00")),
    ("d3", ts("2024-01-02 00:00:00")),
    ("d5", ts("2024-01-13 00:00:00")),
]

RIDES = [
    ("d1", "r1", 10000, 600, 0),
    ("d1", "r1", 10000, 600, 0),
    ("d1", "r2", 10000, 600, 50),
    ("d1", "r3", 100, 60, 0),
    ("d1", "r4", 10000, 600, 100),
    ("d2", "r5", 600000, 18000, 0),
    ("d2", "r6", None, 90, 0),
    ("d4", "r7", 10000, 600, 0),
]

EVENTS = [
    ("r1", "requested_at", ts("2024-01-01 08:00:00")),
    ("r1", "accepted_at", ts("2024-01-01 08:00:10")),
    ("r1", "arrived_at", ts("2024-01-01 08:04:00")),
    ("r1", "picked_up_at", ts("2024-01-01 08:05:00")),
    ("r1", "dropped_off_at", ts("2024-01-01 08:15:00")),
    ("r2", "accepted_at", ts("2024-01-01 23:59:50")),
    ("r2", "accepted_at", ts("2024-01-02 00:00:10")),
    ("r3", "accepted_at", ts("2024-01-08 00:00:00")),
    ("r5", "accepted_at", ts("2024-01-07 23:59:59")),
    ("r6", "accepted_at", ts("2024-01-03 12:00:00")),
    ("r7", "accepted_at", ts("2023-12-31 12:00:00")),
    ("r9", "accepted_at", ts("2024-01-13 12:00:00")),
]


def fixture_frames(spark, drivers=DRIVERS, rides=RIDES, events=EVENTS, partitions: int = 2):
    return (
        spark.createDataFrame(drivers, DRIVERS_SCHEMA).repartition(partitions),
        spark.createDataFrame(rides, RIDES_SCHEMA).repartition(partitions),
        spark.createDataFrame(events, RIDE_EVENTS_SCHEMA).repartition(partitions),
    )
