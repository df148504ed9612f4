"""Schemas, table scans, loaders and table writers."""

from ridelens.sources.tables import (
    DRIVERS_SCHEMA,
    RIDE_EVENTS_SCHEMA,
    RIDES_SCHEMA,
    Tables,
    load_tables,
    read_drivers,
    read_ride_events,
    read_rides,
    table_path,
)

__all__ = [
    "DRIVERS_SCHEMA",
    "RIDES_SCHEMA",
    "RIDE_EVENTS_SCHEMA",
    "Tables",
    "load_tables",
    "read_drivers",
    "read_ride_events",
    "read_rides",
    "table_path",
]
