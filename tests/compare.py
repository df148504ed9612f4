"""Comparing a Spark result with rows computed another way (DuckDB or Python)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("drivers", "rides", "ride_events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _canon(v.item())
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return canon_rows(tuple(r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return canon_rows(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
