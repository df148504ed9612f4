"""Subtotals of the activity cube count drivers and driver-days once, without expanding them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from ridelens.plans.cube import DIMENSIONS, driver_totals

WEEK = dt.date(2026, 3, 2)
DAYS = [
    # driver, date, week, roster status, surge, revenue
    ("a", WEEK, WEEK, "on", 0, 10),
    ("a", WEEK, WEEK, "on", 25, 20),
    ("a", WEEK, WEEK, "on", None, None),
    ("a", dt.date(2026, 3, 3), WEEK, "on", 25, 5),
    ("a", dt.date(2026, 3, 9), dt.date(2026, 3, 9), "on", 25, 7),
    ("a", None, None, "on", 0, 8),
    ("b", dt.date(2026, 3, 3), WEEK, "off", 25, 6),
    (None, WEEK, WEEK, "off", 0, 9),
    (None, None, None, "off", None, None),
]
SCHEMA = "driver_id string, activity_date date, weekly date, onboard_data_flag string, ride_prime_time bigint, revenue int"


def days_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("revenue", F.col("revenue").cast("decimal(30,10)"))


def test_totals_equal_distinct_counts(spark):
    days = days_of(spark, DAYS)
    expected = days.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("driver_id", "activity_date").alias("driver_days"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    assert spark_rows(driver_totals(days)) == spark_rows(expected)


def test_no_days_give_no_totals(spark):
    assert driver_totals(days_of(spark, [])).count() == 0


def test_only_sums_are_expanded(spark):
    plan = driver_totals(days_of(spark, DAYS))._jdf.queryExecution().executedPlan().toString()
    expanded = [line for line in plan.splitlines() if " Expand " in line]
    assert len(expanded) == 1 and "driver_id" not in expanded[0]
