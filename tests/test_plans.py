"""Physical plans: everything runs inside the JVM and scans read only what they need."""

from __future__ import annotations

import pytest

from ridelens import jobs
from ridelens.plans import statement_names

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", statement_names())
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_acceptance_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.driver_cohort_profile(spark, sf001))
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,accepted_at)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.activity_calendar(spark, sf001))
    assert "ReadSchema: struct<event:string,timestamp:timestamp_ntz>" in plan


def test_retention_curve_does_not_expand_drivers_by_dates(spark, sf001):
    plan = plan_of(jobs.retention_curve(spark, sf001))
    # The only nested-loop join pairs the calendar with drivers per onboarding date.
    assert plan.count("BroadcastNestedLoopJoin") <= 1


@pytest.mark.parametrize(
    ("name", "names"),
    [
        ("driver_rating_profile", "[driver_rated_at,dropped_off_at]"),
        ("weekly_fare_adjustments", "[dropped_off_at,fare_adjusted_at]"),
    ],
)
def test_event_name_filters_reach_the_scan(spark, sf001, name, names):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert f"PushedFilters: [In(event, {names})" in plan
