"""Entry points: each job reads the three tables from one folder and returns its result.

A job takes the Spark session and the folder holding ``drivers``,
``rides`` and ``ride_events`` (Parquet files or folders of that name) and
returns a lazy DataFrame; writing jobs also write their table and return it
as read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.roster import RosterNotUnique, curated_roster
from ridelens.plans import (
    approx,
    change_points,
    churn,
    cohorts,
    cube,
    forecasts,
    groups,
    habits,
    lifetimes,
    outliers,
    quality,
    reach,
    refresh,
    reports,
    revenue,
    ride_paths,
    segments,
    trips,
    value_factors,
)
from ridelens.plans import drivers as drivers_plans
from ridelens.plans import rides as rides_plans
from ridelens.plans import surge_effect as surge
from ridelens.sources import loaders
from ridelens.sources.storage import output_root, write_version
from ridelens.sources.tables import load_tables, read_rides, table_path
from ridelens.streaming import merge, streams


def _table_root(spark: SparkSession, name: str) -> str:
    """The folder of a written table under the session's output root; each run adds a version."""
    return f"{output_root(spark)}/{name}"


def _progress_root(spark: SparkSession, name: str, folder: str) -> str:
    """Where a stream or merge job over the tables in ``folder`` keeps its progress and results.

    It is the same in every run, so a job that was stopped goes on where it
    was, and one that runs again takes in only what is new.
    """
    return f"{output_root(spark)}/{name}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity week and roster status: drivers, rides, fare and driver-days."""
    t = load_tables(spark, folder)
    return reports.weekly_activity(t.drivers, t.rides, t.ride_events)


def driver_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver: last activity, days on the platform, active days, rides and base fare."""
    t = load_tables(spark, folder)
    return reports.driver_tenure(t.drivers, t.rides, t.ride_events)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per day offset from onboarding: drivers who could have driven and who did."""
    t = load_tables(spark, folder)
    return reports.retention_curve(t.drivers, t.rides, t.ride_events)


def driver_cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime totals per rostered driver with rides, labelled by engagement cohort."""
    t = load_tables(spark, folder)
    return reports.driver_cohort_profile(t.drivers, t.rides, t.ride_events)


def driver_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per rostered driver and activity date: day rank, lifetime cohort and the day's totals."""
    t = load_tables(spark, folder)
    return reports.driver_daily_trend(t.drivers, t.rides, t.ride_events)


def driver_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver: days observable until the log ends, its ten-day band, active days, revenue."""
    t = load_tables(spark, folder)
    return reports.driver_eligibility(t.drivers, t.rides, t.ride_events)

def priced_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Every rides row with its surge fare."""
    t = load_tables(spark, folder)
    return rides_plans.priced_rides(t.rides)

def priced_rides_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every rides row with its fare without surge."""
    t = load_tables(spark, folder)
    return rides_plans.priced_rides_base(t.rides)

def ride_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct rides row with its surge fare and latest milestone times."""
    t = load_tables(spark, folder)
    return rides_plans.lifecycle(t.rides, t.ride_events)

def ride_lifecycle_observed(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`lifecycle` with the base fare, only for rides with at least one log row."""
    t = load_tables(spark, folder)
    return rides_plans.lifecycle_observed(t.rides, t.ride_events)

def ride_roster_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rides matched to the roster both ways, with the roster flag."""
    t = load_tables(spark, folder)
    return rides_plans.ride_roster_reconciliation(t.drivers, t.rides, t.ride_events)

def activity_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct dates on which any acceptance was logged (null time: one null date)."""
    t = load_tables(spark, folder)
    return rides_plans.activity_calendar(t.ride_events)

def eligible_driver_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every pairing of an acceptance date with each roster driver onboarded on or before it."""
    t = load_tables(spark, folder)
    return rides_plans.eligible_driver_days(t.drivers, t.ride_events)

def driver_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per driver and activity date in metres and seconds, roster ignored."""
    t = load_tables(spark, folder)
    return rides_plans.driver_daily_rollup(t.rides, t.ride_events)

def driver_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary of each rostered driver with rides: last activity, tenure, active days, rides."""
    t = load_tables(spark, folder)
    return rides_plans.driver_activity_summary(t.drivers, t.rides, t.ride_events)

def driver_observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver: days from onboarding to the last acceptance anywhere in the log."""
    t = load_tables(spark, folder)
    return rides_plans.driver_observation_window(t.drivers, t.ride_events)

def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rostered drivers with rides, and their distinct rides, per engagement cohort."""
    t = load_tables(spark, folder)
    return rides_plans.cohort_sizes(t.drivers, t.rides, t.ride_events)

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity date (null for undated rides): rides, drivers, revenue, rides with surge."""
    t = load_tables(spark, folder)
    return revenue.daily_revenue(t.rides, t.ride_events)

def weekly_surge_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity week and surge level: ride versions and revenue."""
    t = load_tables(spark, folder)
    return revenue.weekly_surge_mix(t.rides, t.ride_events)

def fare_component_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue split into base, distance, time, fee, surge and bound adjustments."""
    t = load_tables(spark, folder)
    return revenue.fare_component_breakdown(t.rides, t.ride_events)

def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests (and how many were accepted) by weekday (1 = Monday) and hour of the request."""
    t = load_tables(spark, folder)
    return revenue.hourly_demand_profile(t.rides, t.ride_events)

def hourly_surge_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ride versions, surge incidence, mean surge and revenue by weekday and hour of acceptance."""
    t = load_tables(spark, folder)
    return revenue.hourly_surge_profile(t.rides, t.ride_events)

def ride_lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts of requested rides reaching each later milestone."""
    t = load_tables(spark, folder)
    return revenue.ride_lifecycle_funnel(t.rides, t.ride_events)

def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly drivers, rides, revenue and driver-days by roster status of the ride's driver."""
    t = load_tables(spark, folder)
    return revenue.monthly_activity(t.drivers, t.rides, t.ride_events)

def driver_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and activity week: active days, rides and revenue, roster ignored."""
    t = load_tables(spark, folder)
    return revenue.driver_weekly_activity(t.rides, t.ride_events)

def weekly_top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The k highest-earning drivers of each activity week."""
    t = load_tables(spark, folder)
    return revenue.weekly_top_drivers(t.rides, t.ride_events)

def week_over_week_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rides, drivers and revenue with their change from the calendar week before."""
    t = load_tables(spark, folder)
    return revenue.week_over_week_growth(t.rides, t.ride_events)

def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lifetime revenue earned by the top 1% and top 10% of drivers."""
    t = load_tables(spark, folder)
    return revenue.revenue_concentration(t.rides)

def driver_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver: first activity on or after onboarding, days to it, and earlier activity."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_activation(t.drivers, t.rides, t.ride_events)

def driver_activity_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: longest run of consecutive active days, its start, and the longest break."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_activity_rhythm(t.rides, t.ride_events)

def driver_churn_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver: last activity, days idle before the log ends, churned beyond ``idle_days``."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_churn_status(t.drivers, t.rides, t.ride_events)

def driver_first_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster driver with an onboarding time: rides, active days and revenue in days 0-6."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_first_week_profile(t.drivers, t.rides, t.ride_events)

def driver_shift_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and activity date: rides, time on trip, and span from first acceptance to last drop-off."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_shift_span(t.rides, t.ride_events)

def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per roster driver: activity span, cohort, revenue, eligibility band, idle days."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_scorecard(t.drivers, t.rides, t.ride_events)

def rolling_active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, trailing 7-day and trailing 28-day distinct active drivers, every date of the span."""
    t = load_tables(spark, folder)
    return drivers_plans.rolling_active_drivers(t.rides, t.ride_events)

def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Onboarding-week cohorts and how many of their drivers were active in each later week."""
    t = load_tables(spark, folder)
    return cohorts.weekly_cohort_retention(t.drivers, t.rides, t.ride_events)

def onboarding_funnel_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per onboarding week: drivers onboarded, active within 7 days, ever active, never active."""
    t = load_tables(spark, folder)
    return cohorts.onboarding_funnel_weekly(t.drivers, t.rides, t.ride_events)

def retention_curve_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The retention curve split by onboarding month."""
    t = load_tables(spark, folder)
    return cohorts.retention_curve_by_cohort(t.drivers, t.rides, t.ride_events)

def eligibility_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers, active drivers, active days and revenue per ten-day band of observable time."""
    t = load_tables(spark, folder)
    return cohorts.eligibility_band_summary(t.drivers, t.rides, t.ride_events)

def weekly_onboard_age_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rides, drivers and fare of rostered drivers by onboarding age at acceptance."""
    t = load_tables(spark, folder)
    return cohorts.weekly_onboard_age_mix(t.drivers, t.rides, t.ride_events)

def fare_clamp_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct rides rows the fare bounds raised or capped, or could not price."""
    t = load_tables(spark, folder)
    return cohorts.fare_clamp_summary(t.rides)

def roster_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the driver_ids on more than one roster row, and fail if there are any; else the result is empty."""
    t = load_tables(spark, folder)
    found = quality.roster_uniqueness_check(t.drivers)
    path = write_version(found, _table_root(spark, "roster_duplicates"))
    written = spark.read.schema(found.schema).parquet(path)
    if not written.isEmpty():
        raise RosterNotUnique(f"driver_ids repeated on the roster are listed in {path}")
    return written

def ride_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids exported with two or more distinct (driver, distance, duration, surge) combinations."""
    t = load_tables(spark, folder)
    return quality.ride_attribute_conflicts(t.rides)

def unknown_event_names(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per raw event name that is none of the five milestones (null included)."""
    t = load_tables(spark, folder)
    return quality.unknown_event_names(t.ride_events)

def orphan_event_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids of the log unknown to the rides table, with counts and time span."""
    t = load_tables(spark, folder)
    return quality.orphan_event_rides(t.rides, t.ride_events)

def rides_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids with no log row of any name."""
    t = load_tables(spark, folder)
    return quality.rides_without_events(t.rides, t.ride_events)

def unrostered_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers on rides without a roster row, with distinct rides and active days."""
    t = load_tables(spark, folder)
    return quality.unrostered_drivers(t.drivers, t.rides, t.ride_events)

def drivers_without_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose driver_id is on no rides row."""
    t = load_tables(spark, folder)
    return quality.drivers_without_rides(t.drivers, t.rides)

def busiest_event_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The k ride ids with the most log rows, their share of the log and whether rides knows them."""
    t = load_tables(spark, folder)
    return quality.busiest_event_ride_ids(t.rides, t.ride_events)

def milestone_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rides whose latest milestone times are out of lifecycle order, with the first bad milestone."""
    t = load_tables(spark, folder)
    return quality.milestone_order_violations(t.ride_events)

def repeated_acceptances(spark: SparkSession, folder: str) -> DataFrame:
    """Rides accepted at two or more distinct times."""
    t = load_tables(spark, folder)
    return quality.repeated_acceptances(t.ride_events)

def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows repeated with identical ride_id, event and timestamp (nulls equal)."""
    t = load_tables(spark, folder)
    return quality.duplicate_event_rows(t.ride_events)

def rides_before_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """Rides of rostered drivers dated before the driver's onboarding date."""
    t = load_tables(spark, folder)
    return quality.rides_before_onboarding(t.drivers, t.rides, t.ride_events)

def ride_milestone_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds spent in each lifecycle stage, from the latest milestone times."""
    t = load_tables(spark, folder)
    return quality.ride_milestone_durations(t.ride_events)


def shared_ride_driver_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver linked to at least one other: group id, group size, shared rides."""
    t = load_tables(spark, folder)
    return groups.shared_ride_driver_groups(t.rides)


def approx_weekly_active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate weekly distinct drivers, rides and driver-days."""
    t = load_tables(spark, folder)
    return approx.approx_weekly_active_drivers(t.rides, t.ride_events)


def approx_weekly_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly exact fare count and approximate median, 90th and 99th percentile fare."""
    t = load_tables(spark, folder)
    return approx.approx_weekly_fare_quantiles(t.rides, t.ride_events)


def approx_accept_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly count of request-to-acceptance waits with approximate median and 90th percentile."""
    t = load_tables(spark, folder)
    return approx.approx_accept_wait_quantiles(t.rides, t.ride_events)


def driver_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every roster driver's churn risk with a model trained on labelled drivers."""
    t = load_tables(spark, folder)
    return churn.driver_churn_model(t.drivers, t.rides, t.ride_events)


def load_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Read roster files, fail on a repeated driver_id, write the roster table; returns it as written."""
    return loaders.load_drivers(spark, table_path(folder, "drivers", spark), _table_root(spark, "drivers"))


def load_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Read ride export files and write them as given, repeats included; returns the written table."""
    return loaders.load_rides(spark, table_path(folder, "rides", spark), _table_root(spark, "rides"))


def load_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read event log files and write them as given, late and repeated rows kept."""
    return loaders.load_ride_events(spark, table_path(folder, "ride_events", spark), _table_root(spark, "ride_events"))


def compact_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the log without exact repeats, partitioned by event date."""
    return loaders.compact_ride_events(spark, table_path(folder, "ride_events", spark), _table_root(spark, "ride_events_compact"))


def dedup_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rides table with exact repeats collapsed and each ride's version count."""
    return loaders.dedup_rides(spark, table_path(folder, "rides", spark), _table_root(spark, "rides_dedup"))


def ride_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Wide fact table: both fares, activity date and week, roster flag and onboarding-age band."""
    t = load_tables(spark, folder)
    root = _table_root(spark, "ride_facts")
    facts = rides_plans.ride_facts(t.drivers, t.rides, t.ride_events)
    return spark.read.schema(facts.schema).parquet(loaders.write_ride_facts(facts, root)).select(*facts.columns)


def refresh_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Check the roster, then build and write the six reports; returns (report, path, rows)."""
    return refresh.refresh_all_reports(spark, load_tables(spark, folder), _table_root(spark, "reports"))


def stream_ride_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into each ride's latest milestone times; returns the current table."""
    return streams.stream_ride_lifecycle(spark, table_path(folder, "ride_events", spark), _progress_root(spark, "stream_ride_lifecycle", folder))


def stream_daily_acceptances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream acceptances into per-date counts of rows and distinct rides."""
    return streams.stream_daily_acceptances(
        spark, table_path(folder, "ride_events", spark), _progress_root(spark, "stream_daily_acceptances", folder)
    )


def stream_event_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into per-date row counts by raw event name, flagging unknown names."""
    return streams.stream_event_quality(spark, table_path(folder, "ride_events", spark), _progress_root(spark, "stream_event_quality", folder))


def stream_driver_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream acceptances against the ride table into per-driver daily rides and revenue."""
    rides = read_rides(spark, table_path(folder, "rides", spark))
    return streams.stream_driver_daily_rollup(
        spark, rides, table_path(folder, "ride_events", spark), _progress_root(spark, "stream_driver_daily_rollup", folder)
    )


def stream_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the weekly activity report current while the log streams in."""
    t = load_tables(spark, folder)
    root = _progress_root(spark, "stream_weekly_activity", folder)
    return streams.stream_weekly_activity(spark, t.drivers, t.rides, table_path(folder, "ride_events", spark), root)


def stream_driver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into drivers' shifts; returns them as written."""
    rides = read_rides(spark, table_path(folder, "rides", spark))
    root = _progress_root(spark, "stream_driver_sessions", folder)
    return streams.stream_driver_sessions(spark, rides, table_path(folder, "ride_events", spark), root)


def upsert_ride_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new files of the log into the ride milestone table; returns the current table."""
    source = table_path(folder, "ride_events", spark)
    return merge.upsert_ride_lifecycle(spark, source, _progress_root(spark, "ride_lifecycle_table", folder))


def upsert_driver_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-driver daily rides and fare current with the new files of the log; returns the current table."""
    rides = read_rides(spark, table_path(folder, "rides", spark))
    source = table_path(folder, "ride_events", spark)
    return merge.upsert_driver_daily_rollup(spark, rides, source, _progress_root(spark, "driver_daily_rollup_table", folder))


def driver_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers who stopped for more than ``idle_days`` and came back, one row per return."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_reactivation(t.rides, t.ride_events)


def hourly_driver_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Active drivers and accepted rides by weekday (1 = Monday) and hour of acceptance."""
    t = load_tables(spark, folder)
    return revenue.hourly_driver_supply(t.rides, t.ride_events)


def surge_acceptance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance of surged and unsurged requests by weekday (1 = Monday) and hour of the request."""
    t = load_tables(spark, folder)
    return revenue.surge_acceptance_by_hour(t.rides, t.ride_events)


def ride_cancellation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled rides by weekday (1 = Monday), hour of cancellation and lifecycle stage reached."""
    t = load_tables(spark, folder)
    return revenue.ride_cancellation_profile(t.rides, t.ride_events)


def driver_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver with a completed ride: rated share and seconds from drop-off to rating."""
    t = load_tables(spark, folder)
    return drivers_plans.driver_rating_profile(t.rides, t.ride_events)


def weekly_fare_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity week: rides with a logged fare adjustment, their share and revenue."""
    t = load_tables(spark, folder)
    return revenue.weekly_fare_adjustments(t.rides, t.ride_events)


def driver_value_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Expected cumulative revenue of an onboarded driver by days since onboarding."""
    t = load_tables(spark, folder)
    return cohorts.driver_value_curve(t.drivers, t.rides, t.ride_events)


def driver_value_curve_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The driver value curve per onboarding month."""
    t = load_tables(spark, folder)
    return cohorts.driver_value_curve_by_cohort(t.drivers, t.rides, t.ride_events)


def curate_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated log and the rows set aside, with the reason; returns both."""
    t = load_tables(spark, folder)
    curated, quarantine = _table_root(spark, "ride_events_curated"), _table_root(spark, "ride_events_quarantine")
    return loaders.curate_ride_events(t.rides, t.ride_events, curated, quarantine)


def hourly_fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour of the log: trips begun, and the average and largest number under way."""
    t = load_tables(spark, folder)
    return trips.hourly_fleet_load(t.rides, t.ride_events)


def overlapping_driver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with several trips under way at once: how many, how long and since when."""
    t = load_tables(spark, folder)
    return trips.overlapping_driver_trips(t.rides, t.ride_events)


def driver_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of drivers still driving after each day since onboarding, and their expected lifetime."""
    t = load_tables(spark, folder)
    return lifetimes.driver_lifetime_curve(t.drivers, t.rides, t.ride_events)


def weekly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's change in revenue, by new, returned, lost, busier and quieter drivers."""
    t = load_tables(spark, folder)
    return lifetimes.weekly_revenue_bridge(t.rides, t.ride_events)


def driver_weekly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of every onboarded driver each Sunday, and whether the driver drove in the 28 days after."""
    t = load_tables(spark, folder)
    return lifetimes.driver_weekly_snapshots(t.drivers, t.rides, t.ride_events)


def driver_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What every roster driver is expected to bring in over 80 days, learned from first weeks."""
    t = load_tables(spark, folder)
    return forecasts.driver_value_forecast(t.drivers, t.rides, t.ride_events)


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected ride requests of each hour of the coming week, and of the last week beside its requests."""
    t = load_tables(spark, folder)
    return forecasts.hourly_demand_forecast(t.rides, t.ride_events)


def driver_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of drivers who drive alike in regularity, rides per day, surge and weekends."""
    t = load_tables(spark, folder)
    return segments.driver_segments(t.rides, t.ride_events)


def _written(df: DataFrame, root: str) -> DataFrame:
    """``df`` as a new version of the table under ``root``, read back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, root))


def surge_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much surge itself changes the chance that a ride is accepted."""
    t = load_tables(spark, folder)
    return surge.surge_effect(t.rides, t.ride_events)


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Activity by week, roster status and surge with all subtotals."""
    t = load_tables(spark, folder)
    return cube.activity_cube(t.drivers, t.rides, t.ride_events)


def daily_reach_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Write a summary of each day's active drivers, and compare all weeks by these summaries alone."""
    t = load_tables(spark, folder)
    return reach.weekly_reach(_written(reach.daily_summaries(t.rides, t.ride_events), _table_root(spark, "daily_reach")))


def ride_path_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write how often each stage follows each other, and what that says about the chance of a drop-off."""
    t = load_tables(spark, folder)
    return ride_paths.ride_path_model(_written(ride_paths.stage_transitions(t.rides, t.ride_events), _table_root(spark, "stage_transitions")))


def metric_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods with a steady level of daily requests and revenue."""
    t = load_tables(spark, folder)
    return change_points.metric_change_points(t.rides, t.ride_events)


def trip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that took unusually long or short for their distance."""
    return outliers.trip_outliers(read_rides(spark, table_path(folder, "rides", spark)))


def driver_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays and hours that drivers habitually combine."""
    t = load_tables(spark, folder)
    return habits.driver_habits(t.rides, t.ride_events)


def driver_value_factors(spark: SparkSession, folder: str) -> DataFrame:
    """What makes some drivers worth more than others."""
    t = load_tables(spark, folder)
    return value_factors.driver_value_factors(t.drivers, t.rides, t.ride_events)


def curate_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a roster of all known drivers with possible onboarding times; reports can read it in place of the raw one."""
    t = load_tables(spark, folder)
    return _written(curated_roster(t.drivers, t.rides, t.ride_events), _table_root(spark, "drivers_curated"))
