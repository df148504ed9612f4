"""Ride-level tables: priced rides, lifecycles, roster reconciliation, daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.bands import active_days_cohort, onboard_age_band
from ridelens.functions.dates import days_between, week_start
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, base_fare, surge_fare
from ridelens.operators import activity as act_ops
from ridelens.operators import calendar as cal_ops
from ridelens.functions.dates import to_date
from ridelens.operators.lifecycle import ACCEPTED, MILESTONES, acceptance_pivot, ride_activity, ride_lifecycle
from ridelens.operators.pricing import RIDE_COLUMNS, price_rides
from ridelens.operators.roster import attach_roster, reconcile_with_roster, rostered


def priced_rides(rides: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Every rides row with its surge fare."""
    return price_rides(rides, surge=True, tariff=tariff)


def priced_rides_base(rides: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Every rides row with its fare without surge."""
    return price_rides(rides, surge=False, tariff=tariff)


def lifecycle(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """One row per distinct rides row with its surge fare and latest milestone times."""
    return ride_lifecycle(rides, ride_events, surge=True, keep_surge=True, tariff=tariff)


def lifecycle_observed(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """As :func:`lifecycle` with the base fare, only for rides with at least one log row."""
    return ride_lifecycle(rides, ride_events, surge=False, keep_surge=False, observed_only=True, tariff=tariff)


def ride_roster_reconciliation(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Distinct rides matched to the roster both ways, with the roster flag."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True).select("driver_id", "ride_id", "activity_date")
    return reconcile_with_roster(act, drivers).select(
        "ride_driver_id", "ride_id", "activity_date", "roster_driver_id", "driver_onboard_date", "onboard_data_flag"
    )


def activity_calendar(ride_events: DataFrame) -> DataFrame:
    """The distinct dates on which any acceptance was logged (null time: one null date)."""
    return cal_ops.activity_calendar(ride_events)


def eligible_driver_days(drivers: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Every pairing of an acceptance date with each roster driver onboarded on or before it."""
    return cal_ops.eligible_driver_days(ride_events, drivers)


def driver_daily_rollup(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Totals per driver and activity date in metres and seconds, roster ignored."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=False, tariff=tariff)
    return act_ops.driver_daily_rollup(act)


def driver_activity_summary(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Lifetime summary of each rostered driver with rides: last activity, tenure, active days, rides."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True)
    return act_ops.driver_activity_summary(act, drivers)


def driver_observation_window(drivers: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per roster driver: days from onboarding to the last acceptance anywhere in the log."""
    return cal_ops.driver_observation_window(drivers, ride_events)


def cohort_sizes(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Rostered drivers with rides, and their distinct rides, per engagement cohort.

    Per-driver lifetimes carry the counts; rides exported under several
    drivers of one cohort are counted once.
    """
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True)
    life = rostered(act_ops.driver_lifetime(act), drivers).withColumn(
        "active_days_cohort", active_days_cohort("active_days")
    )
    totals = life.groupBy("active_days_cohort").agg(
        F.count(F.lit(1)).alias("drivers"), F.sum("distinct_rides").alias("ride_sum")
    )
    cohorts = life.select("driver_id", "active_days_cohort")
    shared = act_ops.shared_ride_rows(act).join(cohorts, "driver_id", "inner")
    excess = act_ops.excess_ride_counts(shared, ["active_days_cohort"])
    return act_ops.subtract_excess(totals, excess, ["active_days_cohort"], "ride_sum", "rides")


def ride_facts(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Wide fact table: both fares, activity date and week, roster flag and onboarding-age band."""
    base = rides.select(
        *RIDE_COLUMNS,
        surge_fare(tariff=tariff).alias("fare"),
        base_fare(tariff=tariff).alias("base_fare"),
    )
    accepted = acceptance_pivot(ride_events).select("ride_id", to_date(ACCEPTED).alias("activity_date"))
    dated = base.join(accepted, "ride_id", "left").distinct()
    flagged = attach_roster(dated, drivers)
    return flagged.select(
        *RIDE_COLUMNS,
        "fare",
        "base_fare",
        "activity_date",
        week_start("activity_date").alias("weekly"),
        "onboard_data_flag",
        onboard_age_band(days_between("activity_date", "driver_onboard_date")).alias("onboard_case"),
    )


__all__ = [
    "MILESTONES",
    "activity_calendar",
    "cohort_sizes",
    "driver_activity_summary",
    "driver_daily_rollup",
    "driver_observation_window",
    "eligible_driver_days",
    "lifecycle",
    "lifecycle_observed",
    "priced_rides",
    "priced_rides_base",
    "ride_facts",
    "ride_roster_reconciliation",
]
