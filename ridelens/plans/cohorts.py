"""Cohort and retention analyses beyond the six core reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.bands import eligibility_band, onboard_age_band
from ridelens.functions.dates import days_between, month_start, week_start
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, money, round_money, unbounded_surge_fare
from ridelens.operators.activity import (
    driver_day_totals,
    driver_days,
    driver_lifetime,
    excess_ride_counts,
    shared_ride_rows,
    subtract_excess,
)
from ridelens.operators.calendar import activity_calendar, log_end
from ridelens.operators.lifecycle import ride_activity
from ridelens.operators.pricing import RIDE_COLUMNS
from ridelens.operators.roster import onboard_dates
from ridelens.plans.reports import eligible_by_offset


def weekly_cohort_retention(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Onboarding-week cohorts and how many of their drivers were active in each later week.

    The grid of cohort weeks x weeks since onboarding has one row per pair
    of weeks, bounded by the time span, not by the number of drivers.
    """
    roster = onboard_dates(drivers).filter(F.col("driver_onboard_date").isNotNull()).withColumn(
        "cohort_week", week_start("driver_onboard_date")
    )
    act = ride_activity(rides.where("driver_id is not null"), ride_events)
    last_week = act.agg(F.max(week_start("activity_date"))).scalar()
    sizes = roster.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.filter(F.col("cohort_week") <= last_week).select(
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("weeks_since"),
    )
    weeks = (
        driver_days(act)
        .select("driver_id", week_start("activity_date").alias("active_week"))
        .distinct()
        .join(roster, "driver_id", "inner")
        .withColumn("weeks_since", (F.datediff("active_week", "cohort_week") / 7).cast("int"))
        .filter(F.col("weeks_since") >= 0)
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("active_drivers"))
    )
    return grid.join(weeks, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week",
        F.col("weeks_since").cast("bigint").alias("weeks_since"),
        "cohort_size",
        F.coalesce("active_drivers", F.lit(0)).cast("bigint").alias("active_drivers"),
    )


def onboarding_funnel_weekly(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per onboarding week: drivers onboarded, active within 7 days, ever active, never active."""
    roster = onboard_dates(drivers)
    days = driver_days(ride_activity(rides, ride_events))
    offset = days_between("activity_date", "driver_onboard_date")
    per_driver = (
        days.join(roster, "driver_id", "inner")
        .groupBy("driver_id")
        .agg(
            F.max((offset >= 0) & (offset <= 6)).alias("in_7d"),
            F.max(offset >= 0).alias("ever"),
        )
    )
    joined = roster.join(per_driver, "driver_id", "left")
    out = joined.groupBy(week_start("driver_onboard_date").alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("onboarded"),
        F.count(F.when(F.col("in_7d"), F.lit(1))).alias("activated_7d"),
        F.count(F.when(F.col("ever"), F.lit(1))).alias("activated"),
    )
    return out.withColumn("never_active", F.col("onboarded") - F.col("activated"))


def eligible_by_month_and_offset(drivers: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per onboarding month and day offset: roster drivers for whom that day was a logged acceptance date.

    Drivers are counted per onboarding date (one row per date, a broadcast
    bounded by the calendar) and range-joined to the non-null calendar.
    """
    cal = activity_calendar(ride_events).filter(F.col("accepted_date").isNotNull())
    roster = onboard_dates(drivers).filter(F.col("driver_onboard_date").isNotNull())
    per_date = roster.groupBy("driver_onboard_date").agg(F.count(F.lit(1)).alias("drivers"))
    pairs = cal.join(F.broadcast(per_date), F.col("driver_onboard_date") <= F.col("accepted_date"), "inner")
    return pairs.groupBy(
        month_start("driver_onboard_date").alias("cohort_month"),
        days_between("accepted_date", "driver_onboard_date").alias("days_since_onboard"),
    ).agg(F.sum("drivers").cast("bigint").alias("driver_eligible"))


def retention_curve_by_cohort(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """The retention curve split by onboarding month.

    Computed like the retention curve: drivers counted per onboarding date,
    range-joined to the (non-null) calendar; active pairs from driver-days.
    """
    roster = onboard_dates(drivers).filter(F.col("driver_onboard_date").isNotNull())
    eligible = eligible_by_month_and_offset(drivers, ride_events)
    active = (
        driver_days(ride_activity(rides, ride_events))
        .join(roster, "driver_id", "inner")
        .select(
            month_start("driver_onboard_date").alias("cohort_month"),
            days_between("activity_date", "driver_onboard_date").alias("days_since_onboard"),
        )
        .filter(F.col("days_since_onboard") >= 0)
        .groupBy("cohort_month", "days_since_onboard")
        .agg(F.count(F.lit(1)).alias("drivers_active"))
    )
    return eligible.join(active, ["cohort_month", "days_since_onboard"], "left").select(
        "cohort_month",
        "days_since_onboard",
        "driver_eligible",
        F.coalesce("drivers_active", F.lit(0)).cast("bigint").alias("drivers_active"),
    )


def eligibility_band_summary(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Drivers, active drivers, active days and revenue per ten-day band of observable time."""
    life = driver_lifetime(ride_activity(rides, ride_events, tariff=tariff)).select(
        "driver_id", "active_days", "revenue_exact"
    )
    per = onboard_dates(drivers).join(life, "driver_id", "left").select(
        eligibility_band(days_between(log_end(ride_events), "driver_onboard_date")).alias("days_eligible"),
        F.coalesce("active_days", F.lit(0).cast("bigint")).alias("active_days"),
        "revenue_exact",
    )
    return per.groupBy("days_eligible").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count(F.when(F.col("active_days") > 0, F.lit(1))).alias("active_drivers"),
        F.sum("active_days").cast("bigint").alias("active_days"),
        round_money(F.sum("revenue_exact")).alias("total_revenue"),
    )


def weekly_onboard_age_mix(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Weekly rides, drivers and fare of rostered drivers by onboarding age at acceptance.

    The band depends on the driver and the date only, so the counts are
    taken from rostered driver-days; rides exported under several rostered
    drivers of one (week, band) are counted once.
    """
    act = ride_activity(rides, ride_events, tariff=tariff)
    roster = onboard_dates(drivers)
    keys = ["weekly", "onboard_case"]

    def label(df: DataFrame) -> DataFrame:
        return df.join(roster, "driver_id", "inner").select(
            "*",
            week_start("activity_date").alias("weekly"),
            onboard_age_band(days_between("activity_date", "driver_onboard_date")).alias("onboard_case"),
        )

    days = label(driver_day_totals(act))
    totals = days.groupBy(*keys).agg(
        F.sum("distinct_rides").alias("ride_sum"),
        F.countDistinct("driver_id").alias("drivers"),
        round_money(F.sum("revenue_exact")).alias("total_cost"),
    )
    excess = excess_ride_counts(label(shared_ride_rows(act)), keys)
    return subtract_excess(totals, excess, keys, "ride_sum", "rides").select(*keys, "rides", "drivers", "total_cost")


def fare_clamp_summary(rides: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """How many distinct rides rows the fare bounds raised or capped, or could not price."""
    raw = unbounded_surge_fare(tariff=tariff)
    rows = rides.select(*RIDE_COLUMNS).distinct()
    return rows.agg(
        F.count(F.lit(1)).alias("ride_rows"),
        F.count(F.when(raw < F.lit(tariff.min_fare), F.lit(1))).alias("raised_to_min"),
        F.count(F.when(raw > F.lit(tariff.max_fare), F.lit(1))).alias("capped_at_max"),
        F.count(F.when(raw.isNull(), F.lit(1))).alias("null_fares"),
        F.count(F.when((F.col("ride_distance") < 0) | (F.col("ride_duration") < 0), F.lit(1))).alias("negative_inputs"),
    )


__all__ = [
    "eligibility_band_summary",
    "fare_clamp_summary",
    "onboarding_funnel_weekly",
    "retention_curve_by_cohort",
    "weekly_cohort_retention",
    "weekly_onboard_age_mix",
]


def _value_curve(eligible: DataFrame, drivers: DataFrame, rides: DataFrame, ride_events: DataFrame,
                 tariff: Tariff, cohort: list[str]) -> DataFrame:
    roster = onboard_dates(drivers).filter(F.col("driver_onboard_date").isNotNull())
    days = driver_day_totals(ride_activity(rides, ride_events, tariff=tariff)).filter(
        F.col("activity_date").isNotNull()
    )
    offset = days_between("activity_date", "driver_onboard_date")
    keys = [month_start("driver_onboard_date").alias(c) for c in cohort] + [offset.alias("days_since_onboard")]
    earned = (
        days.join(roster, "driver_id", "inner")
        .filter(offset >= 0)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("drivers_active"), F.sum("revenue_exact").alias("revenue_exact"))
    )
    per_driver = F.coalesce(F.col("revenue_exact").cast("double"), F.lit(0.0)) / F.col("driver_eligible")
    curve = eligible.join(earned, [*cohort, "days_since_onboard"], "left").withColumn("revenue_per_driver", per_driver)
    running = (
        Window.partitionBy(*cohort)
        .orderBy("days_since_onboard")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return curve.select(
        *cohort,
        "days_since_onboard",
        "driver_eligible",
        F.coalesce("drivers_active", F.lit(0)).cast("bigint").alias("drivers_active"),
        round_money(F.coalesce("revenue_exact", F.lit(0).cast("decimal(30,10)"))).alias("revenue"),
        "revenue_per_driver",
        F.sum("revenue_per_driver").over(running).alias("cumulative_revenue_per_driver"),
    )


def driver_value_curve(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Expected cumulative revenue of an onboarded driver by days since onboarding.

    For each day offset from onboarding: the roster drivers for whom that day
    was a logged acceptance date (as in the retention curve), the rostered
    drivers active on it and their revenue (surge fares of distinct ride
    versions, summed exactly), the revenue per eligible driver, and its
    running sum over offsets -- the lifetime value of a driver after that
    many days, with every driver who could have driven in the denominator.
    Only offsets that some driver could observe are listed.  Rides reduce to
    driver-days before they meet the roster; both sides of the final join
    hold one row per offset, so the running sum works on a table bounded by
    the span of the log.
    """
    eligible = eligible_by_offset(drivers, ride_events).filter(F.col("driver_eligible") > 0)
    return _value_curve(eligible, drivers, rides, ride_events, tariff, [])


def driver_value_curve_by_cohort(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """The driver value curve split by onboarding month, to compare what newer and older cohorts earn.

    The running sum restarts for every cohort month; each cohort's window
    holds one row per day offset, bounded by the span of the log.
    """
    eligible = eligible_by_month_and_offset(drivers, ride_events)
    return _value_curve(eligible, drivers, rides, ride_events, tariff, ["cohort_month"])
