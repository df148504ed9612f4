"""The six driver reports.

Each report is a function of the three input DataFrames returning a lazy
DataFrame.  They cover different rides on purpose, so their totals are not
meant to agree:

* weekly activity prices rides with surge, keeps rides without events (in
  the null week) and unrostered rides (flagged);
* driver tenure prices without surge and counts only rides that appear in
  the event log;
* the cohort profile, daily trend and eligibility reports price with surge
  and distinguish ride versions by their surge percent as well.

All of them rely on a roster with one row per driver_id
(:func:`ridelens.operators.roster.require_unique_roster`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.bands import active_days_cohort, eligibility_band
from ridelens.functions.dates import days_between, week_start
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, miles, minutes, money, round_money
from ridelens.operators.activity import (
    driver_day_totals,
    driver_lifetime,
    excess_ride_counts,
    ranked_active_days,
    shared_ride_rows,
    subtract_excess,
    tenure_days,
)
from ridelens.operators.calendar import activity_calendar, with_log_end
from ridelens.operators.lifecycle import ride_activity
from ridelens.operators.roster import ON_ROSTER, attach_roster, drivers_without_rides, onboard_dates, rostered


def weekly_activity(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Per activity week and roster status: drivers, rides, fare and driver-days.

    Rides without an acceptance fall in the null week; roster drivers
    without rides together count as one driver-day there.

    Only the first step touches ride rows: they are reduced to driver-days
    (a ride's date is a function of its ride id, so a driver's per-day ride
    counts add up).  The roster flag, the distinct counts and the sums then
    work on driver-days.  Summing per-driver ride counts counts a ride twice
    when it was exported under two drivers of the same roster status; those
    rare rides are found per ride id and subtracted.
    """
    act = ride_activity(rides, ride_events, surge=True, keep_surge=False, tariff=tariff)
    days = driver_day_totals(act).select("driver_id", "activity_date", "distinct_rides", "revenue_exact")
    flagged = attach_roster(days, drivers).select(
        week_start("activity_date").alias("weekly"),
        "onboard_data_flag",
        "driver_id",
        "distinct_rides",
        "revenue_exact",
    )
    # All roster drivers without rides share one driver-day without date and driver.
    lonely = drivers_without_rides(drivers, rides).limit(1).select(
        F.lit(None).cast("date").alias("weekly"),
        F.lit(ON_ROSTER).alias("onboard_data_flag"),
        F.lit(None).cast("string").alias("driver_id"),
        F.lit(0).cast("bigint").alias("distinct_rides"),
        F.lit(None).cast(flagged.schema["revenue_exact"].dataType).alias("revenue_exact"),
    )
    totals = (
        flagged.unionByName(lonely)
        .groupBy("weekly", "onboard_data_flag")
        .agg(
            F.countDistinct("driver_id").alias("active_drivers"),
            F.sum("distinct_rides").alias("ride_sum"),
            round_money(F.sum("revenue_exact")).alias("total_cost"),
            F.count(F.lit(1)).alias("agg_active_days"),
        )
    )
    shared = attach_roster(shared_ride_rows(act), drivers).withColumn("weekly", week_start("activity_date"))
    excess = excess_ride_counts(shared, ["weekly", "onboard_data_flag"])
    counted = subtract_excess(totals, excess, ["weekly", "onboard_data_flag"], "ride_sum", "total_rides")
    return counted.select(
        "weekly", "onboard_data_flag", "active_drivers", "total_rides", "total_cost", "agg_active_days"
    )


def driver_tenure(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Per roster driver: last activity, days on the platform, active days, rides and base fare.

    Only rides with at least one log row of any name count, and fares leave
    surge out.  Drivers without such rides get zero counts, a zero tenure
    and a null fare total.
    """
    act = ride_activity(rides, ride_events, surge=False, keep_surge=False, observed_only=True, tariff=tariff)
    life = driver_lifetime(act)
    joined = onboard_dates(drivers).join(life, "driver_id", "left")
    return joined.select(
        "driver_id",
        "driver_onboard_date",
        F.col("max_accepted_at").alias("max_date_accepted"),
        tenure_days("max_accepted_at", "driver_onboard_date").alias("days_on_platform"),
        F.coalesce("active_days", F.lit(0).cast("bigint")).alias("dates_with_ride"),
        F.coalesce("distinct_rides", F.lit(0).cast("bigint")).alias("distinct_rides"),
        round_money("revenue_exact").alias("total_ride_costs"),
    )


def eligible_by_offset(drivers: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per day offset from onboarding: roster drivers for whom that day was a logged acceptance date.

    Roster drivers are counted per onboarding date (one row per date, so the
    broadcast is bounded by the calendar) and range-joined to the calendar of
    acceptance dates.  Calendar dates that pair with nobody give one row with
    a null offset and a zero count.
    """
    cal = activity_calendar(ride_events).select(F.col("accepted_date").alias("calendar_date"))
    per_onboard_date = (
        onboard_dates(drivers)
        .filter(F.col("driver_onboard_date").isNotNull())
        .groupBy("driver_onboard_date")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )
    pairs = cal.join(
        F.broadcast(per_onboard_date), F.col("driver_onboard_date") <= F.col("calendar_date"), "left"
    )
    return pairs.groupBy(
        days_between("calendar_date", "driver_onboard_date").alias("days_since_onboard")
    ).agg(F.coalesce(F.sum("drivers"), F.lit(0)).cast("bigint").alias("driver_eligible"))


def retention_curve(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per day offset from onboarding: drivers who could have driven and who did.

    Instead of expanding drivers x calendar dates, roster drivers are
    counted per onboarding date and that small table is range-joined to the
    calendar (both sides hold one row per date).  Active pairs come from
    distinct driver-days of rostered drivers at a non-negative offset; every
    activity date is a calendar date, so no pair is lost.  Calendar dates
    that pair with nobody give one row with a null offset and zero counts.
    """
    roster = onboard_dates(drivers)
    eligible = eligible_by_offset(drivers, ride_events)

    act = ride_activity(rides, ride_events, surge=True, keep_surge=False)
    days = act.filter(F.col("activity_date").isNotNull()).select("driver_id", "activity_date").distinct()
    active = (
        days.join(roster, "driver_id", "inner")
        .select(days_between("activity_date", "driver_onboard_date").alias("days_since_onboard"))
        .filter(F.col("days_since_onboard") >= 0)
        .groupBy("days_since_onboard")
        .agg(F.count(F.lit(1)).alias("drivers_active"))
    )
    return eligible.join(active, eligible["days_since_onboard"].eqNullSafe(active["days_since_onboard"]), "left").select(
        eligible["days_since_onboard"],
        "driver_eligible",
        F.coalesce("drivers_active", F.lit(0)).cast("bigint").alias("drivers_active"),
    )


def driver_cohort_profile(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Lifetime totals per rostered driver with rides, labelled by engagement cohort.

    One aggregation by driver replaces a self-join of rides with their own
    per-driver summary.
    """
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True, tariff=tariff)
    life = rostered(driver_lifetime(act), drivers)
    return life.select(
        "driver_id",
        active_days_cohort("active_days").alias("active_days_cohort"),
        "active_days",
        "distinct_rides",
        miles("total_distance", tariff).alias("ride_distance"),
        minutes("total_duration", tariff).alias("ride_time"),
        round_money("revenue_exact").alias("ride_costs"),
        F.col("total_prime_time").alias("sum_prime_time"),
    )


def driver_daily_trend(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Per rostered driver and activity date: day rank, lifetime cohort and the day's totals.

    Rides are first reduced to driver-days; the rank and the lifetime count
    of dates are windows over each driver's days.  Undated rides form one
    row per driver, ranked last.
    """
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True, tariff=tariff)
    daily = act.groupBy("driver_id", F.col("activity_date").alias("accepted_at")).agg(
        F.countDistinct("ride_id").alias("distinct_rides"),
        F.sum("ride_distance").alias("total_distance"),
        F.sum("ride_duration").alias("total_duration"),
        F.sum(money("ride_cost")).alias("revenue_exact"),
    )
    ranked = ranked_active_days(rostered(daily, drivers), "accepted_at")
    return ranked.select(
        "driver_id",
        "accepted_at",
        "day_date_ranked",
        active_days_cohort("active_days").alias("active_days_cohort"),
        "distinct_rides",
        miles("total_distance", tariff).alias("ride_distance"),
        minutes("total_duration", tariff).alias("ride_time"),
        round_money("revenue_exact").alias("ride_costs"),
    )


def driver_eligibility(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Per roster driver: days observable until the log ends, its ten-day band, active days, revenue."""
    act = ride_activity(rides, ride_events, surge=True, keep_surge=True, tariff=tariff)
    life = driver_lifetime(act).select("driver_id", "active_days", "revenue_exact")
    window = with_log_end(onboard_dates(drivers), ride_events).withColumn(
        "days_since_onboard", days_between("log_end", "driver_onboard_date")
    )
    return window.join(life, "driver_id", "left").select(
        "driver_id",
        "days_since_onboard",
        eligibility_band("days_since_onboard").alias("days_eligible"),
        F.coalesce("active_days", F.lit(0).cast("bigint")).alias("active_days"),
        round_money("revenue_exact").alias("total_revenue"),
    )
