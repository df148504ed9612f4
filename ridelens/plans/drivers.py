"""Per-driver analyses: activation, rhythm, churn, first week, shifts, scorecard, returns and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.bands import active_days_cohort, eligibility_band
from ridelens.functions.dates import days_between, seconds_between, to_date
from ridelens.functions.fares import DEFAULT_TARIFF, Tariff, money, round_money
from ridelens.operators.activity import driver_day_totals, driver_days, driver_lifetime
from ridelens.operators.calendar import log_end
from ridelens.operators.lifecycle import ACCEPTED, milestone_pivot, ride_activity
from ridelens.operators.roster import onboard_dates


def driver_activation(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per roster driver: first activity on or after onboarding, days to it, and earlier activity."""
    days = driver_days(ride_activity(rides, ride_events))
    roster = onboard_dates(drivers)
    onb = F.col("driver_onboard_date")
    d = F.col("activity_date")
    per = (
        days.join(roster.select("driver_id", "driver_onboard_date"), "driver_id", "inner")
        .groupBy("driver_id")
        .agg(
            F.min(F.when(onb.isNull() | (d >= onb), d)).alias("first_active_date"),
            F.max(F.coalesce(d < onb, F.lit(False))).alias("active_before_onboarding"),
        )
    )
    return roster.join(per, "driver_id", "left").select(
        "driver_id",
        "driver_onboard_date",
        "first_active_date",
        days_between("first_active_date", "driver_onboard_date").alias("days_to_first_ride"),
        F.coalesce("active_before_onboarding", F.lit(False)).alias("active_before_onboarding"),
    )


def driver_activity_rhythm(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per driver: longest run of consecutive active days, its start, and the longest break.

    Gaps and islands over each driver's distinct active dates: consecutive
    dates share ``date - row_number``.  Windows run over a driver's days
    only, bounded by the span of the log.
    """
    days = driver_days(ride_activity(rides, ride_events))
    by_driver = Window.partitionBy("driver_id").orderBy("activity_date")
    marked = days.withColumn("rn", F.row_number().over(by_driver)).withColumn(
        "gap", days_between("activity_date", F.lag("activity_date").over(by_driver)) - F.lit(1)
    )
    marked = marked.withColumn("island", F.date_sub("activity_date", F.col("rn").cast("int")))
    islands = marked.groupBy("driver_id", "island").agg(
        F.count(F.lit(1)).alias("streak"), F.min("activity_date").alias("start")
    )
    best = islands.groupBy("driver_id").agg(
        # Longest streak first, then the earliest start among equally long ones.
        F.max(F.struct(F.col("streak"), F.negative(F.unix_date("start")).alias("neg"), F.col("start"))).alias("best")
    )
    per = marked.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap")
    )
    return per.join(best, "driver_id").select(
        "driver_id",
        "active_days",
        F.col("best.streak").cast("bigint").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        "longest_gap",
    )


def driver_churn_status(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, idle_days: int = 14) -> DataFrame:
    """Per roster driver: last activity, days idle before the log ends, churned beyond ``idle_days``."""
    last = driver_days(ride_activity(rides, ride_events)).groupBy("driver_id").agg(
        F.max("activity_date").alias("last_active_date")
    )
    joined = drivers.select("driver_id").join(last, "driver_id", "left")
    idle = days_between(log_end(ride_events), "last_active_date")
    return joined.select(
        "driver_id",
        "last_active_date",
        idle.alias("days_idle"),
        (idle > F.lit(idle_days)).alias("churned"),
    )


def driver_first_week_profile(
    drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Per roster driver with an onboarding time: rides, active days and revenue in days 0-6."""
    roster = onboard_dates(drivers).filter(F.col("driver_onboard_date").isNotNull())
    days = driver_day_totals(ride_activity(rides, ride_events, tariff=tariff))
    offset = days_between("activity_date", "driver_onboard_date")
    first_week = (
        days.join(roster, "driver_id", "inner")
        .filter((offset >= 0) & (offset <= 6))
        .groupBy("driver_id")
        .agg(
            F.sum("distinct_rides").alias("rides"),
            F.count(F.lit(1)).alias("active_days"),
            round_money(F.sum("revenue_exact")).alias("revenue"),
        )
    )
    observable = F.least(days_between(log_end(ride_events), "driver_onboard_date") + F.lit(1), F.lit(7).cast("bigint"))
    return roster.join(first_week, "driver_id", "left").select(
        "driver_id",
        F.coalesce("rides", F.lit(0).cast("bigint")).alias("rides"),
        F.coalesce("active_days", F.lit(0).cast("bigint")).alias("active_days"),
        "revenue",
        observable.alias("observable_days"),
    )


def driver_shift_span(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per driver and activity date: rides, time on trip, and span from first acceptance to last drop-off."""
    pairs = rides.filter(F.col("driver_id").isNotNull()).select("driver_id", "ride_id").distinct()
    names = (ACCEPTED, "picked_up_at", "dropped_off_at")
    # Rides without an acceptance are dropped, so only the three names need reading.
    wide = milestone_pivot(ride_events.filter(F.col("event").isin(*names)), names).filter(
        F.col(ACCEPTED).isNotNull()
    )
    joined = pairs.join(wide, "ride_id", "inner")
    return joined.groupBy("driver_id", to_date(ACCEPTED).alias("activity_date")).agg(
        F.countDistinct("ride_id").alias("rides"),
        F.sum(seconds_between("dropped_off_at", "picked_up_at")).alias("on_trip_s"),
        seconds_between(F.max("dropped_off_at"), F.min(ACCEPTED)).alias("span_s"),
    )


def driver_scorecard(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """One row per roster driver: activity span, cohort, revenue, eligibility band, idle days."""
    life = driver_lifetime(ride_activity(rides, ride_events, tariff=tariff))
    end = log_end(ride_events)
    joined = onboard_dates(drivers).join(life, "driver_id", "left")
    active = F.coalesce("active_days", F.lit(0).cast("bigint"))
    return joined.select(
        "driver_id",
        F.col("min_accepted_at").alias("first_active_date"),
        F.col("max_accepted_at").alias("last_active_date"),
        active.alias("active_days"),
        active_days_cohort(active).alias("active_days_cohort"),
        round_money("revenue_exact").alias("revenue"),
        eligibility_band(days_between(end, "driver_onboard_date")).alias("days_eligible"),
        days_between(end, "max_accepted_at").alias("days_idle"),
    )


def rolling_active_drivers(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Daily, trailing 7-day and trailing 28-day distinct active drivers, every date of the span.

    A driver counts in the window ending on date t when its latest active
    day up to t lies within the window.  Each driver-day d therefore covers
    the end dates from d up to the day before its next active day, capped at
    d + width - 1; those intervals never overlap for one driver, so a +1/-1
    sweep over dates (one row per date) counts drivers exactly.
    """
    days = driver_days(ride_activity(rides, ride_events))
    nxt = F.lead("activity_date").over(Window.partitionBy("driver_id").orderBy("activity_date"))
    marked = days.withColumn("next_day", nxt)
    span = days.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))

    def covering(width: int, name: str) -> DataFrame:
        stop = F.date_add("activity_date", width)
        end = F.when(F.col("next_day").isNotNull() & (F.col("next_day") < stop), F.col("next_day")).otherwise(stop)
        deltas = marked.select(F.col("activity_date").alias("d"), F.lit(1).alias("delta")).unionByName(
            marked.select(end.alias("d"), F.lit(-1).alias("delta"))
        )
        per_date = deltas.groupBy("d").agg(F.sum("delta").alias("delta"))
        swept = calendar.join(per_date, calendar["activity_date"] == per_date["d"], "left").select(
            "activity_date",
            F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("activity_date")).cast("bigint").alias(name),
        )
        return swept

    daily = days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("daily_active"))
    result = (
        calendar.join(daily, "activity_date", "left")
        .join(covering(7, "weekly_active"), "activity_date", "left")
        .join(covering(28, "monthly_active"), "activity_date", "left")
    )
    return result.select(
        "activity_date",
        F.coalesce("daily_active", F.lit(0)).cast("bigint").alias("daily_active"),
        "weekly_active",
        "monthly_active",
    )


def driver_reactivation(rides: DataFrame, ride_events: DataFrame, idle_days: int = 14, after_days: int = 28) -> DataFrame:
    """Drivers who stopped for more than ``idle_days`` and came back, one row per return.

    ``break_days`` counts the inactive days between two consecutive active
    dates; ``active_days_after`` and ``rides_after`` cover the ``after_days``
    days starting on the return date, to see whether returning drivers stay.
    Both come from windows over one driver's active days ordered by date: the
    previous active date by ``lag`` and the totals ahead by a forward range
    frame, so no return is paired with the driver's other days.
    """
    act = ride_activity(rides, ride_events).filter(
        F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    daily = act.groupBy("driver_id", "activity_date").agg(F.countDistinct("ride_id").alias("rides"))
    by_day = Window.partitionBy("driver_id").orderBy(F.unix_date("activity_date"))
    ahead = by_day.rangeBetween(0, after_days - 1)
    marked = daily.select(
        "driver_id",
        F.lag("activity_date").over(by_day).alias("previous_active_date"),
        F.col("activity_date").alias("returned_on"),
        F.count(F.lit(1)).over(ahead).alias("active_days_after"),
        F.sum("rides").over(ahead).alias("rides_after"),
    )
    return (
        marked.withColumn("break_days", days_between("returned_on", "previous_active_date") - F.lit(1))
        .filter(F.col("break_days") > F.lit(idle_days))
        .select(
            "driver_id",
            "previous_active_date",
            "returned_on",
            "break_days",
            F.col("active_days_after").cast("bigint").alias("active_days_after"),
            F.col("rides_after").cast("bigint").alias("rides_after"),
        )
    )


RATED = "driver_rated_at"


def driver_rating_profile(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Per driver with a completed ride: completed rides, how many were rated, and how soon.

    A ride is completed when the log holds a ``dropped_off_at`` time for it and
    rated when it also holds a ``driver_rated_at`` time; the latest of each
    counts.  A ride id exported under several drivers counts for each of them.
    Delays are seconds from the drop-off to the rating; a rating logged before
    the drop-off has a negative delay and is also counted in
    ``ratings_before_dropoff``.  Only the two event names are read from the
    log (the filter reaches the scan), and the log is reduced to one row per
    ride before it meets the rides; a hot driver only reaches the final
    aggregation as partial aggregates.
    """
    names = ("dropped_off_at", RATED)
    completed = milestone_pivot(ride_events.filter(F.col("event").isin(*names)), names).filter(
        F.col("dropped_off_at").isNotNull()
    )
    # Joining before deduplicating lets the distinct reuse the join's ride_id partitioning.
    per_ride = (
        rides.filter(F.col("driver_id").isNotNull())
        .select("driver_id", "ride_id")
        .join(completed, "ride_id", "inner")
        .select("driver_id", "ride_id", seconds_between(RATED, "dropped_off_at").alias("delay_s"))
        .distinct()
    )
    per_driver = per_ride.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("completed_rides"),
        F.count("delay_s").alias("rated_rides"),
        F.avg("delay_s").alias("avg_rating_delay_s"),
        F.max("delay_s").alias("max_rating_delay_s"),
        F.count(F.when(F.col("delay_s") < 0, F.lit(1))).alias("ratings_before_dropoff"),
    )
    return per_driver.select(
        "driver_id",
        "completed_rides",
        "rated_rides",
        (F.col("rated_rides") / F.col("completed_rides")).alias("rated_share"),
        "avg_rating_delay_s",
        "max_rating_delay_s",
        "ratings_before_dropoff",
    )
