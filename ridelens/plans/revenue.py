"""Revenue and demand analyses over dated, priced ride versions.

Unless stated otherwise a ride version is a distinct rides row (all five
columns equal collapse), priced with surge and bounded, and dated by its
latest acceptance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, to_date, week_start
from ridelens.functions.fares import (
    DEFAULT_TARIFF,
    Tariff,
    bounded,
    distance_charge,
    money,
    round_money,
    subtotal,
    surge_multiplier,
    time_charge,
    unbounded_surge_fare,
)
from ridelens.operators.activity import driver_day_totals, excess_ride_counts, shared_ride_rows, subtract_excess
from ridelens.operators.lifecycle import ACCEPTED, acceptance_pivot, milestone_pivot, ride_activity
from ridelens.operators.pricing import RIDE_COLUMNS
from ridelens.operators.roster import attach_roster
from ridelens.session import checkpointed


def _revenue(col: str = "ride_cost"):
    return round_money(F.sum(money(col)))


def _revenue_of_sums(col: str = "revenue_exact"):
    return round_money(F.sum(col))


def daily_revenue(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per activity date (null for undated rides): rides, drivers, revenue, rides with surge.

    A ride's date is a function of its ride_id, so ride counts per date need
    no distinct count across the data: rides are first reduced per ride id
    (where they already sit after the lifecycle join) and then counted.
    Drivers are counted from distinct driver-days.
    """
    act = ride_activity(rides, ride_events, tariff=tariff)
    per_ride = act.groupBy("activity_date", "ride_id").agg(
        F.sum(money("ride_cost")).alias("revenue_exact"),
        F.max(F.coalesce(F.col("ride_prime_time") > 0, F.lit(False))).alias("surged"),
    )
    per_date = per_ride.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("rides"),
        _revenue_of_sums().alias("revenue"),
        F.count(F.when(F.col("surged"), F.lit(1))).alias("surge_rides"),
    )
    drivers = (
        act.select("activity_date", "driver_id")
        .distinct()
        .groupBy(F.col("activity_date").alias("d"))
        .agg(F.count("driver_id").alias("drivers"))
    )
    joined = per_date.join(drivers, per_date["activity_date"].eqNullSafe(drivers["d"]), "left")
    return joined.select("activity_date", "rides", "drivers", "revenue", "surge_rides")


def weekly_surge_mix(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per activity week and surge level: ride versions and revenue."""
    act = ride_activity(rides, ride_events, tariff=tariff)
    return act.groupBy(week_start("activity_date").alias("weekly"), "ride_prime_time").agg(
        F.count(F.lit(1)).alias("ride_rows"), _revenue().alias("revenue")
    )


def fare_component_breakdown(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Weekly revenue split into base, distance, time, fee, surge and bound adjustments.

    Each part is summed exactly as a decimal, so the six parts add up to the
    revenue up to the final rounding.
    """
    complete = rides.filter(
        F.col("ride_distance").isNotNull() & F.col("ride_duration").isNotNull() & F.col("ride_prime_time").isNotNull()
    )
    dated = complete.select(*RIDE_COLUMNS).join(acceptance_pivot(ride_events), "ride_id", "left").distinct()
    sub = subtotal("ride_distance", "ride_duration", tariff)
    surged = sub * surge_multiplier("ride_prime_time", tariff)
    fare = bounded(surged, tariff)
    parts = dated.select(
        week_start(to_date(ACCEPTED)).alias("weekly"),
        money(F.lit(tariff.base_charge)).alias("base"),
        money(distance_charge("ride_distance", tariff)).alias("dist"),
        money(time_charge("ride_duration", tariff)).alias("time"),
        money(F.lit(tariff.service_fee)).alias("fee"),
        money(sub).alias("sub"),
        money(surged).alias("surged"),
        money(fare).alias("fare"),
    )
    return parts.groupBy("weekly").agg(
        F.count(F.lit(1)).alias("ride_rows"),
        round_money(F.sum("base")).alias("base_charge"),
        round_money(F.sum("dist")).alias("distance_charge"),
        round_money(F.sum("time")).alias("time_charge"),
        round_money(F.sum("fee")).alias("service_fee"),
        round_money(F.sum(F.col("surged") - F.col("sub"))).alias("surge_amount"),
        round_money(F.sum(F.col("fare") - F.col("surged"))).alias("bound_adjustment"),
        round_money(F.sum("fare")).alias("revenue"),
    )


def _weekday(ts: str):
    return (F.weekday(F.col(ts)) + F.lit(1)).cast("int")


def hourly_demand_profile(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Requests (and how many were accepted) by weekday (1 = Monday) and hour of the request."""
    names = ("requested_at", ACCEPTED)
    # Rides without a request are dropped, so only the two names need reading.
    wide = milestone_pivot(ride_events.filter(F.col("event").isin(*names)), names).join(
        rides.select("ride_id").distinct(), "ride_id", "left_semi"
    )
    return (
        wide.filter(F.col("requested_at").isNotNull())
        .groupBy(_weekday("requested_at").alias("weekday"), F.hour("requested_at").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.col(ACCEPTED)).alias("accepted"),
        )
    )


def ride_lifecycle_funnel(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Weekly counts of requested rides reaching each later milestone."""
    wide = milestone_pivot(ride_events).join(rides.select("ride_id").distinct(), "ride_id", "left_semi")
    return (
        wide.filter(F.col("requested_at").isNotNull())
        .groupBy(week_start(to_date("requested_at")).alias("request_week"))
        .agg(
            F.count(F.lit(1)).alias("requested"),
            F.count(ACCEPTED).alias("accepted"),
            F.count("arrived_at").alias("arrived"),
            F.count("picked_up_at").alias("picked_up"),
            F.count("dropped_off_at").alias("dropped_off"),
        )
    )


def hourly_surge_profile(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Ride versions, surge incidence, mean surge and revenue by weekday and hour of acceptance."""
    dated = rides.select(*RIDE_COLUMNS).join(acceptance_pivot(ride_events), "ride_id").distinct()
    return (
        dated.withColumn("ride_cost", bounded(unbounded_surge_fare(tariff=tariff), tariff))
        .groupBy(_weekday(ACCEPTED).alias("weekday"), F.hour(ACCEPTED).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("ride_rows"),
            F.count(F.when(F.col("ride_prime_time") > 0, F.lit(1))).alias("surged_rows"),
            F.avg("ride_prime_time").alias("mean_surge"),
            _revenue().alias("revenue"),
        )
    )


def monthly_activity(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Monthly drivers, rides, revenue and driver-days by roster status of the ride's driver.

    Computed from driver-days; rides exported under several drivers of one
    status are counted once (see :func:`excess_ride_counts`).
    """
    act = ride_activity(rides, ride_events, tariff=tariff)
    keys = ["month", "onboard_data_flag"]
    days = attach_roster(driver_day_totals(act), drivers).withColumn("month", month_start("activity_date"))
    totals = days.groupBy(*keys).agg(
        F.countDistinct("driver_id").alias("active_drivers"),
        F.sum("distinct_rides").alias("ride_sum"),
        _revenue_of_sums().alias("total_cost"),
        F.count(F.when(F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull(), F.lit(1))).alias(
            "driver_days"
        ),
    )
    shared = attach_roster(shared_ride_rows(act), drivers).withColumn("month", month_start("activity_date"))
    counted = subtract_excess(totals, excess_ride_counts(shared, keys), keys, "ride_sum", "total_rides")
    return counted.select(*keys, "active_drivers", "total_rides", "total_cost", "driver_days")


def _weekly_driver_revenue(rides: DataFrame, ride_events: DataFrame, tariff: Tariff) -> DataFrame:
    """Per driver and activity week: active days, distinct rides and revenue, via driver-days."""
    act = ride_activity(rides, ride_events, tariff=tariff).filter(
        F.col("driver_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    days = driver_day_totals(act)
    return days.groupBy("driver_id", week_start("activity_date").alias("weekly")).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("distinct_rides").alias("rides"),
        round_money(F.sum("revenue_exact")).alias("revenue"),
    )


def driver_weekly_activity(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per driver and activity week: active days, rides and revenue, roster ignored."""
    return _weekly_driver_revenue(rides, ride_events, tariff).select(
        "driver_id", "weekly", "active_days", "rides", "revenue"
    )


def weekly_top_drivers(rides: DataFrame, ride_events: DataFrame, k: int = 10, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """The k highest-earning drivers of each activity week.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so each week's window sees at most k rows per task.
    """
    per = _weekly_driver_revenue(rides, ride_events, tariff).filter(F.col("revenue").isNotNull())
    w = Window.partitionBy("weekly").orderBy(F.col("revenue").desc(), F.col("driver_id").asc())
    ranked = per.withColumn("rank_in_week", F.row_number().over(w)).filter(F.col("rank_in_week") <= k)
    return ranked.select(
        "weekly", F.col("rank_in_week").cast("int").alias("rank_in_week"), "driver_id", "revenue", "rides"
    )


def week_over_week_growth(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Weekly rides, drivers and revenue with their change from the calendar week before."""
    act = ride_activity(rides, ride_events, tariff=tariff).filter(F.col("activity_date").isNotNull())
    days = driver_day_totals(act).withColumn("weekly", week_start("activity_date"))
    totals = days.groupBy("weekly").agg(
        F.sum("distinct_rides").alias("ride_sum"),
        F.countDistinct("driver_id").alias("drivers"),
        _revenue_of_sums().alias("revenue"),
    )
    shared = shared_ride_rows(act).withColumn("weekly", week_start("activity_date"))
    weekly = subtract_excess(totals, excess_ride_counts(shared, ["weekly"]), ["weekly"], "ride_sum", "rides")
    by_week = Window.orderBy("weekly")  # a row per week
    follows = F.date_add(F.lag("weekly").over(by_week), 7) == F.col("weekly")

    def change(column: str):
        before = F.when(follows, F.lag(column).over(by_week))
        return F.when(before != 0, F.col(column) / before - F.lit(1.0))

    return weekly.select(
        "weekly",
        "rides",
        "drivers",
        "revenue",
        change("rides").cast("double").alias("rides_change"),
        change("revenue").cast("double").alias("revenue_change"),
    )


def revenue_concentration(rides: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Share of lifetime revenue earned by the top 1% and top 10% of drivers."""
    priced = rides.select(*RIDE_COLUMNS).distinct().filter(F.col("driver_id").isNotNull())
    priced = priced.withColumn("ride_cost", bounded(unbounded_surge_fare(tariff=tariff), tariff))
    per_driver = priced.groupBy("driver_id").agg(F.sum(money("ride_cost")).alias("revenue"))
    # Read by several small jobs; the rides are scanned once.
    revenue = checkpointed(per_driver.select("revenue").where("revenue is not null"))
    totals = revenue.agg(F.count("revenue").alias("drivers"), F.sum("revenue").alias("total"))
    for share, name in ((0.01, "top1"), (0.10, "top10")):
        totals = totals.crossJoin(sum_of_top(revenue, "revenue", share).withColumnRenamed("sum", name))  # one row each
    return totals.select(
        "drivers",
        round_money("total").alias("total_revenue"),
        (F.col("top1").cast("double") / F.col("total").cast("double")).alias("top_1pct_share"),
        (F.col("top10").cast("double") / F.col("total").cast("double")).alias("top_10pct_share"),
    )


def sum_of_top(rows: DataFrame, value: str, share: float, accuracy: int = 10000) -> DataFrame:
    """One row with ``sum``, of the largest ``share`` of all values, rounded up to whole rows.

    Approximate quantiles bracket the smallest value that belongs to them.
    What lies above the bracket is summed as it is; only the values inside it,
    a few in ``accuracy``, are put in order.
    """
    v = F.col(value)
    margin = 2 / accuracy
    ends = [max(0.0, 1 - share - margin), min(1.0, 1 - share + margin)]
    n, cuts = rows.agg(F.count(v), F.percentile_approx(v, ends, accuracy)).first()
    wanted = math.ceil(n * share)
    low, high = cuts or (None, None)
    above = lambda cut: F.lit(True) if cut is None else v > F.lit(cut)
    sure, reached = rows.agg(F.count_if(above(high)), F.count_if(above(low))).first() if n else (0, 0)
    if sure > wanted or high is None:  # the bracket starts too low; put everything above its end in order
        high, sure, over = None, 0, F.lit(False)
    else:
        over = above(high)
    inside = rows.where(~over)
    if reached >= wanted:
        inside = inside.where(above(low))
    rest = inside.orderBy(v.desc()).limit(wanted - sure)
    return rows.where(over).select(v).union(rest.select(v)).agg(F.sum(v).alias("sum"))


def hourly_driver_supply(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Active drivers and accepted rides by weekday (1 = Monday) and hour of acceptance.

    The supply side of :func:`hourly_demand_profile`: how many distinct
    drivers accept rides in each hour of the week over the whole log, and
    how many rides each of them takes on average.
    """
    dated = (
        rides.filter(F.col("driver_id").isNotNull())
        .select("driver_id", "ride_id")
        .distinct()
        .join(acceptance_pivot(ride_events), "ride_id", "inner")
    )
    per_driver = dated.groupBy(
        _weekday(ACCEPTED).alias("weekday"), F.hour(ACCEPTED).cast("int").alias("hour"), "driver_id"
    ).agg(F.countDistinct("ride_id").alias("rides"))
    return per_driver.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("active_drivers"),
        F.sum("rides").alias("driver_rides"),
        F.avg("rides").alias("rides_per_driver"),
    )


def surge_acceptance_by_hour(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Acceptance of surged and unsurged requests by weekday (1 = Monday) and hour of the request.

    A ride counts as surged when any of its rides rows has a surge above 0.
    Only ride ids present in rides with a logged request count; the hour is
    that of the latest request.  Rates are null when their base is 0.
    """
    surged = rides.groupBy("ride_id").agg(
        F.max(F.coalesce(F.col("ride_prime_time") > 0, F.lit(False))).alias("surged")
    )
    names = ("requested_at", ACCEPTED)
    # Rides without a request are dropped, so only the two names need reading.
    wide = milestone_pivot(ride_events.filter(F.col("event").isin(*names)), names).filter(
        F.col("requested_at").isNotNull()
    )
    per_ride = wide.join(surged, "ride_id", "inner")
    accepted = F.col(ACCEPTED).isNotNull()
    out = per_ride.groupBy(
        _weekday("requested_at").alias("weekday"), F.hour("requested_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(accepted, F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("surged"), F.lit(1))).alias("surged_requests"),
        F.count(F.when(F.col("surged") & accepted, F.lit(1))).alias("surged_accepted"),
    )
    return out.select(
        "weekday",
        "hour",
        "requests",
        "accepted",
        "surged_requests",
        "surged_accepted",
        (F.col("accepted") / F.col("requests")).alias("acceptance_rate"),
        F.when(F.col("surged_requests") > 0, F.col("surged_accepted") / F.col("surged_requests")).alias(
            "surged_acceptance_rate"
        ),
    )


CANCELLED = "cancelled_at"


def ride_cancellation_profile(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Cancelled rides by weekday (1 = Monday), hour of cancellation and lifecycle stage reached.

    Only ride ids present in rides with a logged ``cancelled_at`` time count;
    the latest cancellation counts.  ``stage_reached`` is the last milestone,
    in lifecycle order, whose latest time is at or before the cancellation,
    or 'none'.
    """
    names = ("requested_at", ACCEPTED, "arrived_at", "picked_up_at", "dropped_off_at", CANCELLED)
    wide = (
        milestone_pivot(ride_events, names)
        .filter(F.col(CANCELLED).isNotNull())
        .join(rides.select("ride_id").distinct(), "ride_id", "left_semi")
    )
    stage = F.lit("none")
    for name in names[:-1]:
        stage = F.when(F.col(name) <= F.col(CANCELLED), F.lit(name)).otherwise(stage)
    return (
        wide.groupBy(
            _weekday(CANCELLED).alias("weekday"),
            F.hour(CANCELLED).cast("int").alias("hour"),
            stage.alias("stage_reached"),
        )
        .agg(F.count(F.lit(1)).alias("cancelled_rides"))
    )


FARE_ADJUSTED = "fare_adjusted_at"


def weekly_fare_adjustments(rides: DataFrame, ride_events: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per activity week (null for undated rides): rides with a logged fare adjustment and their revenue.

    A ride is adjusted when the log holds a ``fare_adjusted_at`` row with a
    time for its ride id; ``adjustment_rows`` counts those rows, repeats
    included, and ``adjusted_after_dropoff`` the adjusted rides whose latest
    adjustment follows their latest drop-off.  Revenue is the surge fare of
    the ride's distinct versions, summed exactly.  Only the two event names
    are read from the log, and the log is reduced to one row per ride id
    before it meets the rides, on the ride_id partitioning they already have.
    """
    act = ride_activity(rides, ride_events, tariff=tariff)
    per_ride = act.groupBy(week_start("activity_date").alias("weekly"), "ride_id").agg(
        F.sum(money("ride_cost")).alias("revenue_exact")
    )
    is_adjustment = (F.col("event") == F.lit(FARE_ADJUSTED)) & F.col("timestamp").isNotNull()
    adjusted = (
        ride_events.filter(F.col("event").isin(FARE_ADJUSTED, "dropped_off_at"))
        .groupBy("ride_id")
        .agg(
            F.count(F.when(is_adjustment, F.lit(1))).alias("adjustment_rows"),
            F.max(F.when(is_adjustment, F.col("timestamp"))).alias("last_adjusted_at"),
            F.max(F.when(F.col("event") == F.lit("dropped_off_at"), F.col("timestamp"))).alias("dropped_off_at"),
        )
        .filter(F.col("adjustment_rows") > 0)
    )
    flagged = per_ride.join(adjusted, "ride_id", "left").withColumn("adjusted", F.col("adjustment_rows").isNotNull())
    out = flagged.groupBy("weekly").agg(
        F.count(F.lit(1)).alias("rides"),
        _revenue_of_sums().alias("revenue"),
        F.count(F.when(F.col("adjusted"), F.lit(1))).alias("adjusted_rides"),
        round_money(
            F.coalesce(F.sum(F.when(F.col("adjusted"), F.col("revenue_exact"))), F.lit(0).cast("decimal(30,10)"))
        ).alias("adjusted_revenue"),
        F.coalesce(F.sum("adjustment_rows"), F.lit(0)).cast("bigint").alias("adjustment_rows"),
        F.count(F.when(F.col("last_adjusted_at") > F.col("dropped_off_at"), F.lit(1))).alias("adjusted_after_dropoff"),
    )
    return out.select(
        "weekly",
        "rides",
        "revenue",
        "adjusted_rides",
        (F.col("adjusted_rides") / F.col("rides")).alias("adjusted_share"),
        "adjusted_revenue",
        "adjustment_rows",
        "adjusted_after_dropoff",
    )
