"""What makes some drivers worth more than others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import days_between
from ridelens.operators.activity import driver_lifetime
from ridelens.operators.lifecycle import ride_activity
from ridelens.operators.roster import rostered

FACTORS = ("days_driving", "active_share", "rides_per_day", "fare_per_ride")


def driver_value_factors(drivers: DataFrame, rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """Each factor's typical value, and how much of the differences in revenue goes with it.

    A driver's revenue is the product of the factors, so its logarithm is their
    sum, and the shares of its variance add up to 1.  Rides without a fare or date don't count.
    """
    priced = ride_activity(rides, ride_events).where("activity_date is not null and ride_cost is not null")
    days = days_between("max_accepted_at", "min_accepted_at") + 1
    values = driver_lifetime(rostered(priced, drivers)).select(
        days.alias("days_driving"),
        (F.col("active_days") / days).alias("active_share"),
        (F.col("distinct_rides") / F.col("active_days")).alias("rides_per_day"),
        (F.col("revenue_exact").cast("double") / F.col("distinct_rides")).alias("fare_per_ride"),
        F.log(F.col("revenue_exact").cast("double")).alias("revenue"),
    )
    varied = (F.max("revenue") > F.min("revenue")) & (F.var_pop("revenue") > 0)
    measures = lambda f: F.struct(
        F.lit(f).alias("factor"),
        F.exp(F.avg(F.log(f))).alias("typical_value"),
        F.when(varied, F.covar_pop(F.log(f), F.col("revenue")) / F.var_pop("revenue")).alias("value_share"),
    )
    return values.agg(F.array(*map(measures, FACTORS)).alias("rows")).select(F.inline("rows")).where("typical_value is not null")
