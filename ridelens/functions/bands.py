"""Banding expressions: onboarding age, engagement cohort, eligibility band.

Band labels are part of the reports' output and are kept verbatim, even
where a label describes its range loosely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Onboarding-age bands by days from onboarding to the ride's activity date:
# (upper bound in days, inclusive, label); anything above the last bound is
# the final label, and an unknown age is 'Unknown'.
ONBOARD_AGE_BANDS = (
    (10, "onboarded in 10 days"),
    (20, "onboarded in 10 - 20 days"),
    (30, "onboarded in 20 - 30 days"),
    (40, "onboarded in 30 - 40 days"),
)
ONBOARD_AGE_OLDEST = "onboarded more than 41 days ago"
ONBOARD_AGE_UNKNOWN = "Unknown"

# Engagement cohorts by number of active days: (upper bound inclusive, label);
# anything above the last bound is the final label.
ACTIVE_DAYS_COHORTS = (
    (7, "less or equal to 7 active days"),
    (15, "between 7 - 15 active days"),
    (25, "between 16 - 25 active days"),
    (35, "between 26 - 35 active days"),
)
ACTIVE_DAYS_MOST = "more than 35 days active"

# Eligibility bands: days observable since onboarding fall in ten-day bands
# 1-10 -> 0, 11-20 -> 10, ..., capped at this value; 0 or fewer days -> null.
ELIGIBILITY_BAND_WIDTH = 10
ELIGIBILITY_BAND_CAP = 80


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def onboard_age_band(days_since_onboard: Column | str) -> Column:
    """Label a ride by days from onboarding to activity; negatives fall in the first band."""
    d = _col(days_since_onboard)
    expr = None
    for upper, label in ONBOARD_AGE_BANDS:
        expr = F.when(d <= upper, label) if expr is None else expr.when(d <= upper, label)
    return expr.when(d > ONBOARD_AGE_BANDS[-1][0], ONBOARD_AGE_OLDEST).otherwise(ONBOARD_AGE_UNKNOWN)


def active_days_cohort(active_days: Column | str) -> Column:
    """Engagement cohort of a driver's count of active days."""
    d = _col(active_days)
    expr = None
    for upper, label in ACTIVE_DAYS_COHORTS:
        expr = F.when(d <= upper, label) if expr is None else expr.when(d <= upper, label)
    return expr.when(d > ACTIVE_DAYS_COHORTS[-1][0], ACTIVE_DAYS_MOST)


def eligibility_band(days_observable: Column | str) -> Column:
    """Ten-day band of observable days: null when null or <= 0, else min(cap, floor((d-1)/10)*10)."""
    d = _col(days_observable).cast("bigint")
    band = F.floor((d - F.lit(1)) / F.lit(ELIGIBILITY_BAND_WIDTH)) * F.lit(ELIGIBILITY_BAND_WIDTH)
    return F.when(d > 0, F.least(F.lit(ELIGIBILITY_BAND_CAP).cast("bigint"), band.cast("bigint")))


def quantile_band(df: DataFrame, column: str, bands: int) -> DataFrame:
    """``df`` with ``band``: which of ``bands`` groups of about equal size a row's ``column`` falls into, from 0."""
    marks = [i / bands for i in range(1, bands)]
    cuts = df.agg(F.percentile_approx(column, marks, 10000)).first()[0] if marks else None
    cuts = F.lit(cuts or []).cast(f"array<{df.schema[column].dataType.simpleString()}>")
    return df.withColumn("band", F.size(F.filter(cuts, lambda cut: cut < F.col(column))))
