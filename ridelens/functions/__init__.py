"""Column expressions shared by every operator and report."""

from ridelens.functions.bands import (
    ACTIVE_DAYS_COHORTS,
    ONBOARD_AGE_BANDS,
    active_days_cohort,
    eligibility_band,
    onboard_age_band,
)
from ridelens.functions.dates import days_between, month_start, seconds_between, to_date, week_start
from ridelens.functions.fares import (
    DEFAULT_TARIFF,
    Tariff,
    base_fare,
    bounded,
    money,
    money_total,
    surge_fare,
    surge_multiplier,
    unbounded_surge_fare,
)

__all__ = [
    "ACTIVE_DAYS_COHORTS",
    "DEFAULT_TARIFF",
    "ONBOARD_AGE_BANDS",
    "Tariff",
    "active_days_cohort",
    "base_fare",
    "bounded",
    "days_between",
    "eligibility_band",
    "money",
    "money_total",
    "month_start",
    "onboard_age_band",
    "surge_fare",
    "seconds_between",
    "surge_multiplier",
    "to_date",
    "unbounded_surge_fare",
    "week_start",
]
