"""Date expressions.

All times are wall-clock values without a time zone (``TIMESTAMP_NTZ``), so
the session time zone never shifts a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(ts: Column | str) -> Column:
    """Drop the time of day."""
    return _col(ts).cast("date")


def week_start(d: Column | str) -> Column:
    """Monday of the date's week, as a date."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed difference in calendar days, as bigint; null if either is null."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Signed wall-clock difference of two timestamps in seconds, microsecond fractions kept.

    The difference of two zone-less timestamps is a day-time interval taken
    on the wall-clock values, so a daylight-saving change in the session time
    zone (such as a time that does not exist locally) never adds or removes
    an hour; the interval's fields are then summed into seconds.
    """
    gap = _col(end) - _col(start)
    seconds = (
        F.extract(F.lit("DAY"), gap).cast("bigint") * F.lit(86400)
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * F.lit(3600)
        + F.extract(F.lit("MINUTE"), gap).cast("bigint") * F.lit(60)
    )
    return seconds.cast("double") + F.extract(F.lit("SECOND"), gap).cast("double")
