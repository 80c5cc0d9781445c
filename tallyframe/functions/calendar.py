"""Calendar checks on the separate year, month, day and hour fields.

Observations carry their time as four integers exactly as written in the
line; some are impossible (30 February, day 32, hour 24). These helpers
decide validity without raising under ANSI mode and build UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fields(year, month, day, hour):
    return tuple(F.col(c) if isinstance(c, str) else c for c in (year, month, day, hour))


def is_valid_hour(year="year", month="month", day="day", hour="hour") -> Column:
    """True when year-month-day is a real calendar date and hour is 0-23."""
    y, m, d, h = _fields(year, month, day, hour)
    plausible = (
        y.between(1, 9999) & m.between(1, 12) & d.between(1, 31) & h.between(0, 23)
    )
    month_days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(plausible, d <= month_days).otherwise(F.lit(False))


def observation_date(year="year", month="month", day="day", hour="hour") -> Column:
    """The calendar date, or null when the date or hour is not valid."""
    y, m, d, h = _fields(year, month, day, hour)
    return F.when(is_valid_hour(y, m, d, h), F.make_date(y, m, d))


def observation_epoch_seconds(year="year", month="month", day="day", hour="hour") -> Column:
    """Seconds since 1970-01-01T00:00Z of the observation hour (UTC), or null."""
    y, m, d, h = _fields(year, month, day, hour)
    date = observation_date(y, m, d, h)
    return F.unix_date(date).cast("long") * 86400 + h.cast("long") * 3600
