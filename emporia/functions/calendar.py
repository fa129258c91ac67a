"""Calendar and duration expressions over zone-less timestamps.

Durations are computed with ``timestamp_diff`` on ``TIMESTAMP_NTZ`` values, so they do
not depend on the session time zone (a day across a daylight-saving change is still one
day), and they are turned into fractional days or hours before any aggregation so that
sums of microseconds cannot overflow a long.
"""

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return _col(ts).cast("date")


def midnight(day: Column | str) -> Column:
    """Zone-less timestamp at 00:00:00 of a date."""
    return _col(day).cast("timestamp_ntz")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Calendar year, month and day, ISO-8601 week number and weekday (Monday 0 to
    Sunday 6), all as longs.  The year is the calendar year even where the ISO week
    belongs to the neighbouring year (2017-01-01 is year 2017, week 52)."""
    d = _col(day)
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "week": F.weekofyear(d).cast("long"),
        "weekday": F.weekday(d).cast("long"),
    }


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional days from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional hours from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)


def whole_days_between(start_day: Column | str, end_day: Column | str) -> Column:
    """Whole calendar days from one date to another (negative when ``end`` is earlier)."""
    return F.datediff(_col(end_day), _col(start_day)).cast("long")
