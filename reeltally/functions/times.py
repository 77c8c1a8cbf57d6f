"""Date and ``timestamp_ntz`` arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("month_start")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week").alias("week_start")


def day_literal(day: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone shifts and calendar rebasing."""
    return F.lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return day_literal(day).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in a DST gap."""
    parts = (extract(timestamp) for extract in (F.year, F.month, F.day, F.hour))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods (not calendar days) from ``start`` to ``end``, truncating toward 0."""
    return F.extract(F.lit("DAY"), _to_column(end) - _to_column(start)).cast("bigint")


def full_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count seconds from ``start`` to ``end``, truncating toward 0."""
    return (_to_column(end) - _to_column(start)).cast("bigint")
