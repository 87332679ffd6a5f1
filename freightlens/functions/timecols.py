"""Time arithmetic on ``timestamp_ntz`` columns, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def departure(actual: Column, estimate: Column) -> Column:
    """Actual departure when known, else the estimate."""
    return F.coalesce(actual, estimate)


def midnight(d: Column) -> Column:
    """A date as the timestamp of its midnight."""
    return d.cast("timestamp_ntz")


def hour_boundary_hours(start: Column, end: Column) -> Column:
    """Absolute number of hour boundaries between two timestamps.

    Both ends are truncated to the hour first, so 10:59 -> 11:01 counts 1.
    """
    a = F.date_trunc("HOUR", start)
    b = F.date_trunc("HOUR", end)
    return F.abs(F.timestamp_diff("HOUR", a, b)).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def exact_hours(start: Column, end: Column) -> Column:
    """Hours from start to end as an exact decimal (12 fractional digits)."""
    return micros_between(start, end).cast("decimal(20,0)") / F.lit(MICROS_PER_HOUR).cast("decimal(11,0)")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from start to end as a double (may be negative)."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def add_hours(ts: Column, hours: Column) -> Column:
    """Timestamp plus a number of hours, rounded to the microsecond."""
    micros = F.round(hours.cast("double") * F.lit(float(MICROS_PER_HOUR)), 0).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ts)
