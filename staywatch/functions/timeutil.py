"""Time helpers that do not depend on the session time zone.

Every calendar unit in the reports is UTC, so hours and days are computed from
epoch microseconds rather than from the session's local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts: Column) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_micros(floor_micros(micros(ts), seconds * MICROS_PER_SECOND))


def floor_micros(us: Column, step: int) -> Column:
    """``us`` rounded down to a multiple of ``step`` with exact integer arithmetic."""
    return us - F.pmod(us, F.lit(step))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the UTC hour."""
    return floor_to(ts, 3_600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    day_start = floor_micros(micros(ts), MICROS_PER_DAY)
    return F.date_from_unix_date((day_start / F.lit(MICROS_PER_DAY)).cast("int"))
