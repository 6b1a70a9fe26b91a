"""UTC time buckets that do not depend on the session time zone.

Hours and days are computed from epoch microseconds, so a job gives the same
buckets whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_day_text(ts: Column) -> Column:
    """The UTC day as ``yyyyMMdd``."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyyMMdd")


def utc_hour_text(ts: Column) -> Column:
    """The UTC hour of day as two digits ``HH``."""
    hour = F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day(ts: Column) -> Column:
    """The UTC day as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
