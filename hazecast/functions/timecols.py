"""Time parsing, wall clocks, calendar features and request windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_time(text: Column) -> Column:
    """Provider time text such as ``2025-07-14T05:00`` to a zone-less timestamp.

    Unparseable text gives null rather than failing the whole job.
    """
    return text.try_cast("timestamp_ntz")


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """Seconds since 1970-01-01 UTC as a zone-less timestamp on the UTC clock."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr(EPOCH_NTZ))


def local_wall_clock(epoch_seconds: Column, tz: Column) -> Column:
    """Seconds since 1970-01-01 UTC as the zone-less wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall_clock(epoch_seconds))


def with_calendar(df, time_col: str = "time"):
    """Add ``dayofweek`` (Monday = 0), ``hour`` and ``month`` from a time column."""
    t = F.col(time_col)
    return (
        df.withColumn("dayofweek", F.weekday(t).cast("int"))
        .withColumn("hour", F.hour(t).cast("int"))
        .withColumn("month", F.month(t).cast("int"))
    )


def as_date(value) -> dt.date:
    """Accept a ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(day) -> Column:
    """Midnight of a date as a zone-less timestamp literal."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def in_days(time_col: Column, start, end) -> Column:
    """Half-open local-day window ``[start, end)`` on a zone-less time column."""
    return (time_col >= day_start(start)) & (time_col < day_start(end))


def in_date_columns(time_col: Column, start_date: Column, end_date: Column) -> Column:
    """Half-open window between two DATE columns, on a zone-less time column."""
    return (time_col >= start_date.cast("timestamp_ntz")) & (time_col < end_date.cast("timestamp_ntz"))
