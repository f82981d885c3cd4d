"""UTC date and duration helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    transform,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = sequence(lit(0), lit((end_date - start_date).days), lit(1))
    return explode(transform(offsets, lambda offset: date_add(lit(start_date), offset)))


def gap_exceeds_hours(start_ts: Column, end_ts: Column, hours: Column) -> Column:
    """Check whether ``end_ts`` is strictly more than ``hours`` after ``start_ts``, with microsecond precision."""
    return (
        unix_micros(end_ts) - unix_micros(start_ts)
        > hours.cast("bigint") * MICROS_PER_HOUR
    )
