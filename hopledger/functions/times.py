"""Conversions between epoch values and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopledger.functions.amounts import int_div
from hopledger.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

Instant = datetime | Column


def instant(moment: Instant) -> Column:
    """Return ``moment`` as a UTC timestamp column. Naive datetimes are assumed to be in UTC."""
    if isinstance(moment, Column):
        return moment
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def in_time_range(
    ts: ColumnOrName, start: Instant | None, end: Instant | None
) -> Column:
    """Check whether ``ts`` is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= as_column(ts) >= instant(start)
    if end is not None:
        condition &= as_column(ts) <= instant(end)
    return condition


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours} HOURS")


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * as_column(micros)


def from_nanos(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding half up to microseconds."""
    return from_micros(int_div(int_div(nanos, 500) + 1, 2))


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return from_micros(as_column(seconds).cast("long") * MICROS_PER_SECOND)


def truncate_nanos_to_hour(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp truncated to the hour, without rounding first."""
    return from_seconds(
        int_div(nanos, SECONDS_PER_HOUR * NANOS_PER_SECOND) * SECONDS_PER_HOUR
    )


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return to_utc_date(ts).cast("timestamp_ntz") + hours_interval(1) * F.hour(ts)


def to_utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(ts).cast("date")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return int_div(
        micros_between(start, end), SECONDS_PER_DAY * MICROS_PER_SECOND
    ).cast("int")
