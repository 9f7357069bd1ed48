"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, format_string, lit, month, pmod, year

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_ntz(time: datetime) -> Column:
    """Convert ``time`` to a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    naive_utc = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (time - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return _epoch() + seconds.cast("interval second")


def second_of_day(time: Column) -> Column:
    """Return the seconds since midnight."""
    return pmod(to_epoch_seconds(time), lit(SECONDS_PER_DAY))


def to_month_key(day: Column) -> Column:
    """Return the month as a ``yyyyMM`` integer, which is cheap to group, sort and partition by."""
    return year(day) * 100 + month(day)


def format_month_key(month_key: Column) -> Column:
    """Format a key from :func:`to_month_key` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_key / 100), month_key % 100)
