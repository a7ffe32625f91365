"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz '{as_utc(dt).isoformat()}'")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    earliest, latest = (
        (bound - _EPOCH) // _SECOND for bound in (datetime.min, datetime.max)
    )
    return timestamp_literal(_EPOCH) + F.lit(_SECOND) * F.when(
        seconds.between(earliest, latest), seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(_EPOCH), time)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.lit(timedelta(hours=1)) * F.hour(
        time
    )


def is_recent(time: Column, now: datetime, lookback: timedelta = DAY) -> Column:
    """Check whether ``time`` is after ``now - lookback``. Future timestamps count as recent."""
    return time > timestamp_literal(now - lookback)
