"""Date and time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

Built-ins such as ``date_trunc`` and ``unix_micros`` first cast their input to the session time
zone, which shifts values that fall within a DST transition. These functions avoid that cast.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL {format_duration(duration)}")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval_literal(unit))


def epoch_micros(ts: Column) -> Column:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    return elapsed(timestamp_literal(EPOCH), ts, MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return timestamp_literal(EPOCH) + interval_literal(MICROSECOND) * micros


def time_bucket_index(ts: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized time bucket containing ``ts``, counted from year 1."""
    return elapsed(timestamp_literal(datetime.min), ts, width)


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start time of a bucket from :func:`time_bucket_index`."""
    return timestamp_literal(datetime.min) + interval_literal(width) * bucket_index


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return time_bucket_start(time_bucket_index(ts, HOUR), HOUR)


def day_of(ts: Column) -> Column:
    """Return the date of ``ts``."""
    return ts.cast("date")


def week_start_date(ts: Column) -> Column:
    """Return the Monday of the week containing a timestamp or date."""
    return F.trunc(day_of(ts), "week")


def to_instant(ts: Column) -> Column:
    """Convert ``ts`` to a timezone-aware ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))
