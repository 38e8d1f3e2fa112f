"""Time bucketing that is independent of the session and system time zones.

`date_trunc` uses the session time zone and shifts a `timestamp_ntz` that falls in a DST
transition, so `timestamp` and `timestamp_ntz` columns have separate functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    from_utc_timestamp,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    to_timestamp_ntz,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1)
MICROSECONDS_PER_GRAIN = {
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_TIME_FIELDS_BY_GRAIN = {"minute": (hour, minute), "hour": (hour,), "day": ()}


def instant(dt: datetime | None = None) -> Column:
    """Return an aware datetime as a `timestamp`. Defaults to now, constant within a query."""
    if dt is None:
        return current_timestamp()
    if dt.tzinfo is None:
        raise ValueError(f"{dt} names no time zone, so it is no instant")
    return lit(dt)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a naive datetime as a `timestamp_ntz` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"{dt} names a time zone, which a wall time would lose")
    return lit(dt.isoformat()).cast("timestamp_ntz")


def utc_bucket(timestamp: str | Column, grain: str) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROSECONDS_PER_GRAIN[grain])))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = unix_seconds(utc_bucket(timestamp, "day")) / 86_400
    return date_from_unix_date(days.cast("int"))


def local_date(timestamp: str | Column, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in `time_zone`."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_midnight(date: str | Column, time_zone: str) -> Column:
    """Return the timestamp at which a date starts in `time_zone`."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("bigint") * 86_400), time_zone
    )


def ntz_bucket(timestamp: str | Column, grain: str) -> Column:
    """Truncate a `timestamp_ntz` to the start of its minute, hour or day."""
    since_midnight = make_dt_interval(
        lit(0), *(extract(timestamp) for extract in _TIME_FIELDS_BY_GRAIN[grain])
    )
    return to_timestamp_ntz(to_date(timestamp)) + since_midnight


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday on or before a date or `timestamp_ntz`."""
    return trunc(to_date(timestamp), "week")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two `timestamp_ntz` columns, as a decimal to keep sums exact."""
    return (col(end) - col(start)).cast("decimal(18, 6)")


def to_utc_ntz(timestamp: str | Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )
