"""Timestamp arithmetic and formatting, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    get_json_object,
    lit,
    month,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
    unix_seconds,
    year,
)

LOCAL_ZONE = "Africa/Nairobi"
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Datetime patterns for dashboard labels.
DATE_FORMAT = "EEEE, dd MMM yyyy"
TIME_FORMAT = "HH:mm"
DAY_TIME_FORMAT = "dd MMM, HH:mm"
HOUR_FORMAT = "HH:00"

_SECONDS_PER_HOUR = 3_600
_MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a literal. A naive one would be machine-dependent."""
    if dt.utcoffset() is None:
        raise ValueError(f"The time {dt} needs a time zone")
    return lit(dt.isoformat()).cast("timestamp")


def hour_index(ts: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(ts) / _SECONDS_PER_HOUR)


def hour_of_day(ts: Column) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(hour_index(ts), lit(HOURS_PER_DAY))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(hour_index(ts) * _SECONDS_PER_HOUR)


def year_month_key(ts: Column) -> Column:
    """Return the UTC year and month as a yyyyMM integer, such as 202512."""
    date = date_from_unix_date(floor(hour_index(ts) / HOURS_PER_DAY).cast("int"))
    return year(date) * 100 + month(date)


def add_hours(ts: Column, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp_micros(unix_micros(ts) + hours * _MICROS_PER_HOUR)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours; negative if `end` precedes `start`."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def to_local_time(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in `zone`, as a `timestamp_ntz`."""
    local_micros = unix_micros(from_utc_timestamp(ts, zone))
    return timestamp_add(
        "MICROSECOND", local_micros, lit("1970-01-01").cast("timestamp_ntz")
    )


def from_utc_ntz(ts_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    return concat(ts_ntz.cast("string"), lit("Z")).cast("timestamp")


def format_timestamp(ts: Column, pattern: str, zone: str = "UTC") -> Column:
    """Format a timestamp in `zone`, with English day and month names.

    The JSON writer is the only built-in formatter that accepts a time zone; `date_format` always
    uses the session time zone.
    """
    options = {"timestampFormat": pattern, "timeZone": zone}
    return get_json_object(to_json(struct(ts.alias("label")), options), "$.label")
