"""Date and time helpers for timestamp columns.

Values are derived from epoch time, so results never depend on the session or system time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def _to_local_time(instant: Column | str, zone: str) -> Column | str:
    return instant if zone == "UTC" else from_utc_timestamp(instant, zone)


def calendar_date(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the timestamp's date in the given time zone, accounting for daylight saving time."""
    return date_from_unix_date(epoch_day(_to_local_time(instant, zone)))


def month_start(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(calendar_date(instant), "month")


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the timestamp's hour (0-23) in the given time zone."""
    since_midnight = pmod(
        unix_seconds(_to_local_time(instant, zone)), lit(SECONDS_PER_DAY)
    )
    return floor(since_midnight / SECONDS_PER_HOUR).cast("int")


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add a number of seconds to the timestamp."""
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
