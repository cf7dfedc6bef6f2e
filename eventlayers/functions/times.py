"""Date and timestamp expressions. Dates, weeks and hours are computed in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The three parts of an ISO 8601 date-time in extended format.
_DATETIME_TO_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Rewrite rules for other variants: basic format with and without seconds, decimal comma, missing seconds or zone.
_ISO_NORMALIZATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5"),
    (",", "."),
    (rf"\A{_DATETIME_TO_MINUTE_PATTERN}(?!:)", "$0:00"),
    (rf"\A{_DATETIME_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z", "$0Z"),
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast is too lenient: it accepts '2025' and uses the session time zone when there is no offset.
    """
    text = col(text) if isinstance(text, str) else text
    full_pattern = (
        rf"\A{_DATETIME_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
    )
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    iso_text = when(text.rlike(full_pattern), text).otherwise(
        regexp_extract(normalized, full_pattern, 0)
    )
    return iso_text.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a `unix_micros` value to a UTC datetime. Collecting a timestamp directly loses its time zone."""
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift `timestamp` by exactly `duration`. Adding an interval would apply the session time zone's DST rules."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    return _floor_divide(micros_between(start, end), 1_000_000)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the `duration`-long period containing `timestamp`."""
    return _floor_divide(unix_micros(timestamp), to_micros(duration))


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(period_index(timestamp, HOUR) * to_micros(HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def age_in_days(timestamp: Column | str, as_of: Column | date) -> Column:
    """Return the calendar days from the date of `timestamp` to `as_of`; negative for future dates."""
    return datediff(lit(as_of), utc_date(timestamp))
