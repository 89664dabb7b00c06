"""UTC timestamp and date helpers, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset (UTC by default). Return null for any other input.

    The format is validated first because a plain cast also accepts year-only values, time zone names and padding.
    """
    text_with_offset = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_offset.try_cast("timestamp_ltz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed 24-hour periods, rounded down: -1 if ``start`` is one second after ``end``."""
    return _days_since_epoch(timestamp_micros(micros_between(start, end)))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_days_since_epoch(moment).cast("int"))


def _days_since_epoch(moment: Column | str) -> Column:
    """Return whole days since the Unix epoch. Uses seconds because microseconds can lose precision as a double."""
    return floor(unix_seconds(moment) / _SECONDS_PER_DAY)
