"""Microsecond-precision timestamp arithmetic that does not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, when

MICROS_PER_DAY = 86_400_000_000

# Options for to_json and from_json, whose default formats only have millisecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_MICROSECOND = "INTERVAL '0.000001' SECOND"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. Naive datetimes are treated as UTC."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a timestamp; return null for other formats and invalid timestamps."""
    return when(text.rlike(_TIMESTAMP_PATTERN + r"\z"), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date; return null for other formats and invalid dates."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference in microseconds, negative if ``end`` is before ``start``."""
    return call_function("div", end - start, expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def days_between(start: Column, end: Column) -> Column:
    """Return the difference in fractional days of 86,400 seconds."""
    return micros_between(start, end) / MICROS_PER_DAY


def add_micros(timestamp: Column, micros: Column) -> Column:
    return timestamp + expr(_MICROSECOND) * micros
