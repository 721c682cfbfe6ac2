"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def as_utc(value: date) -> datetime:
    """Convert to a UTC datetime, treating a date as midnight and a naive datetime as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def from_epoch_micros(epoch_us: int | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown to Parquet and JDBC scans."""
    return F.timestamp_micros(F.lit(epoch_us).cast("bigint"))


def timestamp_literal(value: date) -> Column:
    return from_epoch_micros(to_micros(as_utc(value) - EPOCH))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded toward negative infinity."""
    epoch_us = F.unix_micros(timestamp)
    period_us = F.lit(to_micros(period))
    return F.call_function("div", epoch_us - F.pmod(epoch_us, period_us), period_us)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    epoch_us = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(to_micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime, defaulting to UTC. Return null for any other format.

    Spark's cast also accepts partial values such as ``2025`` or a time without a date, and parses
    strings without an offset in the session time zone, so the format is validated and the offset
    made explicit before casting.
    """
    text_with_offset = (
        F.when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_offset.try_cast("timestamp_ltz")
