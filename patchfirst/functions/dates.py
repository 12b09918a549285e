"""Conversions between timestamps and dates in UTC, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp_col: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(_to_utc(dt))


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime. Naive datetimes are treated as UTC."""
    return _to_utc(dt).date()


def to_utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
