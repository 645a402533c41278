"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def _to_utc_ntz(timestamp: str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as YYYYMMDD_HHMMSS in UTC."""
    return F.translate(_to_utc_ntz(timestamp).cast("string"), " -:", "_")
