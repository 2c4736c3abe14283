"""Helpers for plant-local time. Timestamps are TIMESTAMP_NTZ, and results do not depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return the timestamp literal shared by all rows of a run: `run_time`, defaulting to the time of this call."""
    return timestamp_ntz_literal(run_time or datetime.now())


def format_day(column: str) -> Column:
    """Format a timestamp column as yyyy-MM-dd."""
    return expr(f"string(date({column}))")


def month_sql(column: str) -> str:
    """Return a SQL expression that formats a timestamp or date column as yyyy-MM."""
    return f"substring(string(date({column})), 1, 7)"


def format_month(column: str) -> Column:
    """Format a timestamp or date column as yyyy-MM."""
    return expr(month_sql(column))


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two timestamp columns, including fractional seconds."""
    return expr(f"CAST({end} - {start} AS decimal(18,6))")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp column to seconds since the Unix epoch, rounded down."""
    return whole_seconds_between(_EPOCH, column)
