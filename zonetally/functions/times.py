"""Timestamp helpers. All timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetally.functions.columns import column


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. A plain ``lit`` would shift it by the system time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to naive UTC."""
    return timestamp_literal(datetime(1970, 1, 1)) + F.lit(
        timedelta(microseconds=1)
    ) * F.unix_micros(timestamp)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO-8601, with six fractional digits only if the microseconds are nonzero."""
    text = F.replace(column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    full_length = len("0000-00-00T00:00:00.000000")
    return F.when(text.contains("."), F.rpad(text, full_length, "0")).otherwise(text)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour. ``date_trunc`` would convert through the session time zone."""
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (column(end) - column(start)).cast("bigint")
