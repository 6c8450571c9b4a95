"""UTC arithmetic on ``TIMESTAMP_NTZ`` columns. Results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    month,
    unix_micros,
    weekofyear,
    when,
    year,
)

# Dates and times outside these years are treated as corrupt.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_MIN_EPOCH_SECONDS = int(datetime(FIRST_YEAR, 1, 1, tzinfo=UTC).timestamp())
_END_EPOCH_SECONDS = int(datetime(LAST_YEAR + 1, 1, 1, tzinfo=UTC).timestamp())

# Maps each time-of-day bucket to its last hour (inclusive).
DAY_PARTS = {
    "night": 5,
    "morning": 11,
    "afternoon": 16,
    "evening": 20,
    "late night": 23,
}

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_ZONE = r":[0-9.]+ ?(?:Z|UTC|[+-][0-9:]+)\z"


def epoch_in_range(ticks: Column, per_second: int = 1) -> Column:
    """Return whether a Unix timestamp, at ``per_second`` ticks per second, is within the valid year range."""
    return (ticks >= _MIN_EPOCH_SECONDS * per_second) & (
        ticks < _END_EPOCH_SECONDS * per_second
    )


def date_in_range(date: Column) -> Column:
    """Return whether a date is within the valid year range."""
    return year(date).between(FIRST_YEAR, LAST_YEAR)


def from_epoch_micros(micros: Column) -> Column:
    """Convert Unix epoch microseconds to a UTC timestamp."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.000001' SECOND") * micros
    )


def iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text and convert it to UTC, or return null if invalid. Assumes UTC if there is no offset."""
    offset_adjusted = from_epoch_micros(unix_micros(text.try_cast("timestamp")))
    parsed = when(text.rlike(_ISO_ZONE), offset_adjusted).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return when(text.rlike(_ISO_DATE), parsed)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + expr(
        "INTERVAL '1' HOUR"
    ) * F.hour(timestamp)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return columns for hour, weekday (Monday is 0), ISO week, month, weekend flag and time of day."""
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    return {
        "hour": hour.cast("long"),
        "day_of_week": weekday.cast("long"),
        "week": weekofyear(timestamp).cast("long"),
        "month": month(timestamp).cast("long"),
        "is_weekend": weekday >= 5,
        "time_of_day": coalesce(
            *(when(hour <= last_hour, label) for label, last_hour in DAY_PARTS.items())
        ),
    }
