"""Column expressions for log timestamps: ``yyyy-MM-dd HH:mm:ss`` strings without a time zone.

Epoch seconds are computed with date arithmetic instead of timestamp casts, so every day has 24
hours and results do not depend on the session time zone or daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _to_column(time: Column | str) -> Column:
    return F.col(time) if isinstance(time, str) else time


def truncate_to_day(time: Column | str = "action_time") -> Column:
    """Truncate a timestamp string to the day without validating it."""
    return F.substring(time, 1, len("yyyy-MM-dd"))


def truncate_to_hour(time: Column | str = "action_time") -> Column:
    """Truncate a timestamp string to the hour without validating it."""
    return F.substring(time, 1, len("yyyy-MM-dd HH"))


def truncate_to_minute(time: Column | str = "action_time") -> Column:
    """Truncate a timestamp string to the minute without validating it."""
    return F.substring(time, 1, len("yyyy-MM-dd HH:mm"))


def day_number(time: Column | str = "action_time") -> Column:
    """Convert a valid timestamp string to days since 1970-01-01."""
    return F.unix_date(truncate_to_day(time).try_cast("date"))


def starts_with_valid_date(time: Column | str = "action_time") -> Column:
    """Return whether the string starts with a valid date, ignoring any suffix."""
    return _to_column(time).rlike(_DATE_PATTERN) & day_number(time).isNotNull()


def is_valid_time(time: Column | str = "action_time") -> Column:
    """Return whether the string is a valid timestamp in the exact log format."""
    return _to_column(time).rlike(_TIMESTAMP_PATTERN) & day_number(time).isNotNull()


def epoch_seconds(time: Column | str = "action_time") -> Column:
    """Convert a valid timestamp string to seconds since 1970-01-01 00:00:00."""
    hours, minutes, seconds = (
        F.substring(time, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    return (
        day_number(time).cast("bigint") * DAY
        + hours * HOUR
        + minutes * MINUTE
        + seconds
    )


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, F.lit(step))


def format_day(epoch_day: Column) -> Column:
    """Format days since the epoch as a date string. Inverse of :func:`day_number`."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def format_time(seconds: Column) -> Column:
    """Format epoch seconds as a timestamp string. Inverse of :func:`epoch_seconds`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")
