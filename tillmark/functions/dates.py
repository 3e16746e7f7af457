"""Date and time column expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Date and time formats used by point-of-sale systems. Year 0000 is invalid.
_YEAR_MONTH_DAY = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_TIME_OF_DAY = r"^(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` or ``M/d/yyyy`` date; return null for other formats or invalid dates.

    Matching a regex first rejects the looser formats that a cast accepts, and avoids the
    exception that a date formatter throws for every row in the other format.
    """
    text = F.trim(text)
    iso = F.when(text.rlike(_YEAR_MONTH_DAY), text).when(
        text.rlike(_MONTH_DAY_YEAR), F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    )
    return iso.try_cast("date")


def parse_time(text: Column | str) -> Column:
    """Normalise a 24-hour time to ``HH:mm:ss``; return null for invalid input."""
    text = F.trim(text)
    return F.when(text.rlike(_TIME_OF_DAY), F.lpad(text, 8, "0"))


def hour_of_day(time: Column | str) -> Column:
    """Extract the hour (0 to 23) from an ``HH:mm:ss`` time."""
    return F.substring(time, 1, 2).cast("int")


def second_of_day(time: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight."""
    minute = F.substring(time, 4, 2).cast("int")
    second = F.substring(time, 7, 2).cast("int")
    return hour_of_day(time) * 3600 + minute * 60 + second


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``, wrapping at midnight."""
    seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_midnight(timestamp: Column) -> Column:
    """Check whether a local timestamp is exactly midnight."""
    return timestamp == timestamp.cast("date").cast("timestamp_ntz")
