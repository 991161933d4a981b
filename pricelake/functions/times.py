"""UTC date and timestamp helpers. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike, column
from pricelake.functions.numbers import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Date and timestamp formats for JSON messages and CSV files.
TEXT_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date; null for any other format or an invalid calendar date."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone as UTC. Fractional seconds are optional."""
    is_iso = text.rlike(rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z")
    return F.when(is_iso, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def interval_start(timestamp: ColumnLike, interval_micros: Column | int) -> Column:
    """Round `timestamp` down to a multiple of `interval_micros`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros)))


def add_micros(timestamp: ColumnLike, micros: int) -> Column:
    """Add a fixed number of microseconds to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        integer_divide(micros - F.pmod(micros, F.lit(DAY)), DAY).cast("int")
    )


def epoch_hour(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return integer_divide(F.unix_micros(interval_start(timestamp, HOUR)), HOUR)


def format_utc_hour(timestamp: ColumnLike) -> Column:
    """Format the UTC hour of day as two digits."""
    return F.lpad(
        integer_divide(F.pmod(F.unix_micros(timestamp), F.lit(DAY)), HOUR).cast(
            "string"
        ),
        2,
        "0",
    )


def day_partition_columns(day: ColumnLike) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition columns for a date."""
    day = column(day)
    return {
        "year": F.date_format(day, "yyyy"),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
    }


def hour_partition_columns(timestamp: ColumnLike) -> dict[str, Column]:
    """Return the zero-padded `year`, `month`, `day` and `hour` partition columns for a timestamp."""
    return {
        **day_partition_columns(utc_date(timestamp)),
        "hour": format_utc_hour(timestamp),
    }
