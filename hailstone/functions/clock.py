"""Date and time arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in the spring daylight saving time (DST) gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MINUTE = 60
HOUR = 3600

_ISO_MINUTE = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def time_bucket_index(time_col: str, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of `seconds` from the Unix epoch."""
    return expr(f"floor(unix_timestamp({time_col}) / {seconds})")


def time_bucket_start(time_col: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its bucket of length `seconds`."""
    return expr(
        f"timestampadd(SECOND, floor(unix_timestamp({time_col}) / {seconds}) * {seconds}, {EPOCH})"
    )


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(time_col, HOUR)


def local_hour_start(utc_time_col: str, time_zone: str) -> Column:
    """Convert a UTC timestamp to `time_zone` and truncate it to the hour."""
    # Unlike convert_timezone, from_utc_timestamp resolves the time zone once rather than per row.
    return hour_start(
        f"from_utc_timestamp(timestamp_seconds(unix_timestamp({utc_time_col})), '{time_zone}')"
    )


def month_start(time_col: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return expr(f"trunc(CAST({time_col} AS DATE), 'MONTH')")


def month_label(time_col: str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return expr(f"date_format(CAST({time_col} AS DATE), 'yyyy-MM')")


def is_weekend(time_col: str) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return expr(f"weekday(CAST({time_col} AS DATE)) >= 5")


def parse_minute(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM`` string as ``TIMESTAMP_NTZ``; return null for any other input."""
    return when(text.rlike(_ISO_MINUTE), text.try_cast("timestamp_ntz"))
