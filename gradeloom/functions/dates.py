"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    quarter,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(timestamp: Column) -> Column:
    """Return the UTC quarter as a string that sorts chronologically, such as ``2024Q3``."""
    date = utc_date(timestamp)
    return format_string("%04dQ%d", year(date), quarter(date))
