"""Date and time expressions that are independent of the session time zone.

`date_format` and `date_trunc` convert through the session time zone and shift timestamps that fall
in a daylight-saving gap, so these helpers use dates and string casts instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, month, substring_index, year


def invoice_day() -> Column:
    """Return `invoice_date` cast to a date."""
    return col("invoice_date").cast("date")


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)


def month_number(date: Column) -> Column:
    """Return the number of months since year zero, for computing calendar month differences."""
    return year(date) * 12 + month(date) - 1


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(timestamp.cast("string"), ".", 1)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    date_and_hour = substring_index(timestamp.cast("string"), ":", 1)
    return concat(date_and_hour, lit(":00:00")).cast("timestamp_ntz")
