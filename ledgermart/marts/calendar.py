"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    last_day,
    month,
    quarter,
    sequence,
    trunc,
    year,
)

from ledgermart.functions.dates import year_month


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per day from the first invoice date to the last, including inactive days.

    If the data ends mid-month, that month's days are flagged so dashboards do not show the partial
    month as a drop in sales. The result is empty if no line has a date.
    """
    day, last_date = col("date"), col("last")
    date_range = lines.agg(
        F.min("invoice_date").cast("date").alias("first"),
        F.max("invoice_date").cast("date").alias("last"),
    )
    return date_range.select(
        explode(sequence("first", "last")).alias("date"), last_date
    ).select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(trunc(day, "month"), "MMMM").alias("month_name"),
        year_month(day).alias("year_month"),
        trunc(day, "month").alias("month_start"),
        (day == last_day(day)).alias("is_month_end"),
        (last_day(day) > last_date).alias("is_last_incomplete_month"),
    )
