"""Split lines on the quarantine flag set by the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart.schema import FLAG


def quarantined(lines: DataFrame) -> DataFrame:
    """Return the lines flagged for quarantine, unchanged."""
    return lines.where(col(FLAG))


def kept(lines: DataFrame) -> DataFrame:
    """Return the non-quarantined lines, treating a null flag as false."""
    return lines.where(col(FLAG).isNull() | ~col(FLAG))
