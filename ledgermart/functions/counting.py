"""Null-safe conditions and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely stored or negated."""
    return coalesce(condition, lit(False))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if there are none."""
    value = col(column) if isinstance(column, str) else column
    filtered = value if condition is None else when(condition, value)
    return coalesce(F.sum(filtered), lit(0))
