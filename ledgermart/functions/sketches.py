"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    value = col(column)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)
