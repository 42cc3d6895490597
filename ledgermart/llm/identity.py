"""Assigns unique row IDs so that downstream results can be joined back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgermart.operators.numbering import with_running_offset
from ledgermart.operators.staging import stage, stage_result


def with_unique_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each input row as a `row` struct with a unique `id` in key order, nulls last.

    Unique integer keys are used directly as IDs, which takes one pass over the column to verify.
    Otherwise the rows are numbered and materialised, with ties on the key broken by a content
    hash so that the IDs do not depend on partitioning.
    """
    row = struct("*").alias("row")
    if isinstance(docs.schema[key].dataType, IntegralType):
        num_rows, num_distinct_keys = docs.agg(count("*"), count_distinct(key)).first()
        if num_rows == num_distinct_keys:
            return docs.select(col(key).cast("long").alias("id"), row)

    def assign_ids() -> DataFrame:
        # The serial tie-breaker lets the sort spread any number of duplicates across partitions.
        staged = stage(docs.select(row, monotonically_increasing_id().alias("serial")))
        sort_keys = {
            "is_null": col("row")[key].isNull(),
            "key": col("row")[key],
            "content": xxhash64(col("row").cast("string")),
        }
        ranked = with_running_offset(
            staged.withColumns(sort_keys), [*sort_keys, "serial"], lit(1), "id"
        )
        return ranked.select("id", "row")

    return stage_result(docs.sparkSession, assign_ids)
