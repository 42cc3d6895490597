"""Consecutive row numbers in a global order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    inline,
    isnull,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from ledgermart.functions.bits import bit_mask, count_bits_below, word_index
from ledgermart.operators.staging import stage

POSITION_COLUMNS = ("_stretch", "_position")

# A block has at most 16,384 rows, so an id gap between two files of one task affects few rows.
_BLOCK_BITS = 14


def with_running_offset(
    rows: DataFrame, order_by: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add column `name` with the total weight of all preceding rows. `order_by` must be unique.

    Rows are range-partitioned and staged to fix the boundaries. Each partition is then summed
    independently and offset by the preceding ones; only one total per partition is collected.
    """
    staged = stage(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(staged.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    start_offsets = ", ".join(
        f"{start}L" for start in accumulate(ordered_totals, initial=0)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        expr(f"array({start_offsets})[_range]")
        + F.sum(weight).over(running_window)
        - weight
    )
    return staged.withColumn(name, offset).drop("_range")


def build_rank_index(rows: DataFrame, id_column: str) -> DataFrame:
    """Build a compact bitmap index that `with_rank` uses to rank unique integer ids.

    Each row covers 64 consecutive ids, with a bit for each id present and the count of smaller ids.
    """
    ids = col(id_column)
    words = rows.groupBy(word_index(ids).alias("_word")).agg(
        bit_or(bit_mask(ids)).alias("_present")
    )
    index = with_running_offset(words, ["_word"], bit_count("_present"), "_before")
    return stage(index, compact=True)


def with_position(rows: DataFrame, id_column: str) -> DataFrame:
    """Add the `POSITION_COLUMNS`: each row's block and its position by id within its partition."""
    block, position = POSITION_COLUMNS
    return (
        rows.sortWithinPartitions(id_column)
        .withColumn(position, monotonically_increasing_id())
        .withColumn(block, shiftright(position, _BLOCK_BITS))
    )


def with_rank(
    rows: DataFrame, index: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Add column `name` with each id's 1-based rank in an index from `build_rank_index`."""
    ids = col(id_column)
    return (
        rows.withColumn("_word", word_index(ids))
        .join(index, "_word", "left")
        .withColumn(name, col("_before") + count_bits_below(col("_present"), ids) + 1)
        .drop(*index.columns)
    )


def with_rank_by_position(
    rows: DataFrame, stored_df: DataFrame, index: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Rank indexed rows like `with_rank`, using their `with_position` columns in `stored_df`.

    If a block's first and last rows have the same offset between rank and position, no other id
    falls between them and the offset applies to the whole block. Only rows in non-contiguous
    blocks are joined to the index.
    """
    block, position = POSITION_COLUMNS
    row = struct(position, id_column)
    offset = col(name) - col(position)
    bounds = stored_df.groupBy(block).agg(array(F.min(row), F.max(row)).alias("ends"))
    is_contiguous = (count(offset) == 2) & (F.min(offset) == F.max(offset))
    block_offsets = stage(
        with_rank(bounds.select(block, inline("ends")), index, id_column, name)
        .groupBy(block)
        .agg(when(is_contiguous, F.min(offset)).alias("_shift"))
    )
    joined = rows.join(broadcast(block_offsets), block)
    needs_lookup = isnull("_shift")
    ranked = joined.where(~needs_lookup).withColumn(name, col(position) + col("_shift"))
    if not block_offsets.where(needs_lookup).isEmpty():
        ranked = ranked.unionByName(
            with_rank(joined.where(needs_lookup), index, id_column, name)
        )
    return ranked.drop("_shift", *POSITION_COLUMNS)
