"""Exact distinct counts in every cell of a cube.

A plain cube replicates each row for every grouping set, and a distinct count must shuffle all those
copies. Here the values of the last dimension are first packed into a bitmap, which collapses an
entity's rows along that dimension, so only the other dimensions multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    count,
    get,
    getbit,
    grouping_id,
    lit,
    posexplode,
    when,
)

from ledgermart.functions.bits import WORD_BITS, bit_mask, word_index


def cube_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    last_values: Sequence[str],
    entity: str,
    name: str,
) -> DataFrame:
    """Count the distinct non-null entities in each non-empty cube cell, as column `name`.

    `last_values` lists every value of the last dimension, which must be low-cardinality and
    non-null. Column `grouping` is the cell's `grouping_id` in a cube over the dimensions.
    """
    *dims, last_dim = dimensions
    bit_index = array_position(lit(list(last_values)), col(last_dim)) - 1
    word_columns = [
        f"_word_{index}" for index in range(len(last_values) // WORD_BITS + 1)
    ]
    bitmaps = (
        df.where(col(entity).isNotNull())
        .groupBy(entity, *dims)
        .agg(
            *(
                bit_or(when(word_index(bit_index) == index, bit_mask(bit_index))).alias(
                    word
                )
                for index, word in enumerate(word_columns)
            )
        )
    )

    subsets = [
        subset for size in range(len(dims) + 1) for subset in combinations(dims, size)
    ]
    cubed = bitmaps.groupingSets(
        [(entity, *subset) for subset in subsets], entity, *dims
    ).agg(
        grouping_id().alias("grouping"),
        *(bit_or(word).alias(word) for word in word_columns),
    )

    value_counts = (
        F.sum(getbit(word_columns[index // WORD_BITS], lit(index % WORD_BITS)))
        for index in range(len(last_values))
    )
    counts = cubed.groupBy("grouping", *dims).agg(
        array(*value_counts, count("*")).alias(name)
    )
    value = get(lit(list(last_values)), col("slot"))
    return (
        counts.select("grouping", *dims, posexplode(name).alias("slot", name))
        .where(col(name) > 0)
        .select(
            (col("grouping") * 2 + value.isNull().cast("int")).alias("grouping"),
            *dims,
            value.alias(last_dim),
            name,
        )
    )
