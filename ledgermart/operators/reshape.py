"""Reshaping helpers for small reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_labelled_rows(
    label_column: str, columns: Sequence[str], entries: Mapping[str, Sequence[Column]]
) -> Column:
    """Generate one row per entry, with its name in `label_column` and its values in `columns`.

    With aggregates as the values, a whole report is computed in one pass over its input.
    """
    return inline(
        array(
            *(
                struct(
                    lit(name).alias(label_column),
                    *(
                        value.alias(column)
                        for column, value in zip(columns, values, strict=True)
                    ),
                )
                for name, values in entries.items()
            )
        )
    )


def count_rows_by_table(
    labels: Sequence[str], tables: Mapping[tuple, DataFrame]
) -> DataFrame:
    """Return one row per table, including empty ones, with its `labels` values and `row_count`."""
    return union_all(
        table.select(*map(lit, label_values), count("*")).toDF(*labels, "row_count")
        for label_values, table in tables.items()
    )
