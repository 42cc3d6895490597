"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.session import LARGE_DICTIONARIES, get_compact_codec
from ledgermart.sinks.layout import Layout
from ledgermart.sinks.order import sort_for_output


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame backed by the written files.

    With `partition_by`, the output is partitioned on that column to allow partition pruning, and
    each file is sorted by `sort_by`. Disabling `rebalance` skips the shuffle, so every task
    writes a file to each output partition for which it has rows.
    """
    reader = df.sparkSession.read.schema(df.schema)
    options = {**LARGE_DICTIONARIES, "compression": get_compact_codec(df.sparkSession)}
    if partition_by is None:
        df.write.mode("overwrite").options(**options).parquet(path)
        return reader.parquet(path)
    # Rebalancing produces fewer, evenly sized files per partition and splits skewed partitions.
    balanced_df = df.hint("rebalance", partition_by) if rebalance else df
    sorted_df = balanced_df.sortWithinPartitions(partition_by, *sort_by)
    sorted_df.write.mode("overwrite").options(**options).partitionBy(
        partition_by
    ).parquet(path)
    written_df = reader.parquet(path).select(*df.columns)
    # An empty partitioned write has no data files; rewrite it unpartitioned to keep it readable.
    return written_df if written_df.inputFiles() else write_parquet(df.limit(0), path)


def save(df: DataFrame, output: str | None, layer: str, table_name: str) -> DataFrame:
    """Write a table to its layer under the `output` root and read it back."""
    path = Layout.at(df.sparkSession, output).path(layer, table_name)
    return write_parquet(sort_for_output(df, table_name), path)


def read_parts(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet paths, returning an empty DataFrame if there are none."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)
