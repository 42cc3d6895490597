"""Size estimates and partition tuning. None of these helpers triggers a Spark job."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermart.session import overriding

# Invoice lines expand about 15x from Parquet to memory, so this gives roughly 250 MB per task.
_STORED_BYTES_PER_PARTITION = 16 * 2**20
_MAX_PARTITIONS = 100_000

# On-disk and shuffle sizes of about 600,000 invoice lines, which a task can sort without spilling.
_SORTABLE_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

# Shuffled keys expand about 15x in a hash table, and one task may build several hash tables.
_HASHABLE_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * 2**20,
}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def size_shuffles_for(source: DataFrame) -> AbstractContextManager:
    """Temporarily scale shuffle partitions to the input's on-disk size, unless set by the user."""
    spark = source.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    partitions_by_size = min(
        estimated_bytes(source) // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    num_partitions = max(partitions_by_size, 2 * spark.sparkContext.defaultParallelism)
    return overriding(
        spark, {conf_key: spark.conf.get(conf_key, None) or str(num_partitions)}
    )


def size_tasks_for_sort(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap split and partition sizes so that tasks can sort without spilling."""
    return overriding(spark, _cap_size_settings(spark, _SORTABLE_BYTES))


def size_tasks_for_aggregation(source: DataFrame) -> AbstractContextManager:
    """Temporarily cap task sizes so that aggregating a larger input uses more tasks.

    Shuffles start with at least one partition per split, unless the user has set that number.
    """
    spark = source.sparkSession
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_splits = (
        estimated_bytes(source) // _HASHABLE_BYTES["spark.sql.files.maxPartitionBytes"]
    )
    # Only file sources have a known size; Spark assumes any other input is very large.
    target_count = min(num_splits, _MAX_PARTITIONS) if source.inputFiles() else 0
    partitions = spark.conf.get(conf_key, None) or str(
        max(target_count, shuffle_partitions(source))
    )
    return overriding(
        spark, {**_cap_size_settings(spark, _HASHABLE_BYTES), conf_key: partitions}
    )


def has_split_per_core(df: DataFrame) -> bool:
    """Return whether the input is large enough to give every core a full split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return estimated_bytes(df) >= num_cores * _get_sql_conf(df).filesMaxPartitionBytes()


def repartition_small_input(df: DataFrame, by: str) -> DataFrame:
    """Repartition a small input across all cores for compute-intensive processing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if has_split_per_core(df) else df.repartition(num_cores, by)


def _cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> dict[str, str]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        conf_key: str(
            min(
                max_bytes, parse_bytes(spark.conf.get(conf_key, None) or str(max_bytes))
            )
        )
        for conf_key, max_bytes in sizes.items()
    }


def _get_sql_conf(df: DataFrame) -> Any:
    """Return the session's SQLConf, with sizes such as 10MB already parsed."""
    return df.sparkSession._jsparkSession.sessionState().conf()
