"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from ledgermart.schema import to_ddl
from ledgermart.sources.tables import TABLE_TYPES, conform_to_schema, table_path
from ledgermart.sources.workbooks import FOLDER_OPTIONS

# Limit micro-batch size so that a backlog is processed and checkpointed incrementally.
_BATCH_BYTES_PER_CORE = 128 * 2**20

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, picking up Parquet files as they are added."""
    column_types = TABLE_TYPES[table_name]
    reader = _build_stream_reader(spark, files_per_batch).schema(to_ddl(column_types))
    # A literal stream path must be a directory; a glob also matches a single-file table.
    return conform_to_schema(
        reader.parquet(table_path(data_dir, "{" + table_name + "}")), column_types
    )


def stream_workbook_folder(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_path` and `content` of workbooks uploaded anywhere under `input_dir`."""
    reader = (
        _build_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    uploads = reader.options(**FOLDER_OPTIONS).load(str(input_dir))
    return uploads.select(col("path").alias("file_path"), "content")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes)
