"""Queries that run the streaming jobs against a data directory.

Each processes all available input, stops and returns its table. Rerunning with the same `output`
resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators.staging import create_scratch_folder
from ledgermart.sources.tables import read_table
from ledgermart.streaming import jobs
from ledgermart.streaming.sources import stream_table


def stream_workbook_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each uploaded workbook exactly once and return the accepted lines."""
    uploads = stream_table(spark, data_dir, "workbook_files")
    landing_sink = jobs.build_workbook_landing_sink(
        uploads, output or create_scratch_folder(spark)
    )
    landing_sink.drain()
    return jobs.read_landed_intake(landing_sink).invoice_lines


def stream_line_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each delivered line to quarantine, sales, returns or service."""
    deliveries = stream_table(spark, data_dir, "delivered_lines")
    routed_df = jobs.build_line_routing_sink(
        deliveries, output or create_scratch_folder(spark)
    ).drain()
    return routed_df.select(
        "delivery_row",
        "destination",
        "line_type",
        "stock_code_norm",
        "customer_id_norm",
        "country_norm",
        "channel_norm",
        "line_amount",
    )


def stream_deduplication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop flagged lines and exact duplicates, regardless of when the duplicates arrive."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return jobs.build_deduplication_sink(
        lines, output or create_scratch_folder(spark)
    ).drain()


def stream_same_day_cancellations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain a table of same-day cancellation groups."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return jobs.build_cancellation_sink(
        lines, output or create_scratch_folder(spark)
    ).drain()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate deliveries into provisional daily sales and returns per region and channel."""
    deliveries = stream_table(spark, data_dir, "delivered_lines")
    regions = read_table(spark, data_dir, "country_regions")
    return jobs.build_daily_sales_sink(
        deliveries, regions, output or create_scratch_folder(spark)
    ).drain()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly row and anomaly counts for delivered lines."""
    deliveries = stream_table(spark, data_dir, "delivered_lines")
    return jobs.build_quality_monitor_sink(
        deliveries, output or create_scratch_folder(spark)
    ).drain()
