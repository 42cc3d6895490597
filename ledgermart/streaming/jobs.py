"""Streaming job builders. Each takes a stream and output directory and returns an unstarted sink.

No job sets a watermark: late lines must always count toward their own day and cannot be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit, when

from ledgermart.cleaning.cancellations import (
    GROUP_COLUMNS,
    is_balanced,
    leg_counts,
    with_match_key,
)
from ledgermart.cleaning.classify import classify, is_line_type
from ledgermart.cleaning.normalize import NORMALIZED_COLUMNS, normalize, with_clean_code
from ledgermart.cleaning.quarantine import kept
from ledgermart.functions.dates import hour_start, invoice_day
from ledgermart.functions.money import cents_total
from ledgermart.marts.countries import COUNTRY
from ledgermart.marts.customers import filter_identified_lines
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import FLAG, OTHER, RAW_COLUMNS, RETURN, SALE, TRADE_TYPES
from ledgermart.sinks.keyed import DELETED
from ledgermart.sources.coercion import REJECTED_FOR
from ledgermart.sources.workbooks import (
    SHEET_NAME,
    Intake,
    decode,
    passed_over,
    split_intake,
)
from ledgermart.streaming.sinks import AppendSink, UpsertSink

OUTCOME = "outcome"
LATE_AFTER_DAYS = 7


def build_workbook_landing_sink(
    workbooks: DataFrame, output_dir: str, sheet_name: str = SHEET_NAME
) -> AppendSink:
    """Ingest each uploaded path once. `read_landed_intake` splits the table into lines and rejects.

    Lines, rejected rows and workbook reports are written to separate partitions in one commit.
    Each workbook is fully validated first, so a truncated or corrupt file yields only its report.
    """
    outcome = (
        when(col("sheet_row").isNull(), "workbooks")
        .when(col(REJECTED_FOR).isNull(), "invoice_lines")
        .otherwise("rejected_rows")
    )
    decoded_df = decode(
        workbooks.dropDuplicates(["file_path"]), sheet_name, check_first=True
    )
    return AppendSink(
        decoded_df.withColumn(OUTCOME, outcome), output_dir, partition_by=[OUTCOME]
    )


def read_landed_intake(
    landing_sink: AppendSink, input_dir: str | None = None
) -> Intake:
    """Read the records accepted and rejected so far by a `build_workbook_landing_sink` sink.

    Pass the watched directory as `input_dir` to also report its empty and hidden files, which
    file streams skip. They count as rejected for as long as they remain in the directory.
    """
    decoded_df = landing_sink.read().drop(OUTCOME)
    if input_dir is not None:
        skipped_df = passed_over(landing_sink.spark, input_dir).join(
            decoded_df, "file_path", "left_anti"
        )
        decoded_df = decoded_df.unionByName(decode(skipped_df))
    return split_intake(decoded_df)


def build_line_routing_sink(
    deliveries: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> AppendSink:
    """Deduplicate, normalize and classify delivered lines, partitioning them by `destination`."""
    destination = (
        when(col(FLAG), "quarantine")
        .when(is_line_type(SALE), "sales")
        .when(is_line_type(RETURN), "returns")
        .otherwise("service")
    )
    classified_df = classify(
        normalize(deduplicate_by_key(deliveries, ["delivery_row"]), rules), rules
    )
    routed_df = classified_df.select(
        *deliveries.columns,
        *NORMALIZED_COLUMNS,
        "line_type",
        destination.alias("destination"),
    )
    return AppendSink(routed_df, output_dir, partition_by=["destination"])


def build_deduplication_sink(lines: DataFrame, output_dir: str) -> AppendSink:
    """Append each distinct unflagged line once."""
    return AppendSink(deduplicate_unflagged_lines(lines), output_dir)


def build_cancellation_sink(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> UpsertSink:
    """Upsert one row per cancelled group, deleting it if a later line unbalances the group."""
    classified_df = classify(
        normalize(deduplicate_unflagged_lines(filter_identified_lines(lines)), rules),
        rules,
    )
    leg_counts_df = (
        with_match_key(classified_df)
        .groupBy(*GROUP_COLUMNS)
        .agg(*(count.alias(name) for name, count in leg_counts().items()))
    )
    # Counts only increase, so a group missing either leg was never written and needs no delete.
    changes_df = leg_counts_df.where(
        (col("sale_legs") > 0) & (col("return_legs") > 0)
    ).select(
        *GROUP_COLUMNS,
        col("sale_legs").alias("pair_count"),
        (~is_balanced()).alias(DELETED),
    )
    return UpsertSink(changes_df, output_dir, GROUP_COLUMNS)


def build_daily_sales_sink(
    lines: DataFrame,
    country_regions: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> UpsertSink:
    """Upsert provisional sales and returns per day, region and channel, before cancellations."""
    key_columns = ("invoice_day", "region", "channel")
    totals_df = (
        classify(normalize(deduplicate_unflagged_lines(lines), rules), rules)
        .where(is_line_type(*TRADE_TYPES))
        .join(country_regions, col("country_norm") == col(COUNTRY), "left")
        .select(
            invoice_day().alias("invoice_day"),
            coalesce("region_name", lit(OTHER)).alias("region"),
            col("channel_norm").alias("channel"),
            "line_type",
            rounded_amount_micros().alias("booked"),
        )
        .groupBy(*key_columns)
        .agg(
            count_if(is_line_type(SALE)).alias("sale_count"),
            cents_total(col("booked"), is_line_type(SALE)).alias("sales_amount"),
            count_if(is_line_type(RETURN)).alias("return_count"),
            cents_total(-col("booked"), is_line_type(RETURN)).alias("returns_amount"),
        )
    )
    return UpsertSink(totals_df, output_dir, key_columns)


def build_quality_monitor_sink(
    deliveries: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> UpsertSink:
    """Count rows and anomalies per arrival hour, including retried deliveries."""
    received_at = col("received_at")
    anomaly_conditions = {
        "flagged": col(FLAG),
        "anonymous": col("customer_id").isNull(),
        "zero_price": col("price") == 0,
        "missing_description": col("description").isNull(),
        "unknown_type": is_line_type("unknown"),
        "late": datediff(received_at.cast("date"), invoice_day()) > LATE_AFTER_DAYS,
    }
    hourly_counts_df = (
        classify(with_clean_code(deliveries), rules)
        .groupBy(hour_start(received_at).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in anomaly_conditions.items()
            ),
        )
    )
    return UpsertSink(hourly_counts_df, output_dir, ["hour_start"])


def deduplicate_unflagged_lines(lines: DataFrame) -> DataFrame:
    """Return the raw columns of unflagged lines, deduplicated across the whole stream."""
    # State keys are compared as bytes, so normalize -0.0 to 0.0 to make them match.
    zero_normalized_cols = {name: col(name) + 0.0 for name in ("price", "customer_id")}
    return deduplicate_by_key(
        kept(lines).select(*RAW_COLUMNS).withColumns(zero_normalized_cols), RAW_COLUMNS
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row received for each key. Rows that share a key must be identical."""
    return deduplicate_within_chunks(df).dropDuplicates(list(key))


def deduplicate_within_chunks(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, before any shuffle.

    Streaming deduplication has no partial aggregation: it shuffles every duplicate to the task
    that owns the key, so a hot key would overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_table = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_table.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
