"""Reconciles delivered rows against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from ledgermart.functions.dates import invoice_day
from ledgermart.incremental.ledger import DAY, Ledger, delivered_position
from ledgermart.operators.skew import semi_join_keys, lookup
from ledgermart.operators.staging import stage, stage_result
from ledgermart.schema import RAW_COLUMNS, ROW_ID
from ledgermart.sinks.keyed import days_in

ROW_STATUS_COLUMNS = (
    "quarantined_rows",
    "repeated_rows",
    "merged_rows",
    "unaccounted_rows",
)


def reconcile_deliveries(ledger: Ledger, deliveries: DataFrame) -> DataFrame:
    """Count the rows received per batch, broken down into retries and `ROW_STATUS_COLUMNS`.

    A row is merged if it is in the ledger, and repeated if it duplicates an earlier ledger row.
    Any other row that is not quarantined is unaccounted for: it is not merged yet or was lost.
    """

    def count_by_status() -> DataFrame:
        deduplicated = deliveries.groupBy(
            "batch_no", "delivery_row", *RAW_COLUMNS
        ).count()
        received = stage(deduplicated.withColumn(DAY, invoice_day()))
        row_hash = xxhash64(*RAW_COLUMNS).alias("content")
        candidates = ledger.lines(days=days_in(received, DAY)).select(
            ROW_ID, *RAW_COLUMNS, row_hash
        )
        matched = stage(
            semi_join_keys(
                candidates, stage(received.select(row_hash).distinct()), ROW_ID
            )
        )
        quarantined = ledger.quarantine().select(
            "delivery_row", lit(True).alias("is_set_aside")
        )
        status = (
            when(col("is_set_aside"), "quarantined_rows")
            .when(col(ROW_ID) < delivered_position(), "repeated_rows")
            .when(col(ROW_ID) == delivered_position(), "merged_rows")
            .otherwise("unaccounted_rows")
        )
        return (
            lookup(received, matched, RAW_COLUMNS, spread_by="delivery_row")
            .join(quarantined, "delivery_row", "left")
            .groupBy("batch_no")
            .agg(
                F.sum("count").alias("received_rows"),
                (F.sum("count") - count("*")).alias("retried_rows"),
                *(count_if(status == name).alias(name) for name in ROW_STATUS_COLUMNS),
            )
        )

    return stage_result(ledger.spark, count_by_status)
