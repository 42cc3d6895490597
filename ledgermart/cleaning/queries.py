"""Queries that run the individual cleaning steps on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.cleaning.audited import (
    RECORD_ID,
    audit,
    build_record_index,
    settle,
    with_record_ids,
)
from ledgermart.cleaning.cancellations import get_cancelled_lines
from ledgermart.cleaning.classify import RULE_FLAGS, classify, with_rule_flags
from ledgermart.cleaning.duplicates import (
    DUPLICATE_FLAGS,
    deduplicate_lines,
    with_duplicate_flags,
)
from ledgermart.cleaning.names import (
    CODE,
    NAME,
    get_noncanonical_descriptions,
    build_product_profiles,
)
from ledgermart.cleaning.normalize import NORMALIZED_COLUMNS, normalize, with_clean_code
from ledgermart.cleaning.quarantine import kept, quarantined
from ledgermart.operators.staging import scratch_scope
from ledgermart.parallel import run_concurrently
from ledgermart.schema import RAW_COLUMNS, ROW_ID
from ledgermart.sinks.layout import AUDITED_TABLE, QUARANTINE_TABLE, Layout
from ledgermart.sinks.parquet import save, write_parquet
from ledgermart.sources.tables import read_export, read_identified_lines


def quarantine_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write quarantined and retained lines to separate tables and return the quarantined ones."""
    raw = read_export(spark, data_dir)
    layout = Layout.at(spark, output)
    quarantined_lines, _ = run_concurrently(
        spark,
        lambda: write_parquet(quarantined(raw), layout.path("qa", QUARANTINE_TABLE)),
        lambda: write_parquet(kept(raw), layout.path("interim", "kept_lines")),
    )
    return quarantined_lines


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized keys, normalized text and amount of every raw line."""
    return normalize(read_export(spark, data_dir)).select(ROW_ID, *NORMALIZED_COLUMNS)


def business_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate, customer and service flags of every raw line."""
    flagged = with_duplicate_flags(read_export(spark, data_dir))
    return with_rule_flags(with_clean_code(flagged)).select(
        ROW_ID, *DUPLICATE_FLAGS, *RULE_FLAGS
    )


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw line by business type, before cancellation matching."""
    classified = classify(with_clean_code(read_export(spark, data_dir)))
    return classified.select(ROW_ID, "line_type", "is_service_line")


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each non-quarantined line, with its record ID."""
    raw = read_export(spark, data_dir)
    deduplicated = with_record_ids(
        deduplicate_lines(kept(raw)), build_record_index(raw)
    )
    return deduplicated.select(ROW_ID, RECORD_ID, *RAW_COLUMNS)


def same_day_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales and returns that offset each other on the same day."""
    return get_cancelled_lines(settle(read_identified_lines(spark, data_dir)))


def canonical_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name of each stock code, with its source and vote count."""
    products = build_product_profiles(settle(read_export(spark, data_dir)))
    return products.where(col(CODE).isNotNull()).select(
        CODE, NAME, "name_source", "vote_count"
    )


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's non-canonical descriptions: renames, typos and operator notes."""
    return get_noncanonical_descriptions(settle(read_export(spark, data_dir)))


def audited_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the audited layer and return a DataFrame that reads it back."""
    with scratch_scope(spark):
        return save(
            audit(read_export(spark, data_dir)).lines, output, "interim", AUDITED_TABLE
        )
