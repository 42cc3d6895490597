"""Publish the 18 data-quality tables produced by every run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart.cleaning.duplicates import repeated_rows, split_duplicate_candidates
from ledgermart.cleaning.quarantine import kept
from ledgermart.marts.countries import country_spellings
from ledgermart.operators.staging import stage
from ledgermart.parallel import map_concurrently, run_concurrently
from ledgermart.quality import profiles
from ledgermart.quality.reconciliation import line_type_totals, stage_counts
from ledgermart.quality.slices import (
    extreme_rows,
    extract_row_slices,
    build_slice_conditions,
)
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import FLAG
from ledgermart.sinks.bundle import Published, publish, publish_bundle
from ledgermart.sinks.layout import QUARANTINE_TABLE, Layout

LINE_TYPES_TABLE = "line_type_summary"
RECONCILIATION_TABLE = "raw_processed_reconciliation"

QA_TABLES = (
    "raw_profile",
    "raw_missingness",
    "duplicate_rows",
    "business_duplicate_rows",
    "return_candidates",
    "bad_debt_candidates",
    "service_code_candidates",
    "zero_price_rows",
    "anonymous_transactions",
    "missing_description_rows",
    "stock_description_issues",
    "text_noise_summary",
    "country_normalization",
    "extreme_rows",
    "last_month_summary",
    LINE_TYPES_TABLE,
    RECONCILIATION_TABLE,
    QUARANTINE_TABLE,
)


def build_export_summary(raw: DataFrame) -> DataFrame:
    """Stage profile counts by flag and raw country value. Five QA tables are derived from them."""
    return stage(profiles.aggregate_profile_counts(raw, FLAG, "country"))


def publish_input_checks(
    raw: DataFrame, layout: Layout, rules: Rules = DEFAULT_RULES, csv: bool = True
) -> tuple[dict[str, Published], DataFrame]:
    """Write the 16 tables that do not depend on the marts; return them and the export summary."""
    spark = raw.sparkSession
    conditions = build_slice_conditions(rules)
    scan_reports = {
        "raw_profile": partial(profiles.profile, raw),
        "anonymous_transactions": partial(
            raw.where, conditions.pop("anonymous_transactions")
        ),
        "stock_description_issues": partial(profiles.description_conflicts, kept(raw)),
        "extreme_rows": partial(extreme_rows, raw),
    }

    def write_table(name: str, table: DataFrame) -> Published:
        return publish(table, layout, "qa", name, csv)

    def publish_duplicates() -> dict[str, Published]:
        candidates = stage(
            split_duplicate_candidates(raw, rules.business_key).candidates, compact=True
        )
        # Exact duplicates are a subset of business duplicates, so only those rows need checking.
        business_duplicates = write_table(
            "business_duplicate_rows", repeated_rows(candidates, rules.business_key)
        )
        exact_duplicates = write_table(
            "duplicate_rows", repeated_rows(business_duplicates.rows)
        )
        return {table.name: table for table in (exact_duplicates, business_duplicates)}

    def publish_row_slices() -> dict[str, Published]:
        return map_concurrently(
            spark,
            extract_row_slices(raw, conditions | {QUARANTINE_TABLE: col(FLAG)}),
            write_table,
        )

    def publish_profile_reports() -> tuple[dict[str, Published], DataFrame]:
        profile_counts = build_export_summary(raw)
        reports = {
            "raw_missingness": profiles.missingness(profile_counts),
            "text_noise_summary": profiles.text_noise(profile_counts),
            "country_normalization": country_spellings(kept(profile_counts), rules),
            "last_month_summary": profiles.last_month(profile_counts),
        }
        return map_concurrently(spark, reports, write_table), profile_counts

    publish_scan_reports = partial(
        publish_bundle, spark, scan_reports, layout, "qa", csv
    )
    duplicate_tables, slice_tables, (profile_tables, export_summary), scan_tables = (
        run_concurrently(
            spark,
            publish_duplicates,
            publish_row_slices,
            publish_profile_reports,
            publish_scan_reports,
        )
    )
    return (
        duplicate_tables | slice_tables | profile_tables | scan_tables,
        export_summary,
    )


def publish_output_checks(
    export_summary: DataFrame,
    audited: DataFrame,
    facts: Mapping[str, DataFrame],
    layout: Layout,
    csv: bool = True,
) -> dict[str, Published]:
    """Write the two tables that reconcile the audited lines and facts with the export summary."""
    line_types = publish(line_type_totals(audited), layout, "qa", LINE_TYPES_TABLE, csv)
    counts_by_stage = stage_counts(export_summary, line_types.rows, facts)
    reconciliation = publish(counts_by_stage, layout, "qa", RECONCILIATION_TABLE, csv)
    return {table.name: table for table in (line_types, reconciliation)}
