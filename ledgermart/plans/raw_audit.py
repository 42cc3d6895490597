"""Audit a raw export for data-quality issues before any rows are removed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgermart.marts.countries import country_spellings
from ledgermart.operators.sizing import size_tasks_for_aggregation, size_shuffles_for
from ledgermart.operators.staging import scratch_scope, stage
from ledgermart.parallel import run_concurrently
from ledgermart.quality import flags, profiles
from ledgermart.quality.slices import extreme_rows
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.sinks.bundle import Published, publish_bundle
from ledgermart.sinks.layout import Layout

FINDINGS_TABLE = "findings"
_EXTREME_ROWS = 10


def audit_export(
    raw: DataFrame, layout: Layout, rules: Rules = DEFAULT_RULES, csv: bool = False
) -> dict[str, Published]:
    """Write the audit reports to the audit layer without modifying the input or the marts."""
    spark = raw.sparkSession
    scan_reports = {
        "raw_profile": partial(profiles.profile, raw),
        "stock_description_issues": partial(profiles.description_conflicts, raw),
        "extreme_rows": partial(extreme_rows, raw, _EXTREME_ROWS),
        "return_signal_overlap": partial(profiles.return_signals, raw, rules),
        "co_missingness": partial(profiles.channel_gaps, raw),
        "flag_distribution": partial(flags.distribution, raw),
        "flag_rate_by_month": partial(flags.rates_by_month, raw),
        "quarantine_composition": partial(flags.composition, raw),
        "quarantine_only_codes": partial(flags.vanishing_codes, raw),
    }

    def publish_profile_reports() -> dict[str, Published]:
        profile_counts = stage(profiles.aggregate_profile_counts(raw, "country"))
        reports = {
            "raw_missingness": partial(profiles.missingness, profile_counts),
            "text_noise_summary": partial(profiles.text_noise, profile_counts),
            "last_month_summary": partial(profiles.last_month, profile_counts),
            "country_normalization": partial(country_spellings, profile_counts, rules),
        }
        return publish_bundle(spark, reports, layout, "audit", csv)

    def publish_flag_reports() -> dict[str, Published]:
        flag_totals = stage(flags.aggregate_flag_totals(raw, rules))
        reports = {
            FINDINGS_TABLE: partial(flags.findings, flag_totals),
            "flag_crosstab": partial(flags.crosstabs, flag_totals),
            "flag_rate_by_anomaly": partial(flags.rates_by_anomaly, flag_totals),
        }
        return publish_bundle(spark, reports, layout, "audit", csv)

    publish_scan_reports = partial(
        publish_bundle, spark, scan_reports, layout, "audit", csv
    )
    with scratch_scope(spark), size_shuffles_for(raw), size_tasks_for_aggregation(raw):
        results = run_concurrently(
            spark, publish_flag_reports, publish_profile_reports, publish_scan_reports
        )
    return {name: table for result in results for name, table in result.items()}
