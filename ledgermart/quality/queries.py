"""Data-quality reports, exposed as queries over a data directory.

Unless noted otherwise, each report covers the full export, including flagged and duplicate lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.duplicates import repeated_rows
from ledgermart.cleaning.quarantine import kept
from ledgermart.marts.countries import country_spellings
from ledgermart.marts.star import StarSchema
from ledgermart.operators.staging import frees_scratch
from ledgermart.quality import flags, profiles, slices
from ledgermart.schema import BUSINESS_KEY, FLAG
from ledgermart.sinks.order import sort_for_output
from ledgermart.sources.tables import read_export, read_table

# Service codes are numerous and varied, so their preview is larger.
PREVIEW_SIZES = {
    "raw": 5,
    "duplicate_rows": 5,
    "business_duplicate_rows": 5,
    "return_candidates": 5,
    "zero_price_rows": 5,
    "anonymous_transactions": 5,
    "missing_description_rows": 5,
    "service_code_candidates": 20,
}


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that has a duplicate across all raw columns."""
    return repeated_rows(read_export(spark, data_dir))


def business_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that has a duplicate across all raw columns except the quarantine flag."""
    return repeated_rows(read_export(spark, data_dir), BUSINESS_KEY)


def return_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a negative quantity or a credit-note number."""
    return _slice(spark, data_dir, "return_candidates")


def bad_debt_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a bad-debt invoice prefix, a negative price or a bad-debt code."""
    return _slice(spark, data_dir, "bad_debt_candidates")


def service_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-product stock code."""
    return _slice(spark, data_dir, "service_code_candidates")


def zero_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced at exactly zero, such as stock movements and free goods."""
    # The scan distinguishes -0.0 from 0.0, so prefilter on a range that includes both.
    return _slice(
        spark, data_dir, "zero_price_rows", col("price").between(-1e-30, 1e-30)
    )


def anonymous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a null customer ID."""
    return _slice(spark, data_dir, "anonymous_transactions")


def missing_description_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a null description. Blank strings do not count as missing."""
    return _slice(spark, data_dir, "missing_description_rows")


def extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lines by absolute quantity and the top 20 by absolute price."""
    return slices.extreme_rows(read_export(spark, data_dir))


@frees_scratch
def audit_slice_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first lines of the export and of each slice, in file order."""
    return slices.build_previews(read_export(spark, data_dir), PREVIEW_SIZES)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's size, distinct key counts and date range."""
    return profiles.profile(read_export(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quantiles for exports too large to profile exactly."""
    return profiles.compute_approximate_profile(read_export(spark, data_dir))


def raw_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts per raw column, in descending order."""
    null_counts = profiles.missingness(
        profiles.aggregate_profile_counts(read_export(spark, data_dir))
    )
    return sort_for_output(null_counts, "raw_missingness")


def text_noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptions with extra whitespace and stock codes with lowercase characters."""
    return profiles.text_noise(
        profiles.aggregate_profile_counts(read_export(spark, data_dir))
    )


def last_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the export's last month is complete."""
    return profiles.last_month(
        profiles.aggregate_profile_counts(read_export(spark, data_dir))
    )


def return_signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overlap between credit-note numbers and negative quantities."""
    return profiles.return_signals(read_export(spark, data_dir))


def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null-channel lines with and without a customer ID."""
    return profiles.channel_gaps(read_export(spark, data_dir))


def stock_description_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between stock codes and descriptions in non-quarantined lines."""
    conflicts = profiles.description_conflicts(kept(read_export(spark, data_dir)))
    return sort_for_output(conflicts, "stock_description_issues")


def country_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw-to-normalized country mapping for non-quarantined lines."""
    country_mapping = country_spellings(kept(read_export(spark, data_dir)))
    return sort_for_output(country_mapping, "country_normalization")


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each quarantine flag value."""
    return flags.distribution(read_export(spark, data_dir))


def flag_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of flagged lines per month."""
    return flags.rates_by_month(read_export(spark, data_dir))


def flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the flag against each anomaly and the line type, with marginal totals."""
    return flags.crosstabs(flags.aggregate_flag_totals(read_export(spark, data_dir)))


def flag_rate_by_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rate per anomaly, with the overall rate as a baseline."""
    return flags.rates_by_anomaly(
        flags.aggregate_flag_totals(read_export(spark, data_dir))
    )


def quarantine_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly counts for the flagged lines."""
    return flags.composition(read_export(spark, data_dir))


def quarantine_only_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes that appear only in quarantined lines."""
    return flags.vanishing_codes(read_export(spark, data_dir))


def _slice(
    spark: SparkSession, data_dir: str, name: str, prefilter: Column | None = None
) -> DataFrame:
    return read_export(spark, data_dir, prefilter).where(
        slices.build_slice_conditions()[name]
    )
