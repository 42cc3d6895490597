"""Profiling summaries of a raw export. Each makes one pass over the columns it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    last_day,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    upper,
)

from ledgermart.cleaning.normalize import with_clean_code
from ledgermart.functions.counting import null_as_false, total
from ledgermart.functions.dates import invoice_day, format_timestamp
from ledgermart.functions.money import round_half_even
from ledgermart.functions.sketches import distinct_sketch
from ledgermart.functions.text import has_outer_space, has_repeated_space, squeeze_upper
from ledgermart.operators.reshape import explode_labelled_rows
from ledgermart.operators.skew import get_distinct_values
from ledgermart.quality.slices import has_invoice_prefix
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import RAW_COLUMNS

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Limits the relative rank error of approximate quantiles to 1/5,000.
_SKETCH_ACCURACY = 5_000


def profile(raw: DataFrame) -> DataFrame:
    """Return row and column counts, exact distinct key counts and the date range, as strings."""
    time_of_day = col("invoice_date") - invoice_day().cast("timestamp_ntz")
    # Most of a customer's lines share these values, so pre-aggregating reduces the input to the
    # distinct counts.
    customer_stats = raw.groupBy(
        "customer_id", "country", time_of_day.alias("time_of_day")
    ).agg(
        count("*").alias("count"),
        F.min("invoice_date").alias("earliest"),
        F.max("invoice_date").alias("latest"),
    )
    invoice_count = get_distinct_values(raw, "invoice").select(count("invoice"))
    metrics = {
        "row_count": coalesce(F.sum("count"), lit(0)),
        "column_count": lit(len(RAW_COLUMNS)),
        "invoice_unique": invoice_count.scalar(),
        "customer_unique_non_null": count_distinct("customer_id"),
        "country_unique": count_distinct("country"),
        "date_min": format_timestamp(F.min("earliest")),
        "date_max": format_timestamp(F.max("latest")),
        "invoice_time_unique": count_distinct("time_of_day"),
    }
    metrics_df = customer_stats.agg(
        *(value.cast("string").alias(name) for name, value in metrics.items())
    )
    entries = {name: [col(name)] for name in metrics}
    return metrics_df.select(explode_labelled_rows("metric", ["value"], entries))


def compute_approximate_profile(raw: DataFrame) -> DataFrame:
    """Estimate distinct counts per column (within about 1%) and quantity and price quantiles.

    Each task shuffles only sketches of a few kilobytes, regardless of the export size.
    """

    def build_metrics(name: str) -> list[Column]:
        quantiles = [lit(None).cast("double")] * len(_QUANTILES)
        if name in ("quantity", "price"):
            percentiles = percentile_approx(
                name, list(_QUANTILES.values()), _SKETCH_ACCURACY
            )
            quantiles = [
                percentiles[index].cast("double") for index in range(len(_QUANTILES))
            ]
        return [count(name), hll_sketch_estimate(distinct_sketch(name)), *quantiles]

    columns = ["non_null_count", "distinct_estimate", *_QUANTILES]
    entries = {name: build_metrics(name) for name in RAW_COLUMNS}
    return raw.select(explode_labelled_rows("column_name", columns, entries))


def aggregate_profile_counts(raw: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the aggregates for `missingness`, `text_noise` and `last_month` in one pass."""
    noise_counts = (
        count_if(condition).alias(name)
        for name, condition in _build_noise_conditions().items()
    )
    return raw.groupBy(*group_columns).agg(
        count("*").alias("row_count"),
        F.max("invoice_date").alias("latest"),
        *(count(name).alias(f"filled_{name}") for name in RAW_COLUMNS),
        *noise_counts,
    )


def missingness(counts: DataFrame) -> DataFrame:
    """Count the nulls per raw column. Despite its name, `missing_pct` is a fraction.

    `counts` is the output of `aggregate_profile_counts`.
    """

    def build_metrics(name: str) -> list[Column]:
        null_count = total("row_count") - total(f"filled_{name}")
        return [
            null_count,
            round_half_even(try_divide(null_count, total("row_count")), 6),
        ]

    entries = {name: build_metrics(name) for name in RAW_COLUMNS}
    return counts.select(
        explode_labelled_rows("column_name", ["missing_count", "missing_pct"], entries)
    )


def text_noise(counts: DataFrame) -> DataFrame:
    """Count descriptions with extra whitespace and stock codes with lowercase characters.

    `counts` is the output of `aggregate_profile_counts`.
    """
    entries = {name: [total(name)] for name in _build_noise_conditions()}
    return counts.select(explode_labelled_rows("metric", ["value"], entries))


def last_month(counts: DataFrame) -> DataFrame:
    """Return one row indicating whether the export's last month is complete.

    `counts` is the output of `aggregate_profile_counts`.
    """
    latest_date = F.max("latest").cast("date")
    dates = {
        "max_invoice_date": latest_date,
        "last_month_start": trunc(latest_date, "month"),
        "calendar_month_end": last_day(latest_date),
    }
    return counts.select(
        *(date.cast("timestamp_ntz").alias(name) for name, date in dates.items()),
        (latest_date == last_day(latest_date)).alias("is_last_month_complete"),
    )


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Find stock codes with multiple descriptions, and vice versa, after normalization."""
    code = col("stock_code_norm")
    description = col("description_norm")
    # Normalizing the distinct pairs is much cheaper than normalizing every line.
    distinct_pairs = with_clean_code(
        lines.select("stock_code", "description").distinct()
    )
    issue_columns = {
        "stock_code_to_many_descriptions": [code, description],
        "description_to_many_stock_codes": [description, code],
    }
    return (
        distinct_pairs.withColumn("description_norm", squeeze_upper("description"))
        .select(
            explode_labelled_rows("issue_type", ["entity", "variant"], issue_columns)
        )
        .groupBy("issue_type", "entity")
        .agg(count_distinct("variant").alias("variant_count"))
        .where(col("variant_count") > 1)
    )


def return_signals(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize the overlap between credit-note numbers and negative quantities in one row."""
    is_credit_note = null_as_false(has_invoice_prefix(rules.credit_note_prefix))
    quantity = col("quantity")
    return raw.select(
        count_if(is_credit_note).alias("c_invoice_rows"),
        count_if(quantity < 0).alias("negative_quantity_rows"),
        count_if((quantity < 0) & ~is_credit_note).alias("negative_without_c_rows"),
        count_if((quantity > 0) & is_credit_note).alias("c_with_positive_rows"),
    )


def channel_gaps(raw: DataFrame) -> DataFrame:
    """Return one row counting the null-channel lines with and without a customer ID."""
    return raw.where(col("channel").isNull()).select(
        count_if(col("customer_id").isNull()).alias("both_missing"),
        count("customer_id").alias("only_channel_missing"),
    )


def _build_noise_conditions() -> dict[str, Column]:
    description = col("description")
    code = col("stock_code")
    return {
        "description_trim_changed": has_outer_space(description),
        "description_multiple_spaces": has_repeated_space(description),
        "stock_code_not_upper": upper(code) != code,
    }
