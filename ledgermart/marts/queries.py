"""Queries that build each mart, or an intermediate result, from a data directory.

A query named after a mart writes it under `output`, overwriting any previous version, and reads
it back. If `output` is omitted, it writes to a scratch directory kept until the application exits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.names import CODE, get_product_names, build_product_profiles
from ledgermart.cleaning.quarantine import kept
from ledgermart.marts import customers
from ledgermart.marts.calendar import build_date_dimension
from ledgermart.marts.countries import build_country_dimension, country_spellings
from ledgermart.marts.facts import RETURNS_FACT, SALES_FACT, SERVICE_FACT
from ledgermart.marts.integrity import extract_dimension_keys, missing_keys
from ledgermart.marts.invoices import build_invoice_fact
from ledgermart.marts.products import (
    Category,
    categorize,
    build_product_dimension,
    read_categories,
)
from ledgermart.marts.star import StarSchema
from ledgermart.marts.summaries import (
    compute_category_metrics,
    build_product_trade_totals,
)
from ledgermart.operators.staging import scratch_scope, stage
from ledgermart.sinks.parquet import save
from ledgermart.sources.tables import read_export, read_identified_lines, read_table


def fact_sales_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per sales line, with its invoice totals."""
    return _publish_fact(spark, data_dir, output, SALES_FACT)


def fact_return_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish credit notes and write-offs, excluding same-day cancellations."""
    return _publish_fact(spark, data_dir, output, RETURNS_FACT)


def fact_service_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every line that is neither a sale nor a return."""
    return _publish_fact(spark, data_dir, output, SERVICE_FACT)


def fact_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish measures aggregated by day, country, channel and category."""
    categories = read_categories(spark, data_dir)
    return _publish_fact(spark, data_dir, output, "fact_daily_summary", categories)


def fact_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per invoice with totals by line type, flagging invoices with conflicts."""
    return _publish(
        build_invoice_fact(settle(read_export(spark, data_dir))),
        output,
        "fact_invoices",
    )


def dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per stock code with its name, category and activity."""
    profiles = build_product_profiles(settle(read_export(spark, data_dir)))
    products = build_product_dimension(profiles, read_categories(spark, data_dir))
    return _publish(products, output, "dim_product")


def dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per customer with revenue, tier and primary country."""
    with scratch_scope(spark):
        dimension = customers.build_customer_dimension(
            settle(read_export(spark, data_dir))
        )
        return _publish(dimension, output, "dim_customer")


def dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the date dimension covering the date range of the unquarantined lines."""
    return _publish(
        build_date_dimension(kept(read_export(spark, data_dir))), output, "dim_date"
    )


def dim_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per country in the unquarantined lines, with its region."""
    spellings = country_spellings(kept(read_export(spark, data_dir)))
    countries = build_country_dimension(
        spellings, read_table(spark, data_dir, "country_regions")
    )
    return _publish(countries, output, "dim_country")


def dim_category_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the return rate per category, excluding flagged, duplicate and cancelled lines."""
    trade_totals = build_product_trade_totals(
        settle(read_export(spark, data_dir)), read_categories(spark, data_dir)
    )
    return _publish(
        compute_category_metrics(trade_totals), output, "dim_category_metrics"
    )


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each stock code by the keywords in its product name."""
    product_names = get_product_names(settle(read_export(spark, data_dir))).where(
        col(CODE).isNotNull()
    )
    return categorize(product_names, read_categories(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, revenue and return metrics for each identified customer."""
    profiles = customers.build_customer_profiles(
        settle(read_identified_lines(spark, data_dir))
    )
    return profiles.select(*customers.METRIC_COLUMNS)


def customer_primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country in which each identified customer buys most often."""
    profiles = customers.build_customer_profiles(
        settle(read_identified_lines(spark, data_dir))
    )
    return profiles.select(customers.CUSTOMER, "primary_country", "is_uk_customer")


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each identified customer a tier using exact revenue quartiles."""
    revenues = stage(
        customers.aggregate_customer_revenue(
            settle(read_identified_lines(spark, data_dir))
        )
    )
    return customers.with_tiers(revenues, customers.compute_exact_quartiles(revenues))


def approx_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each identified customer a tier using approximate revenue quartiles."""
    revenues = stage(
        customers.aggregate_customer_revenue(
            settle(read_identified_lines(spark, data_dir))
        )
    )
    return customers.with_tiers(
        revenues, customers.compute_approximate_quartiles(revenues)
    )


def star_key_integrity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find foreign keys in the delivered lines that are missing from the main export's dimensions."""
    dimension_keys = extract_dimension_keys(read_export(spark, data_dir))
    return missing_keys(
        read_table(spark, data_dir, "delivered_lines"), dimension_keys, strict=strict
    )


def _publish(mart: DataFrame, output: str | None, name: str) -> DataFrame:
    return save(mart, output, "processed", name)


def _publish_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    categories: Sequence[Category] = (),
) -> DataFrame:
    regions = read_table(spark, data_dir, "country_regions")
    with scratch_scope(spark):
        star_schema = StarSchema.from_raw(
            read_export(spark, data_dir), regions, categories
        )
        return _publish(star_schema.mart(name), output, name)
