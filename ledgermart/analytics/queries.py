"""Query entry points that run each analytics report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import customers, prices, products, returns, revenue, rollups
from ledgermart.cleaning.audited import settle, stage_cleaning_outcomes
from ledgermart.cleaning.duplicates import deduplicate_lines
from ledgermart.cleaning.quarantine import kept
from ledgermart.marts.countries import build_country_dimension, country_spellings
from ledgermart.marts.products import read_categories
from ledgermart.marts.star import StarSchema
from ledgermart.marts.summaries import build_product_trade_totals
from ledgermart.operators.staging import frees_scratch, scratch_scope, stage
from ledgermart.sinks.parquet import save
from ledgermart.sources.tables import read_export, read_identified_lines, read_table


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue net of returns and discounts, with month-over-month growth."""
    return revenue.compute_monthly_trend(settle(read_export(spark, data_dir)))


def cleaning_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw export totals with audited sales by month."""
    raw = read_export(spark, data_dir)
    return revenue.build_revenue_bridge(raw, settle(raw))


@frees_scratch
def order_value_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order value statistics for the domestic and international markets."""
    return revenue.compute_order_value_stats(settle(read_export(spark, data_dir)))


@frees_scratch
def sales_cross_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact sales, order and customer totals for every combination of dashboard filters."""
    regions = read_table(spark, data_dir, "country_regions")
    star = StarSchema.from_raw(
        read_export(spark, data_dir), regions, read_categories(spark, data_dir)
    )
    return rollups.compute_cross_filter_totals(
        star.lines, star.products, star.countries
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily HLL sketches and merge them to estimate customer and order counts per period."""
    raw = read_export(spark, data_dir)
    regions = read_table(spark, data_dir, "country_regions")
    with scratch_scope(spark):
        countries = stage(
            build_country_dimension(country_spellings(kept(raw)), regions)
        )
        sketches = rollups.daily_sketches(settle(raw), countries)
        return rollups.roll_up_sketches(
            save(sketches, output, "processed", "daily_sketches")
        )


@frees_scratch
def customer_tier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly sales contribution of each customer tier and of anonymous buyers."""
    return customers.get_sales_by_tier(settle(read_export(spark, data_dir)))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and cumulative revenue by month of first purchase."""
    return customers.compute_cohort_metrics(
        settle(read_identified_lines(spark, data_dir))
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase frequency and recency for each identified customer."""
    return customers.compute_purchase_intervals(
        settle(read_identified_lines(spark, data_dir))
    )


@frees_scratch
def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return left after cleaning to the latest sale it could reverse."""
    return returns.match_returns(settle(read_export(spark, data_dir)))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by revenue net of returns."""
    product_totals = build_product_trade_totals(
        settle(read_export(spark, data_dir)), read_categories(spark, data_dir)
    )
    return products.get_best_sellers(product_totals)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's modal prices and their validity periods."""
    return prices.get_price_periods(settle(read_export(spark, data_dir)))


@frees_scratch
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least five sales invoices."""
    cleaned = stage_cleaning_outcomes(
        read_export(spark, data_dir), products.BASKET_INPUT_COLUMNS
    )
    return products.find_co_purchased_pairs(cleaned)


@frees_scratch
def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked by shared descriptions to identify recoded or duplicate products."""
    return products.group_related_codes(settle(read_export(spark, data_dir)))


@frees_scratch
def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return description pairs at edit distance 1, which cleaning leaves as separate variants."""
    return products.find_similar_descriptions(
        deduplicate_lines(kept(read_export(spark, data_dir)))
    )
