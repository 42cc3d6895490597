"""Queries that train each model on a data directory and score all applicable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.names import PROFILE_INPUT_COLUMNS, get_product_names
from ledgermart.marts.products import categorize, read_categories
from ledgermart.models.categories import suggest_categories
from ledgermart.models.forecast import aggregate_daily_category_sales, forecast_month
from ledgermart.models.quarantine import score_flags
from ledgermart.models.repeat_purchase import score_repeat_buyers
from ledgermart.models.segments import segment_customers
from ledgermart.operators.staging import frees_scratch, stage
from ledgermart.schema import ROW_ID
from ledgermart.sources.tables import read_export, read_identified_lines


@frees_scratch
def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category per product, to help review those the keyword rules classify as Other."""
    categories = read_categories(spark, data_dir)
    product_names = get_product_names(settle(read_export(spark, data_dir)))
    return suggest_categories(categorize(product_names, categories), categories)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and revenue."""
    return segment_customers(settle(read_identified_lines(spark, data_dir)))


@frees_scratch
def quarantine_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw line's probability of being flagged for quarantine."""
    return score_flags(read_export(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each identified customer's probability of a repeat purchase within 90 days."""
    return score_repeat_buyers(settle(read_identified_lines(spark, data_dir)))


@frees_scratch
def incomplete_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales per category to the end of the latest month, with a 28-day backtest."""
    settled_lines = settle(read_export(spark, data_dir))
    lines = stage(settled_lines.select(ROW_ID, *PROFILE_INPUT_COLUMNS, "line_amount"))
    products = stage(
        categorize(get_product_names(lines), read_categories(spark, data_dir))
    )
    return forecast_month(aggregate_daily_category_sales(lines, products))
