"""Aggregate marts. Line amounts are rounded to cents before summing, to match the fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    try_divide,
    when,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import CODE, NAME, build_product_profiles
from ledgermart.functions.counting import total
from ledgermart.functions.dates import invoice_day, year_month
from ledgermart.functions.money import cents_total, to_cents
from ledgermart.marts.countries import COUNTRY, with_region
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.marts.products import CATEGORY, Category, categorize, with_category
from ledgermart.operators.skew import SkewAwareGroups, find_hot_keys, join_null_safe
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import CANCELLED, RETURN, ROW_ID, SALE

DAILY_KEY = ("invoice_date", COUNTRY, "channel", CATEGORY)
TRADE_COLUMNS = ("sale_lines", "return_lines", "sold", "returned")

# Columns that `build_daily_summary` reads from settled lines.
DAILY_INPUTS = (
    ROW_ID,
    "invoice",
    "invoice_date",
    CODE,
    "customer_id_norm",
    "country_norm",
    "channel_norm",
    "quantity",
    "line_amount",
    "line_type",
)


def build_daily_summary(
    settled_lines: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate sales, returns, shipping, discounts and cancellations by `DAILY_KEY`.

    Each cancellation is counted once, using its positive line. Returns and discounts are negated,
    so they are usually positive. Keys that have only other line types are omitted.
    """
    is_included = is_line_type(SALE, RETURN, "shipping", "discount") | (
        is_line_type(CANCELLED) & (to_cents(col("line_amount")) > 0)
    )
    key_exprs = dict(
        zip(DAILY_KEY, (invoice_day(), col("country_norm"), col("channel_norm")))
    )
    lines = with_category(settled_lines.where(is_included), products).withColumns(
        key_exprs
    )
    groups = SkewAwareGroups.of(
        lines, list(key_exprs), find_hot_keys(settled_lines, list(key_exprs.values()))
    )
    aggregate_measures = partial(
        _aggregate_daily_measures, key=[*groups.columns, CATEGORY]
    )
    # Two count_distinct calls shuffle each line twice, so use them only for groups too large for one task.
    summary = groups.transform(
        partial(
            aggregate_measures,
            distinct=lambda name: size(collect_set(name)).cast("bigint"),
        ),
        if_hot=partial(aggregate_measures, distinct=count_distinct),
    )
    summary_with_month = summary.rows().withColumn(
        "year_month", year_month(col("invoice_date"))
    )
    return with_region(summary_with_month, countries, spread_by="invoice_date")


def _aggregate_daily_measures(
    lines: DataFrame, key: Sequence[str], distinct: Callable[[str], Column]
) -> DataFrame:
    # Pre-aggregating by line type needs two distinct counts instead of four.
    totals_by_type = lines.groupBy(*key, "line_type").agg(
        F.sum(rounded_amount_micros()).alias("amount"),
        F.sum("quantity").alias("units"),
        distinct("invoice").alias("orders"),
        distinct("customer_id_norm").alias("customers"),
    )
    amount = col("amount")
    return totals_by_type.groupBy(*key).agg(
        cents_total(amount, is_line_type(SALE)).alias("sales_amount"),
        total("orders", is_line_type(SALE)).alias("sales_orders"),
        total("customers", is_line_type(SALE)).alias("sales_customers"),
        total("units", is_line_type(SALE)).alias("sales_quantity"),
        cents_total(-amount, is_line_type(RETURN)).alias("returns_amount_abs"),
        total("orders", is_line_type(RETURN)).alias("returns_orders"),
        cents_total(amount, is_line_type("shipping")).alias("shipping_amount"),
        cents_total(-amount, is_line_type("discount")).alias("discounts_amount_abs"),
        cents_total(amount, is_line_type(CANCELLED)).alias("cancelled_sales_amount"),
        total("orders", is_line_type(CANCELLED)).alias("cancelled_sales_orders"),
    )


def with_trade_columns(settled_lines: DataFrame) -> DataFrame:
    """Add `TRADE_COLUMNS`: 0/1 sale and return indicators, and their amounts in micros."""
    is_sale = is_line_type(SALE)
    is_return = is_line_type(RETURN)
    return settled_lines.withColumns(
        {
            "sale_lines": is_sale.cast("int"),
            "return_lines": is_return.cast("int"),
            "sold": when(is_sale, rounded_amount_micros()).otherwise(0),
            "returned": when(is_return, rounded_amount_micros()).otherwise(0),
        }
    )


def build_product_trade_totals(
    settled_lines: DataFrame,
    categories: Sequence[Category],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each stock code's name, category and `TRADE_COLUMNS` totals in a single pass."""
    profiles = build_product_profiles(
        with_trade_columns(settled_lines), rules, summing=TRADE_COLUMNS
    )
    return categorize(profiles, categories, rules).select(
        CODE, NAME, CATEGORY, *TRADE_COLUMNS
    )


def join_trade_totals(products: DataFrame, settled_lines: DataFrame) -> DataFrame:
    """Join `TRADE_COLUMNS` totals by stock code to products that already have a name and category."""
    totals = (
        with_trade_columns(settled_lines)
        .groupBy(CODE)
        .sum(*TRADE_COLUMNS)
        .toDF(CODE, *TRADE_COLUMNS)
    )
    return join_null_safe(products, totals, [CODE], "inner")


def compute_category_metrics(trade_totals: DataFrame) -> DataFrame:
    """Compute revenue, returns and return rate for each category that has a sale or a return.

    `trade_totals` is the output of `build_product_trade_totals` or `join_trade_totals`.
    """
    category_totals = (
        trade_totals.where(col("sale_lines") + col("return_lines") > 0)
        .groupBy(CATEGORY)
        .agg(
            cents_total(col("sold")).alias("category_revenue_total"),
            cents_total(-col("returned")).alias("category_returns_total"),
            total("return_lines").alias("category_returns_count"),
        )
    )
    return_rate = to_cents(
        try_divide("category_returns_total", "category_revenue_total") * 100
    )
    return category_totals.withColumn(
        "return_rate_pct", coalesce(return_rate, lit(0.0))
    )
