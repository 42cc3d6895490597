"""Rollups above the daily grain, where distinct order and customer counts are non-additive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lpad,
    quarter,
    substring_index,
    trunc,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.counting import total
from ledgermart.functions.dates import invoice_day, year_month
from ledgermart.functions.money import cents_total
from ledgermart.functions.sketches import distinct_sketch
from ledgermart.marts.countries import COUNTRY, with_region
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.marts.products import CATEGORY, with_category
from ledgermart.operators.cubes import cube_distinct_counts
from ledgermart.operators.skew import join_null_safe
from ledgermart.operators.staging import stage
from ledgermart.schema import OTHER, ROW_ID, SALE

_FILTER_COLUMNS = ("month", "region", "channel", CATEGORY)


def compute_cross_filter_totals(
    cleaned: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute a cube of exact sales totals over month, region, channel and category.

    `filter_mask` has one digit per dimension, in that order: 1 if grouped by, 0 if rolled up.
    """
    sales = with_category(cleaned.where(is_line_type(SALE)), products)
    orders = stage(
        _with_region(sales, countries)
        .groupBy(
            trunc(invoice_day(), "month").alias("month"),
            "region",
            col("channel_norm").alias("channel"),
            CATEGORY,
            "invoice",
            "customer_id_norm",
        )
        .agg(
            F.sum(rounded_amount_micros()).alias("booked"),
            F.sum("quantity").alias("units"),
        )
    )
    totals = (
        orders.groupBy(*_FILTER_COLUMNS)
        .agg(F.sum("booked").alias("booked"), F.sum("units").alias("units"))
        .cube(*_FILTER_COLUMNS)
        .agg(
            grouping_id().alias("grouping"),
            cents_total(col("booked")).alias("sales_amount"),
            total("units").alias("sales_quantity"),
        )
    )
    # Safe to collect: the number of categories is bounded by the category rules.
    category_rows = products.select(CATEGORY).distinct().collect()
    categories = sorted({OTHER, *(row[CATEGORY] for row in category_rows)})
    for metric, id_col in (
        ("sales_orders", "invoice"),
        ("sales_customers", "customer_id_norm"),
    ):
        counts = cube_distinct_counts(
            orders, _FILTER_COLUMNS, categories, id_col, metric
        )
        totals = join_null_safe(
            totals, counts, ["grouping", *_FILTER_COLUMNS], "left"
        ).fillna({metric: 0})

    mask = lpad(
        F.bin(2 ** len(_FILTER_COLUMNS) - 1 - col("grouping")),
        len(_FILTER_COLUMNS),
        "0",
    )
    return totals.select(
        mask.alias("filter_mask"),
        year_month(col("month")).alias("year_month"),
        *totals.drop("month", "grouping").columns,
    )


def daily_sketches(cleaned: DataFrame, countries: DataFrame) -> DataFrame:
    """Count sale lines and build HLL sketches of customers and orders per day and region.

    Each sketch is at most 16 KB.
    """
    sales = cleaned.where(is_line_type(SALE) & col("invoice_date").isNotNull())
    return (
        _with_region(sales, countries)
        .groupBy(invoice_day().alias("day"), "region")
        .agg(
            count("*").alias("sale_count"),
            distinct_sketch("customer_id_norm").alias("customers"),
            distinct_sketch("invoice").alias("orders"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `daily_sketches` into months, quarters and years without rescanning the lines."""
    day = col("day")
    year = substring_index(day.cast("string"), "-", 1)
    periods = array(year_month(day), format_string("%s-Q%d", year, quarter(day)), year)
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "region")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def _with_region(lines: DataFrame, countries: DataFrame) -> DataFrame:
    return with_region(
        lines.withColumnRenamed("country_norm", COUNTRY), countries, ROW_ID
    )
