"""Revenue trends and reconciliation of raw and cleaned totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, trunc, try_divide, when

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.normalize import line_amount
from ledgermart.functions.dates import invoice_day, year_month
from ledgermart.functions.money import cents_total, from_micros, to_micros
from ledgermart.marts.calendar import build_date_dimension
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.operators.quantiles import compute_exact_quantiles
from ledgermart.operators.reshape import explode_labelled_rows
from ledgermart.operators.skew import join_null_safe
from ledgermart.operators.staging import stage
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import FLAG, RETURN, SALE


def compute_monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Compute revenue net of returns and discounts, and its growth, for every calendar month.

    Growth is null for an incomplete final month so that it is not mistaken for a decline.
    """
    booked = col("booked")
    net_revenue = col("net_revenue")
    amount_aggs = {
        "sales_amount": cents_total(booked, is_line_type(SALE)),
        "returns_amount": cents_total(-booked, is_line_type(RETURN)),
        "discounts_amount": cents_total(-booked, is_line_type("discount")),
        "shipping_amount": cents_total(booked, is_line_type("shipping")),
        "net_revenue": cents_total(booked, is_line_type(SALE, RETURN, "discount")),
    }
    monthly_totals = stage(
        cleaned.groupBy(trunc(invoice_day(), "month").alias("month_start"), "line_type")
        .agg(
            F.sum(rounded_amount_micros()).alias("booked"),
            F.max("invoice_date").alias("latest"),
        )
        .groupBy("month_start")
        .agg(
            F.max("latest").alias("invoice_date"),
            *(amount.alias(name) for name, amount in amount_aggs.items()),
        )
    )
    month_spine = build_date_dimension(monthly_totals).select(
        "month_start", "year_month", "is_last_incomplete_month"
    )
    previous_month = monthly_totals.select(
        add_months("month_start", 1), net_revenue
    ).toDF("month_start", "before")
    growth = try_divide(net_revenue - col("before"), F.abs("before"))
    return (
        month_spine.distinct()
        .join(monthly_totals, "month_start", "left")
        .join(previous_month, "month_start", "left")
        .fillna(0.0, list(amount_aggs))
        .select(
            "year_month",
            *amount_aggs,
            try_divide("returns_amount", "sales_amount").alias("return_share"),
            when(~col("is_last_incomplete_month"), growth).alias("growth"),
            "is_last_incomplete_month",
        )
    )


def build_revenue_bridge(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return monthly row counts and amounts by outcome: quarantined, duplicate or final line type.

    Duplicate totals are the non-quarantined totals minus the cleaned totals. The sums are exact,
    so no row-level join is needed.
    """
    month = trunc(invoice_day(), "month").alias("month")
    aggs = (count("*").alias("rows"), F.sum(to_micros(line_amount())).alias("sum"))
    row_count, amount = col("rows"), col("sum")

    initial_outcome = when(col(FLAG), "quarantined").otherwise("duplicate")
    raw_totals = raw.groupBy(month, initial_outcome.alias("fate")).agg(*aggs)
    entries = {
        "to": [col("line_type"), row_count, amount],
        "from": [lit("duplicate"), -row_count, -amount],
    }
    adjustments = (
        cleaned.groupBy(month, "line_type")
        .agg(*aggs)
        .select(
            "month", explode_labelled_rows("side", ["fate", "rows", "sum"], entries)
        )
    )
    return (
        raw_totals.unionByName(adjustments.drop("side"))
        .groupBy("month", "fate")
        .agg(F.sum(row_count).alias("row_count"), F.sum(amount).alias("sum"))
        .where(col("row_count") > 0)
        .select(
            year_month(col("month")).alias("year_month"),
            "fate",
            "row_count",
            from_micros(amount).alias("amount"),
            from_micros(F.sum(amount).over(Window.partitionBy("month"))).alias(
                "raw_month_amount"
            ),
        )
    )


def compute_order_value_stats(
    cleaned: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly mean, exact median and max values of domestic and international orders."""
    group_cols = ("year_month", "is_uk")
    orders = stage(
        cleaned.where(is_line_type(SALE) & col("invoice").isNotNull())
        .groupBy(
            "invoice",
            trunc(invoice_day(), "month").alias("month"),
            col("country_norm").eqNullSafe(rules.home_country).alias("is_uk"),
        )
        .agg(F.sum(rounded_amount_micros()).alias("booked"), count("*").alias("lines"))
        .select(
            year_month(col("month")).alias("year_month"), "is_uk", "booked", "lines"
        )
        .withColumn("value", from_micros(col("booked")))
    )
    totals = orders.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        (from_micros(F.sum("booked")) / count("*")).alias("avg_order_value"),
        F.max("value").alias("max_order_value"),
        (F.sum("lines") / count("*")).alias("avg_lines"),
    )
    medians = compute_exact_quantiles(
        orders, "value", {"median_order_value": 0.5}, by=group_cols
    )
    return join_null_safe(totals, medians, group_cols, "inner").select(
        *group_cols,
        "order_count",
        "avg_order_value",
        "median_order_value",
        "max_order_value",
        "avg_lines",
    )
