"""The invoice-level fact table, which combines sales, return and service lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.counting import null_as_false
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.money import cents_total
from ledgermart.marts.countries import COUNTRY
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.schema import RETURN, SALE

_SUBTOTAL_LINE_TYPES = (SALE, RETURN, "shipping", "discount")


def build_invoice_fact(settled_lines: DataFrame) -> DataFrame:
    """Return one row per raw invoice number, including null, with signed totals by line type.

    `has_conflict` flags invoices whose lines have multiple dates, customers or countries. These
    use the earliest date, and a conflicting customer or country is set to null.
    """

    def has_conflict(name: str) -> Column:
        return null_as_false(F.min(name) != F.max(name))

    def unique_value_or_null(name: str) -> Column:
        return when(~has_conflict(name), F.min(name)).alias(name)

    # String min/max requires a sort, so pre-aggregate to about one row per invoice and line type.
    partial_totals = settled_lines.groupBy(
        col("invoice").alias("invoice_id"),
        invoice_day().alias("day"),
        col("customer_id_norm").alias("customer_id"),
        col("country_norm").alias(COUNTRY),
        "line_type",
    ).agg(count("*").alias("lines"), F.sum(rounded_amount_micros()).alias("amount"))
    amount = col("amount")
    return partial_totals.groupBy("invoice_id").agg(
        F.min("day").alias("invoice_date"),
        unique_value_or_null("customer_id"),
        unique_value_or_null(COUNTRY),
        (
            has_conflict("day") | has_conflict("customer_id") | has_conflict(COUNTRY)
        ).alias("has_conflict"),
        F.sum("lines").alias("line_count"),
        *(
            cents_total(amount, is_line_type(line_type)).alias(f"{line_type}_total")
            for line_type in _SUBTOTAL_LINE_TYPES
        ),
        cents_total(amount, ~is_line_type(*_SUBTOTAL_LINE_TYPES)).alias("other_total"),
        cents_total(amount).alias("grand_total"),
    )
