"""Detects same-day cancellations: sales and returns that offset each other.

Lines match on customer, day, code, absolute quantity and absolute amount. A group with equal
numbers of sales and returns is cancelled as a whole; other groups are unchanged. Anonymous lines
never match because they cannot be attributed to the same customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ledgermart.cleaning.classify import is_line_type, with_line_type
from ledgermart.cleaning.normalize import line_amount
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.money import to_cents
from ledgermart.schema import CANCELLED, RETURN, ROW_ID, SALE, TRADE_TYPES

MATCH_KEY = (
    "customer_id",
    "invoice_day",
    "stock_code_norm",
    "abs_quantity",
    "abs_amount",
)

# The match key for reporting, with the normalized customer ID in place of the raw one.
GROUP_COLUMNS = ("customer_id_norm", *MATCH_KEY[1:])


def with_match_key(lines: DataFrame) -> DataFrame:
    """Add the derived `MATCH_KEY` columns to lines that have a normalized stock code."""
    quantity = col("quantity")
    return lines.withColumns(
        {
            "invoice_day": invoice_day(),
            # abs(Long.MIN_VALUE) overflows, so leave that value unchanged.
            "abs_quantity": when(quantity == -(2**63), quantity).otherwise(
                F.abs(quantity)
            ),
            "abs_amount": to_cents(F.abs(line_amount())),
        }
    )


def match_partition_keys() -> list[Column]:
    """Return partition keys that co-locate raw lines that may duplicate or cancel each other.

    An invoice's lines also share these keys. Anonymous lines can be duplicates but never
    cancellations, so they are further partitioned by invoice.
    """
    customer_id = col("customer_id")
    return [customer_id, invoice_day(), when(customer_id.isNull(), col("invoice"))]


def leg_counts() -> dict[str, Column]:
    """Return the `sale_legs` and `return_legs` aggregates for a match group of classified lines."""
    has_customer_id = col("customer_id").isNotNull()
    return {
        "sale_legs": count_if(has_customer_id & is_line_type(SALE)),
        "return_legs": count_if(has_customer_id & is_line_type(RETURN)),
    }


def is_balanced() -> Column:
    """Return whether a group's `leg_counts` are equal and non-zero, which makes it cancelled."""
    return (col("sale_legs") == col("return_legs")) & (col("sale_legs") > 0)


def relabel_cancelled(counted: DataFrame) -> DataFrame:
    """Mark the legs of balanced groups as cancelled, keeping the prior type in `original_type`."""
    final_type = when(is_line_type(*TRADE_TYPES) & is_balanced(), CANCELLED).otherwise(
        col("line_type")
    )
    return with_line_type(
        counted.withColumn("original_type", col("line_type")), final_type
    )


def get_cancelled_lines(cleaned: DataFrame) -> DataFrame:
    """Return cancelled sale and return lines with their group's key and pair count."""
    return cleaned.where(is_line_type(CANCELLED)).select(
        ROW_ID, "original_type", *GROUP_COLUMNS, col("sale_legs").alias("pair_count")
    )
