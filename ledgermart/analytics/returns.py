"""Matches returns to the sales they may reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, last, max_by, struct, when

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import CODE
from ledgermart.functions.counting import null_as_false
from ledgermart.functions.dates import invoice_day
from ledgermart.operators.skew import semi_join_keys, lookup
from ledgermart.operators.staging import stage
from ledgermart.schema import RETURN, ROW_ID, SALE, TRADE_TYPES

_ASOF_JOIN_KEY = ("customer_id", CODE, "day")


def match_returns(cleaned: DataFrame) -> DataFrame:
    """Match each return to the customer's latest sale of that code on or before its day, if any.

    This as-of join avoids pairing returns with every earlier sale. Lines for customer and code
    pairs with a return are aggregated to one row per day, then the latest sale is forward-filled.
    """
    transactions = stage(
        cleaned.where(is_line_type(*TRADE_TYPES))
        .withColumn("day", invoice_day())
        .select(ROW_ID, *_ASOF_JOIN_KEY, "quantity", "price", "line_type")
    )
    returns = transactions.where(is_line_type(RETURN))
    return_keys = stage(returns.select("customer_id", CODE).dropna().distinct())

    sale_row_id = when(is_line_type(SALE), col(ROW_ID))
    daily_activity = (
        semi_join_keys(
            transactions.dropna(subset=_ASOF_JOIN_KEY), return_keys, spread_by=ROW_ID
        )
        .groupBy(*_ASOF_JOIN_KEY)
        .agg(
            bool_or(is_line_type(RETURN)).alias("has_return"),
            F.max(sale_row_id).alias(ROW_ID),
            max_by("quantity", sale_row_id).alias("quantity"),
            max_by("price", sale_row_id).alias("price"),
        )
    )
    same_day_sale = when(
        col(ROW_ID).isNotNull(), struct(ROW_ID, "day", "quantity", "price")
    )
    asof_window = Window.partitionBy("customer_id", CODE).orderBy("day")
    latest_sales = stage(
        daily_activity.withColumn(
            "sale", last(same_day_sale, ignorenulls=True).over(asof_window)
        )
        .where("has_return")
        .select(*_ASOF_JOIN_KEY, "sale")
    )

    sale = col("sale")
    is_full_reversal = (col("quantity") == -sale["quantity"]) & (
        col("price") == sale["price"]
    )
    return lookup(returns, latest_sales, _ASOF_JOIN_KEY, spread_by=ROW_ID).select(
        col(ROW_ID).alias("return_row"),
        sale[ROW_ID].alias("sale_row"),
        datediff("day", sale["day"]).alias("days_to_return"),
        when(sale.isNotNull(), null_as_false(is_full_reversal)).alias(
            "is_full_reversal"
        ),
    )
