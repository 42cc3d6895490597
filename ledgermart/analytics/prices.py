"""Derives each product's modal price and its validity periods from sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, trunc, when

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import CODE
from ledgermart.functions.dates import invoice_day
from ledgermart.schema import SALE


def get_price_periods(cleaned: DataFrame) -> DataFrame:
    """Return one row per product code and period with an unchanged monthly modal price.

    A month's `usual_price` is its most frequent price by line count; ties go to the lowest. Months
    without sales do not end a period: `valid_to` is the start of the next one. Windows process at
    most one row per code and month, so high-volume products do not cause skew.
    """
    month = trunc(invoice_day(), "month").alias("month")
    sales = cleaned.where(is_line_type(SALE) & col("invoice_date").isNotNull())
    price_counts = sales.groupBy(CODE, month, "price").count()

    usual_price = col("usual_price")
    month_window = Window.partitionBy(CODE).orderBy("month")
    modal_price = F.min(struct(-col("count"), "price"))["price"]
    change_month = when(
        ~usual_price.eqNullSafe(lag(usual_price).over(month_window)), col("month")
    )
    monthly_prices = price_counts.groupBy(CODE, "month").agg(
        modal_price.alias("usual_price")
    )
    monthly_prices = monthly_prices.withColumn(
        "valid_from", F.max(change_month).over(month_window)
    )

    periods = (
        price_counts.join(monthly_prices, [CODE, "month"])
        .groupBy(CODE, "valid_from", usual_price)
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(when(col("price") == usual_price, col("count"))).alias(
                "lines_at_price"
            ),
        )
    )
    period_window = Window.partitionBy(CODE).orderBy("valid_from")
    return periods.select(
        CODE,
        "valid_from",
        lead("valid_from").over(period_window).alias("valid_to"),
        usual_price,
        lag(usual_price).over(period_window).alias("previous_price"),
        "line_count",
        "lines_at_price",
    )
