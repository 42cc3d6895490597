"""Customer analytics: sales by tier, cohort retention and purchase frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    median,
    quarter,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.dates import invoice_day, month_number, year_month
from ledgermart.functions.money import cents_total, from_micros, to_micros, money_sum
from ledgermart.marts.customers import (
    ANONYMOUS_TIER,
    CUSTOMER,
    aggregate_customer_revenue,
    compute_exact_quartiles,
    assign_tier,
)
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage
from ledgermart.schema import RETURN, SALE, TRADE_TYPES


def get_sales_by_tier(cleaned: DataFrame) -> DataFrame:
    """Aggregate buyers, orders, sales, returns and sales share by customer tier and quarter.

    Tiers match the customer dimension and are based on revenue over the full date range.
    """
    period_cols = ("year", "quarter")
    customer_col = "customer_id_norm"
    invoices = stage(
        cleaned.withColumns(
            {"year": year(invoice_day()), "quarter": quarter(invoice_day())}
        )
        .groupBy(
            *period_cols, customer_col, "is_anonymous_customer", "invoice", "line_type"
        )
        .agg(
            money_sum(col("line_amount")).alias("line_amount"),
            F.sum(rounded_amount_micros()).alias("booked"),
        )
    )
    revenues = stage(aggregate_customer_revenue(invoices))
    tiers = revenues.select(
        CUSTOMER, assign_tier(compute_exact_quartiles(revenues))
    ).toDF(customer_col, "customer_tier")

    transactions = invoices.where(is_line_type(*TRADE_TYPES) & col("year").isNotNull())
    tiered = lookup(transactions, tiers, [customer_col], spread_by="invoice").fillna(
        {"customer_tier": ANONYMOUS_TIER}
    )
    totals = tiered.groupBy(*period_cols, "customer_tier").agg(
        count_distinct(when(is_line_type(SALE), col(customer_col))).alias("buyers"),
        count_distinct(when(is_line_type(SALE), col("invoice"))).alias("order_count"),
        cents_total(col("booked"), is_line_type(SALE)).alias("sales_amount"),
        cents_total(-col("booked"), is_line_type(RETURN)).alias("returns_amount"),
    )
    quarter_sales = from_micros(
        F.sum(to_micros(col("sales_amount"))).over(Window.partitionBy(*period_cols))
    )
    return totals.withColumn("sales_share", try_divide("sales_amount", quarter_sales))


def get_daily_purchases(cleaned: DataFrame) -> DataFrame:
    """Return one row per identified customer and purchase `day`, with the sales total as `booked`.

    A customer has at most one row per day regardless of line count, so windows partitioned by
    customer are safe from skew on this table.
    """
    is_dated_sale = is_line_type(SALE) & col("invoice_date").isNotNull()
    return (
        cleaned.where(is_dated_sale & ~col("is_anonymous_customer"))
        .groupBy(col("customer_id_norm").alias(CUSTOMER), invoice_day().alias("day"))
        .agg(F.sum(rounded_amount_micros()).alias("booked"))
    )


def compute_cohort_metrics(cleaned: DataFrame) -> DataFrame:
    """Compute retention and cumulative sales per customer by first purchase month and month offset.

    Every cohort extends to the latest month with a sale, including months with no activity.
    """
    month = trunc("day", "month")
    cohort = col("cohort")
    cohort_activity = stage(
        get_daily_purchases(cleaned)
        .withColumn("cohort", F.min(month).over(Window.partitionBy(CUSTOMER)))
        .groupBy(CUSTOMER, "cohort", month.alias("month"))
        .agg(F.sum("booked").alias("booked"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("booked").alias("booked"))
    )
    month_spine = (
        cohort_activity.where(col("month") == cohort)
        .withColumn("latest", cohort_activity.select(F.max("month")).scalar())
        .select(
            cohort,
            col("active_customers").alias("cohort_size"),
            explode(
                sequence(lit(0), month_number(col("latest")) - month_number(cohort))
            ).alias("month_offset"),
        )
        .withColumn("month", add_months(cohort, "month_offset"))
    )
    cumulative_sales = F.sum("booked").over(
        Window.partitionBy(cohort).orderBy("month_offset")
    )
    return (
        month_spine.join(cohort_activity, ["cohort", "month"], "left")
        .fillna({"active_customers": 0})
        .select(
            year_month(cohort).alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            from_micros(col("booked")).alias("sales_amount"),
            (from_micros(cumulative_sales) / col("cohort_size")).alias(
                "lifetime_value"
            ),
        )
    )


def compute_purchase_intervals(cleaned: DataFrame) -> DataFrame:
    """Compute each customer's purchase frequency, and recency as of the latest sale overall."""
    previous_day = lag("day").over(Window.partitionBy(CUSTOMER).orderBy("day"))
    interval_stats = stage(
        get_daily_purchases(cleaned)
        .withColumn("gap", datediff("day", previous_day))
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
    )
    return with_days_since_last(interval_stats)


def with_days_since_last(customers: DataFrame) -> DataFrame:
    """Replace `last_day` in a staged table with `days_since_last`, as of the latest `last_day`."""
    latest_day = customers.select(F.max("last_day")).scalar()
    return customers.withColumn(
        "days_since_last", datediff(latest_day, "last_day")
    ).drop("last_day")
