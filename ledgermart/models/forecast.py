"""Forecasts daily sales per category for the rest of an incomplete month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    date_sub,
    datediff,
    dayofweek,
    exp,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    log,
    month,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.money import cents_total, to_cents
from ledgermart.marts.facts import rounded_amount_micros
from ledgermart.marts.products import CATEGORY, with_category
from ledgermart.operators.staging import stage
from ledgermart.schema import SALE

BACKTEST_DAYS = 28

# Half-lives, in days, of the recency weights for a category's level and for seasonality.
_LEVEL_HALF_LIFE = 56
_SEASONALITY_HALF_LIFE = 730

# Prior weight, in days, that shrinks a monthly factor towards 1 when data is sparse.
_PRIOR_DAYS = 60


def aggregate_daily_category_sales(
    settled_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `sales_amount` for each day and category with a sale, ignoring undated lines."""
    sales = settled_lines.where(is_line_type(SALE) & col("invoice_date").isNotNull())
    return (
        with_category(sales, products)
        .groupBy(CATEGORY, invoice_day().alias("invoice_date"))
        .agg(cents_total(rounded_amount_micros()).alias("sales_amount"))
    )


def forecast_month(daily_sales: DataFrame) -> DataFrame:
    """Forecast each category to the end of the latest month, and backtest the last 28 days.

    The forecast is weekday factor * month factor * category level. All three are estimated from
    the full history, weighted by recency. The backtest is fitted only on days before the backtest
    period, while the forecast uses all data. Every table's size is bounded by the number of days
    and category rules.
    """
    sales = stage(daily_sales)
    day = col("invoice_date")
    min_date, max_date = (
        lit(bound).cast("date") for bound in sales.agg(F.min(day), F.max(day)).first()
    )
    cutoff = date_sub(max_date, when(col("is_backtest"), BACKTEST_DAYS).otherwise(0))
    model_input = (
        _fill_missing_days(sales, min_date, max_date)
        .withColumn("is_backtest", explode(lit([True, False])))
        .withColumn("age", datediff(cutoff, day))
        .withColumn("is_known", day.between(min_date, cutoff))
        .withColumn("week", floor(col("age") / 7))
    )
    fitted = _with_level(_with_seasonality(model_input))
    is_in_horizon = (col("age") < 0) & (col("is_backtest") == (day <= max_date))
    return fitted.where(is_in_horizon).select(
        CATEGORY,
        day,
        "is_backtest",
        when(col("is_backtest"), col("sales_amount")).alias("actual_amount"),
        to_cents(zeroifnull(col("shape") * col("level"))).alias("forecast_amount"),
    )


def _fill_missing_days(
    sales: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Return a row per category for every training and forecast day, filling missing sales with 0."""
    start_date = least(min_date, date_sub(max_date, BACKTEST_DAYS - 1))
    return (
        sales.sparkSession.tvf.explode(sequence(start_date, last_day(max_date)))
        .toDF("invoice_date")
        .withColumn("categories", sales.select(collect_set(CATEGORY)).scalar())
        .select(explode("categories").alias(CATEGORY), "invoice_date")
        .join(sales, [CATEGORY, "invoice_date"], "left")
        .fillna({"sales_amount": 0.0})
    )


def _with_seasonality(daily_sales: DataFrame) -> DataFrame:
    """Add `pace` (the week's mean daily total) and `shape` (weekday factor * month factor)."""
    day_total = F.sum("sales_amount").over(
        Window.partitionBy("is_backtest", "invoice_date")
    )
    weekly_mean = col("pace")
    weight = when(weekly_mean > 0, _recency_weight(_SEASONALITY_HALF_LIFE))

    def weighted_mean(value: Column, *group: Column, prior: int = 0) -> Column:
        return try_divide(
            _sum_observed(weight * value, *group), _sum_observed(weight, *group) + prior
        )

    weekday_factor = weighted_mean(
        try_divide("day_total", weekly_mean), dayofweek("invoice_date")
    )
    month_factor = exp(
        zeroifnull(weighted_mean(col("lift"), month("invoice_date"), prior=_PRIOR_DAYS))
    )
    return (
        daily_sales.withColumn("day_total", day_total)
        .withColumn(
            "pace",
            avg(when(col("is_known"), col("day_total"))).over(_category_window("week")),
        )
        .withColumn("lift", log(weekly_mean) - weighted_mean(log(weekly_mean)))
        .withColumn("shape", coalesce(weekday_factor, lit(1.0)) * month_factor)
    )


def _with_level(daily_sales: DataFrame) -> DataFrame:
    """Add a Croston-style `level`: the fraction of weeks with sales times their median demand.

    Weekly demand is deseasonalized by dividing sales by `shape`. The estimate handles intermittent
    demand and is robust to a single outlier order. Consecutive weeks with no sales in any category
    are down-weighted by run length, as they indicate a closure or data gap rather than weak demand.
    """
    demand = col("ratio")
    is_zero_week = col("pace") == 0
    weekly_sums = (
        _sum_observed(col(name), "week") for name in ("sales_amount", "shape")
    )
    gap_weeks = when(
        is_zero_week, count_if(is_zero_week).over(_category_window("run")) / 7
    )
    weight = _recency_weight(_LEVEL_HALF_LIFE) / F.pow(greatest(gap_weeks, lit(1)), 2)
    demand_weight = when(col("is_known") & (demand > 0), col("weight"))
    is_upper_half = (
        F.sum(demand_weight).over(_category_window().orderBy(demand))
        >= _sum_observed(demand_weight) / 2
    )
    weighted_median = F.min(when(col("is_upper"), demand)).over(_category_window())
    return (
        daily_sales.withColumn("ratio", try_divide(*weekly_sums))
        .withColumn(
            "run", count_if(~is_zero_week).over(_category_window().orderBy("age"))
        )
        .withColumn("weight", weight)
        .withColumn("is_upper", is_upper_half)
        .withColumn(
            "level",
            weighted_median
            * try_divide(*map(_sum_observed, (demand_weight, col("weight")))),
        )
    )


def _category_window(*group: Column | str) -> WindowSpec:
    return Window.partitionBy("is_backtest", CATEGORY, *group)


def _sum_observed(value: Column, *group: Column | str) -> Column:
    return F.sum(when(col("is_known"), value)).over(_category_window(*group))


def _recency_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)
