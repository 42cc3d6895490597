"""Predicts which customers will buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    log1p,
    when,
)

from ledgermart.analytics.customers import get_daily_purchases
from ledgermart.functions.money import from_micros
from ledgermart.marts.customers import CUSTOMER
from ledgermart.models.training import fit_logistic_regression, held_out
from ledgermart.operators.staging import stage


def score_repeat_buyers(settled_lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict which customers buy again after a cutoff set `horizon_days` before the latest sale.

    Features are the recency, frequency and monetary value of purchases up to the cutoff. Later
    sales are used only for the label. About 20% of customers are held out and marked `is_test`.
    """
    purchases = stage(get_daily_purchases(settled_lines))
    cutoff = date_sub(purchases.select(F.max("day")).scalar(), horizon_days)
    age, is_observed = col("age"), col("age") >= 0
    features = {
        "days_silent": F.min(when(is_observed, age)),
        "days_known": F.max(when(is_observed, age)),
        "purchase_days": count_if(is_observed),
        "purchase_days_lately": count_if(is_observed & (age < horizon_days)),
        "purchase_days_in_year": count_if(is_observed & (age < 365)),
        "spent": from_micros(F.sum(when(is_observed, col("booked")))),
    }
    customers = stage(
        purchases.withColumn("age", datediff(cutoff, "day"))
        .groupBy(CUSTOMER)
        .agg(
            bool_or(~is_observed).alias("bought_again"),
            *(log1p(feature).alias(name) for name, feature in features.items()),
        )
        .where(col("purchase_days") > 0)
        .withColumn("is_test", held_out(CUSTOMER))
    )
    probability = fit_logistic_regression(
        customers.where(~col("is_test")), list(features), "bought_again"
    )
    return customers.select(
        CUSTOMER, "bought_again", "is_test", probability.alias("repeat_probability")
    )
