"""Models how well a line's content predicts the undocumented quarantine flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, upper

from ledgermart.cleaning.classify import is_service_code
from ledgermart.functions.counting import null_as_false
from ledgermart.models.training import fit_logistic_regression, held_out
from ledgermart.operators.staging import stage
from ledgermart.quality.slices import has_invoice_prefix
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import BUSINESS_KEY, FLAG, ROW_ID


def score_flags(raw_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the probability that each line is flagged, including lines with a null flag.

    All features are binary, so one pass aggregates the training lines into counts per combination,
    and the model is fitted on those counts. About 20% of the labelled lines are held out.
    """
    features = {
        name: null_as_false(feature).cast("int")
        for name, feature in _build_features(rules).items()
    }
    is_labelled = col(FLAG).isNotNull()
    lines = raw_lines.select(
        ROW_ID,
        FLAG,
        (is_labelled & held_out(ROW_ID)).alias("is_test"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    training_counts = stage(
        lines.where(is_labelled & ~col("is_test")).groupBy(FLAG, *features).count()
    )
    probability = fit_logistic_regression(
        training_counts, list(features), FLAG, weight=col("count")
    )
    return lines.select(ROW_ID, FLAG, "is_test", probability.alias("flag_probability"))


def _build_features(rules: Rules) -> dict[str, Column]:
    return {
        **{f"no_{name}": col(name).isNull() for name in BUSINESS_KEY},
        "zero_price": col("price") == 0,
        "negative_price": col("price") < 0,
        "negative_quantity": col("quantity") < 0,
        "credit_note": has_invoice_prefix(rules.credit_note_prefix),
        "service_code": is_service_code(upper(trim("stock_code")), rules),
        "operator_note": upper(trim("description")).isin(*rules.operator_notes),
        "abroad": col("country") != rules.home_country,
    }
