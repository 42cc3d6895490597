"""Shared helpers: a deterministic train/test split and logistic regression as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit, pmod, xxhash64

from ledgermart.functions.counting import total

_FOLDS = 5
_PROBABILITY_EPSILON = 1e-6


def held_out(*key_cols: str) -> Column:
    """Return a predicate that deterministically assigns about 20% of keys to the test set."""
    return pmod(xxhash64(*key_cols), lit(_FOLDS)) == 0


def fit_logistic_regression(
    training_set: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | None = None,
) -> Column:
    """Fit an L2-regularized logistic regression on staged data and return a probability column.

    The probability is clipped to lie strictly between 0 and 1. If the training set does not
    contain both classes, no model is fitted and the smoothed positive rate is returned.
    """
    model_input = training_set.select(
        array_to_vector(array(*feature_cols).cast("array<double>")).alias("features"),
        col(label_col).cast("double").alias("label"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    total_weight, positive_weight = model_input.select(
        total("weight"), total("weight", col("label") == 1)
    ).first()
    if positive_weight in (0, total_weight):
        probability = lit((positive_weight + 1) / (total_weight + 2))
    else:
        model = LogisticRegression(
            weightCol="weight", regParam=1 / total_weight, tol=1e-4
        ).fit(model_input)
        terms = (
            col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
