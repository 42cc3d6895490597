"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document-level statistics. The class moments
come from one aggregation over all labelled rows. The covariances are shrunk and factorised once,
and the factors are then used in a column expression that scores any number of documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    concat,
    exp,
    greatest,
    length,
    lit,
    log1p,
    size,
    sqrt,
    transform,
    when,
)

from ledgermart.errors import SettingError
from ledgermart.llm import text as T

KEEP_THRESHOLD = 0.7

# One ratio per character class, one for all other characters, and five word-level statistics.
FEATURE_COUNT = len(T.CHARACTER_CLASSES) + 6
_WORD_COUNT = len(T.CHARACTER_CLASSES) + 1

# Variance floor, so that a constant feature cannot make a covariance matrix singular.
_MIN_VARIANCE = 1e-4


def text_features(text: Column | str) -> Column:
    """Build a text's feature array, transforming ratios and lengths to be closer to Gaussian."""
    non_null_text = T.null_as_empty(text)

    def arcsine_ratio(count: Column, total: Column) -> Column:
        return asin(sqrt(count / greatest(total, lit(1))))

    def char_features(counts: Column) -> Column:
        return transform(counts, lambda count: arcsine_ratio(count, T.total(counts)))

    def word_features(words: Column) -> Column:
        num_words = size(words)
        num_trigrams = greatest(num_words - 2, lit(0))
        return array(
            log1p(num_words),
            log1p(length(non_null_text) / (num_words + 1)),
            arcsine_ratio(
                size(F.filter(words, lambda word: length(word) <= 3)), num_words
            ),
            arcsine_ratio(num_words - size(array_distinct(words)), num_words),
            arcsine_ratio(
                num_trigrams - size(array_distinct(T.shingles(words, 3))), num_trigrams
            ),
        )

    return concat(
        T.let(T.character_class_counts(non_null_text), char_features),
        T.let(T.split_words(non_null_text), word_features),
    )


@dataclass(frozen=True, eq=False)
class GaussianClass:
    """The prior, mean and regularised covariance of one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower-triangular Cholesky factor of the covariance matrix."""
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Column) -> Column:
        """Return the log prior plus log density, up to a constant shared by all classes."""
        whitening = np.linalg.inv(self.cholesky)
        centre = (whitening @ self.mean).tolist()
        whitened = (
            sum(features[i] * weight for i, weight in enumerate(row[: axis + 1]))
            - centre[axis]
            for axis, row in enumerate(whitening.tolist())
        )
        mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return (
            math.log(self.prior)
            - float(np.log(np.diag(self.cholesky)).sum())
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for the poor and good quality classes; None for a class with no labelled rows."""

    poor: GaussianClass | None
    good: GaussianClass | None

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, or 0 for a text with no words.

        A model trained on only one label always returns that label. A model with no training
        rows always returns 1.
        """
        if self.poor is None or self.good is None:
            return lit(float(self.poor is None))

        def posterior(x: Column) -> Column:
            log_odds = self.good.log_density(x) - self.poor.log_density(x)
            return when(x[_WORD_COUNT] > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)

        return T.let(features, posterior)


def extract_document_features(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the key and `features` of each row, treating null text as empty."""
    return docs.select(key, text_features(text).alias("features"))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    key: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Fit on the `extract_document_features` rows labelled 0 or 1, without deduplicating them.

    `pooling` shrinks each class covariance towards the pooled covariance, and `shrinkage` then
    shrinks it towards the diagonal matrix of overall feature variances.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise SettingError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = labels.select(key, col(label).alias("label")).where(
        col("label").isin(0, 1)
    )
    exprs = [f"features[{i}]" for i in range(FEATURE_COUNT)]
    means_sql = ", ".join(f"avg({expr})" for expr in exprs)
    products_sql = ", ".join(
        f"avg({exprs[row]} * {exprs[column]})"
        for row, column in zip(*np.tril_indices(len(exprs)))
    )
    moments = (
        features.join(valid_labels, key)
        .groupBy("label")
        .agg(
            F.count("*"),
            F.expr(f"array({means_sql})"),
            F.expr(f"array({products_sql})"),
        )
        .collect()
    )
    num_rows = sum(count for _, count, _, _ in moments)
    empirical = {
        class_id: GaussianClass(
            count / num_rows, np.array(mean), _covariance(mean, lower_products)
        )
        for class_id, count, mean, lower_products in moments
    }
    classes = (
        _regularise_covariances(empirical, pooling, shrinkage) if empirical else {}
    )
    return QualityModel(classes.get(0), classes.get(1))


def classify_quality(
    features: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Replace `features` with a `score` in [0, 1] and `predicted` (1 if score >= threshold)."""
    scored = features.withColumn("score", model.probability(col("features"))).drop(
        "features"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_model(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = KEEP_THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows scoring at least `threshold`, with all columns and without a shuffle."""
    return docs.where(model.probability(text_features(text)) >= threshold)


def _covariance(mean: list[float], lower_products: list[float]) -> np.ndarray:
    products = np.zeros((len(mean), len(mean)))
    products[np.tril_indices(len(mean))] = lower_products
    return products + np.tril(products, -1).T - np.outer(mean, mean)


def _regularise_covariances(
    classes: dict[int, GaussianClass], pooling: float, shrinkage: float
) -> dict[int, GaussianClass]:
    pooled = sum(c.prior * c.covariance for c in classes.values())
    overall_mean = sum(c.prior * c.mean for c in classes.values())
    between_variance = sum(
        c.prior * (c.mean - overall_mean) ** 2 for c in classes.values()
    )
    diagonal = np.diag(np.maximum(np.diag(pooled) + between_variance, _MIN_VARIANCE))

    def shrink_covariance(gaussian: GaussianClass) -> GaussianClass:
        blended = (1 - pooling) * gaussian.covariance + pooling * pooled
        return replace(
            gaussian, covariance=(1 - shrinkage) * blended + shrinkage * diagonal
        )

    return {
        class_id: shrink_covariance(gaussian) for class_id, gaussian in classes.items()
    }
