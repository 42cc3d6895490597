"""Suggests categories for products that match no keyword rule."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    log1p,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgermart.cleaning.names import CODE, NAME
from ledgermart.functions.text import whole_words_pattern, words
from ledgermart.marts.products import CATEGORY, Category
from ledgermart.models.training import held_out
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage
from ledgermart.schema import OTHER, UNKNOWN_PRODUCT


def suggest_categories(
    products: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Train naive Bayes on the categorized products and suggest a category for each product.

    Keywords are removed from the names because the products the model targets contain none.
    About 20% of the categorized names are held out for evaluation and marked `is_test`.
    """
    is_labelled = col("rule_category") != OTHER
    examples = stage(
        products.where(~col("is_service_code") & (col(NAME) != UNKNOWN_PRODUCT))
        .withColumnRenamed(CATEGORY, "rule_category")
        .select(
            CODE,
            "rule_category",
            (is_labelled & held_out(NAME)).alias("is_test"),
            extract_non_keyword_tokens(col(NAME), categories).alias("words"),
        )
    )
    training_set = examples.where(is_labelled & ~col("is_test"))
    # Safe to collect: the row count is bounded by the number of category rules.
    counts_by_category = training_set.groupBy("rule_category").agg(
        count("*"), F.sum(size("words"))
    )
    class_stats = sorted(counts_by_category.collect())

    scored = examples
    suggestion = lit(None)
    confidence = lit(None)
    if class_stats:
        scored = _with_log_odds(examples, training_set, class_stats).withColumn(
            "best", array_max("odds")
        )
        best_index = array_position("odds", col("best")).cast("int")
        suggestion = element_at(lit([label for label, _, _ in class_stats]), best_index)
        exp_scores = transform("odds", lambda score: exp(score - col("best")))
        confidence = 1 / aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
    return scored.select(
        CODE,
        "rule_category",
        "is_test",
        suggestion.cast("string").alias("suggested_category"),
        confidence.cast("double").alias("confidence"),
    )


def extract_non_keyword_tokens(name: Column, categories: Sequence[Category]) -> Column:
    """Return the distinct tokens in `name`, excluding the tokens of any matching keyword."""
    keywords = chain.from_iterable(category.keywords for category in categories)
    # Use a zero-width lookahead so that overlapping keywords are all matched.
    matches = regexp_extract_all(name, lit(f"(?=({whole_words_pattern(keywords)}))"), 1)
    return array_except(words(name), words(array_join(matches, " ")))


def _with_log_odds(
    examples: DataFrame, training_set: DataFrame, class_stats: Sequence[tuple]
) -> DataFrame:
    """Add `odds`, an array with the unnormalized log posterior of each category.

    `class_stats` holds (category, name count, token count) tuples from the training set.
    The model is a table with one row per token, so the vocabulary size is not capped.
    """
    labels = lit([label for label, _, _ in class_stats])
    counts_by_label = map_from_entries(collect_list(struct("rule_category", "count")))
    log_counts = transform(labels, lambda label: log1p(zeroifnull(col("uses")[label])))
    model = stage(
        training_set.select("rule_category", explode("words").alias("word"))
        .groupBy("word", "rule_category")
        .count()
        .groupBy("word")
        .agg(counts_by_label.alias("uses"))
        .select("word", log_counts.alias("evidence"))
    )
    vocab_size = max(1, model.count())
    log_priors = lit([math.log(name_count + 1) for _, name_count, _ in class_stats])
    log_denominators = lit(
        [math.log(token_count + vocab_size) for _, _, token_count in class_stats]
    )

    def add_log_likelihood(scores: Column, token: Column) -> Column:
        return transform(
            scores, lambda score, i: score + token["evidence"][i] - log_denominators[i]
        )

    tokens = examples.withColumn("word", explode_outer("words")).drop("words")
    in_vocab_token = when(col("evidence").isNotNull(), struct("word", "evidence"))
    # Sum in sorted token order so that identical names get bit-identical floating-point scores.
    scores = aggregate(
        sort_array(collect_list(in_vocab_token)), log_priors, add_log_likelihood
    )
    joined = lookup(tokens, model, ["word"], spread_by=CODE)
    return joined.groupBy(CODE, "rule_category", "is_test").agg(scores.alias("odds"))
