"""Rule-based quality filtering on text length, repetition and similarity to prose.

Each text's character-class and common-term histograms are compared with language profiles using
Jensen-Shannon distance (base 2, so in [0, 1]). All rules are evaluated in one column expression:
a single scan, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    greatest,
    inline,
    length,
    lit,
    log2,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from ledgermart.errors import SettingError
from ledgermart.llm import text as T
from ledgermart.llm.languages import PROSE_PROFILES, LanguageProfile, extract_terms


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A histogram with fewer than `min_characters` or `min_terms` observations is too small a sample
    to test and passes. Otherwise, its distance limit is raised to allow for sampling noise.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    min_characters: int = 200
    max_character_distance: float = 0.18
    min_terms: int = 50
    max_term_distance: float = 0.27
    profiles: Mapping[str, LanguageProfile] = field(
        default_factory=lambda: PROSE_PROFILES
    )

    def __post_init__(self) -> None:
        if not self.profiles:
            raise SettingError("Quality rules need at least one language profile")


def evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key and the `quality_verdict` fields for each input row."""
    return docs.select(key, inline(array(quality_verdict(text, rules))))


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the rules, with all columns. Duplicates pass or fail together."""
    return docs.where(quality_verdict(text, rules)["kept"])


def quality_verdict(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of text counts, `base_failed`, `kept` and distances to the nearest profile.

    `base_failed` flags too few words or too many repeated words, so null or empty text fails. Any
    other text is kept if it is within both distance limits of some profile. No language label is
    required: `language` is chosen by preferring profiles within the limits, then the highest term
    coverage, then the smallest distance, then alphabetical order. The distance is null for an
    empty histogram.
    """
    non_null_text = T.null_as_empty(text)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": T.symbol_count(non_null_text),
            "n_dup_lines": T.duplicate_line_count(non_null_text),
            "n_repeat_words": T.repeated_word_count(words),
        }
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return struct(
            *count_columns, _nearest_profile(non_null_text, rules).alias("nearest")
        )

    def apply_rules(metrics: Column) -> Column:
        num_words = metrics["n_words"]
        nearest = metrics["nearest"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeated_percent * num_words
        )
        base_failed = (num_words < rules.min_words) | is_repetitive
        verdict = metrics.dropFields("nearest").withField("base_failed", base_failed)
        verdict = verdict.withField("kept", ~base_failed & ~nearest["diverges"])
        for name in ("language", "character_distance", "term_distance"):
            verdict = verdict.withField(name, nearest[name])
        return verdict

    return T.let(T.let(T.split_words(non_null_text), compute_metrics), apply_rules)


def jensen_shannon_distance(
    counts: Column, total: Column, frequencies: Sequence[float]
) -> Column:
    """Return the distance from a histogram of `total` observations to the expected frequencies."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def bin_divergence(count: Column, expected: Column) -> Column:
        return (kl_term(count / total, expected) + kl_term(expected, count / total)) / 2

    divergence = T.total(
        zip_with(counts, lit(list(map(float, frequencies))), bin_divergence)
    )
    return when(total > 0, sqrt(greatest(divergence, lit(0.0))))


def _nearest_profile(text: Column, rules: QualityRules) -> Column:
    vocabulary = sorted(
        {term for profile in rules.profiles.values() for term in profile.term_shares}
    )

    def compute_stats(terms: Column) -> Column:
        common_terms = F.filter(terms, lambda term: term.isin(vocabulary))
        return struct(
            T.character_class_counts(text).alias("classes"),
            length(text).alias("characters"),
            T.value_counts(common_terms).alias("common"),
            size(terms).alias("terms"),
        )

    def select_best_fit(stats: Column) -> Column:
        fits = (
            _profile_fit(stats, name, profile, rules)
            for name, profile in rules.profiles.items()
        )
        return array_min(array(*fits))

    return T.let(T.let(extract_terms(text), compute_stats), select_best_fit)


def _profile_fit(
    stats: Column, language: str, profile: LanguageProfile, rules: QualityRules
) -> Column:
    """Compare the histograms with one profile, returning a struct that sorts the best fit first."""
    term_counts = stats["common"]
    num_chars = stats["characters"]
    num_terms = stats["terms"]
    frequencies = [
        *profile.term_shares.values(),
        max(0.0, 1 - sum(profile.term_shares.values())),
    ]

    def compute_distances(counts: Column) -> Column:
        unknown_terms = num_terms - T.total(counts)
        return array(
            jensen_shannon_distance(stats["classes"], num_chars, profile.class_shares),
            jensen_shannon_distance(
                array_append(counts, unknown_terms), num_terms, frequencies
            ),
            unknown_terms,
        )

    def check_limits(metrics: Column) -> Column:
        char_distance, term_distance, unknown_terms = (metrics[i] for i in range(3))
        # Characters of one class occur in runs, so use the term count as the effective sample size.
        char_limit = _adjust_limit_for_sample_size(
            rules.max_character_distance, len(profile.class_shares), num_terms
        )
        term_limit = _adjust_limit_for_sample_size(
            rules.max_term_distance, len(frequencies), num_terms
        )
        diverges = (
            (num_chars >= rules.min_characters) & (char_distance > char_limit)
        ) | ((num_terms >= rules.min_terms) & (term_distance > term_limit))
        return struct(
            diverges.alias("diverges"),
            unknown_terms.alias("unknown_terms"),
            term_distance.alias("term_distance"),
            char_distance.alias("character_distance"),
            lit(language).alias("language"),
        )

    profile_terms = lit(list(profile.term_shares))
    counts = transform(profile_terms, lambda term: coalesce(term_counts[term], lit(0)))
    return T.let(T.let(counts, compute_distances), check_limits)


def _adjust_limit_for_sample_size(
    limit: float, bins: int, sample_size: Column
) -> Column:
    """Allow for sampling noise: n draws from a profile diverge by about (bins - 1) / (8 n ln 2)."""
    num_draws = greatest(sample_size, lit(bins))
    return sqrt(limit**2 + (bins - 1) / (8 * math.log(2)) / num_draws)
