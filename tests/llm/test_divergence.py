"""Test the quality rules against a Python reference and on high- and low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from ledgermart.errors import SettingError
from ledgermart.llm.divergence import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from ledgermart.llm.languages import PROSE_PROFILES, learn_profiles
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)


def recount(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed_probs, reference_probs)]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def collect_quality_results(spark, texts, rules=QualityRules()):
    return sorted(evaluate_quality_rules(documents(spark, texts), rules).collect())


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(40)
    ]
    long_text = (
        generate_prose(30_000, 1)
        + " "
        + generate_prose(60, 2)
        + " x "
        + generate_prose(60, 2)
    )
    texts = [*ODD_TEXTS, *repetitive_texts, long_text, "again " * 20_000]
    assert [row[1:7] for row in collect_quality_results(spark, texts)] == list(
        map(recount, texts)
    )


def test_distances_match_jensen_shannon_formula(spark):
    (row,) = collect_quality_results(spark, ["The cat, THE dog and 42 of them #"])
    english_profile = PROSE_PROFILES["en"]
    counts = [
        {"the": 2, "and": 1, "of": 1}.get(term, 0)
        for term in english_profile.term_shares
    ]
    reference_probs = [
        *english_profile.term_shares.values(),
        1 - sum(english_profile.term_shares.values()),
    ]
    assert row.language == "en"
    assert row.term_distance == pytest.approx(distance([*counts, 4], reference_probs))
    assert row.character_distance == pytest.approx(
        distance([17, 8, 1, 4, 2, 1], english_profile.class_shares)
    )


def test_accepts_prose_and_rejects_low_quality_text(spark):
    prose_by_language = {
        language: generate_prose(400, 3, language) for language in PROSE_PROFILES
    }
    no_function_words = " ".join(
        word for word in words(generate_prose(900, 4)) if len(word) > 5
    )
    rows = collect_quality_results(
        spark,
        [
            *prose_by_language.values(),
            *(generate_junk(300, seed) for seed in range(4)),
            no_function_words,
        ],
    )
    assert [(row.kept, row.language) for row in rows[:4]] == [
        (True, language) for language in prose_by_language
    ]
    assert not any(row.kept for row in rows[4:])
    assert [row.base_failed for row in rows[4:]] == [False, False, False, True, False]


def test_skips_distance_thresholds_for_short_documents(spark):
    short_row, null_row = collect_quality_results(
        spark, ["A1 B2 C3 D4 E5 F6 G7 H8 I9 J0", None]
    )
    assert short_row.kept and short_row.character_distance > 0.5
    assert (null_row.kept, null_row.character_distance, null_row.term_distance) == (
        False,
        None,
        None,
    )


def test_learned_profile_accepts_new_language(spark):
    latin_to_greek = str.maketrans(
        "abcdefghijklmnopqrstuvwy", "αβγδεζηθικλμνξοπρστυφχψω"
    )
    texts = [
        generate_prose(500, seed).lower().translate(latin_to_greek) for seed in range(4)
    ]
    training_df = table(
        spark, [(text, "el") for text in texts[1:]], "text string, lang string"
    )
    profiles = learn_profiles(training_df, ["el", "absent"])
    assert list(profiles) == ["el"] and sum(
        profiles["el"].class_shares
    ) == pytest.approx(1)
    assert not collect_quality_results(spark, texts[:1])[0].kept
    assert collect_quality_results(spark, texts[:1], QualityRules(profiles=profiles))[
        0
    ].kept


def test_filter_preserves_duplicates_and_columns_without_shuffle_or_python_udf(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_prose(99, 1)] * 2 + [None], ids=[7, 7, None])
    )
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [7, 7]
    assert not re.search(
        "Exchange|Python", filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input_and_rejects_empty_profiles(spark):
    assert collect_quality_results(spark, []) == []
    with pytest.raises(SettingError):
        QualityRules(profiles={})
