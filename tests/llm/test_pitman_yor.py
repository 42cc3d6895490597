"""Tests for the Pitman-Yor language model using enumeration, a sequential sampler and invariants."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgermart.errors import SettingError
from ledgermart.llm import seating
from ledgermart.llm.pitman_yor import SamplerConfig, score_documents
from tests.llm.samples import (
    ODD_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
    words,
)

SAMPLER = SamplerConfig(chains=2, sweeps=3)
FAST_SAMPLER = SamplerConfig(chains=1, sweeps=1)


def generate_markov_text(length, seed):
    """Generate text from a noisy first-order Markov chain."""
    rng = random.Random(seed)
    state = 0
    generated_words = []
    for _ in range(length):
        state = (3 * state + rng.choice([1, 2])) % 40 if rng.random() < 0.8 else 0
        generated_words.append(
            f"w{state}" if rng.random() < 0.9 else f"r{rng.randrange(150)}"
        )
    return " ".join(generated_words)


def tokens(text):
    return [*words(ascii_lower(text)), ""]


TRAINING_TEXTS = [*ODD_TEXTS, *(generate_markov_text(60, seed) for seed in range(40))]
HELD_OUT_TEXTS = [generate_markov_text(20_000, 99), "never seen before", None]
VOCABULARY = {token for text in TRAINING_TEXTS for token in tokens(text)}
TEXTS = [*TRAINING_TEXTS, *HELD_OUT_TEXTS]


def collect_scores(spark, sampler):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    return sorted(
        score_documents(docs, col("doc_id") < len(TRAINING_TEXTS), sampler).collect()
    )


@pytest.fixture(scope="module")
def scores(spark):
    return collect_scores(spark, SAMPLER)


class Restaurant:
    """Reference Chinese restaurant process with explicit tables, updated one customer at a time."""

    def __init__(self, parent, vocab_size, rng):
        self.parent = parent
        self.dishes = vocab_size
        self.chance = rng
        self.tables = defaultdict(list)
        self.customers = 0
        self.open = 0

    def weights(self, token):
        base_prob = self.parent.probability(token) if self.parent else 1 / self.dishes
        return [
            *(size - 0.8 for size in self.tables[token]),
            (1 + 0.8 * self.open) * base_prob,
        ]

    def probability(self, token):
        return sum(self.weights(token)) / (1 + self.customers)

    def move(self, token, delta):
        sizes = self.tables[token]
        weights = self.weights(token) if delta > 0 else sizes
        (table_index,) = self.chance.choices(range(len(weights)), weights)
        sizes.append(0)
        sizes[table_index] += delta
        self.tables[token] = [size for size in sizes if size]
        self.customers += delta
        if len(self.tables[token]) != len(sizes) - 1:
            self.open += delta
            if self.parent:
                self.parent.move(token, delta)


def test_stirling_numbers_match_enumerated_seating_weights():
    seatings = [[1]]
    for _ in range(5):
        seatings = [
            [
                size + (i == table_index)
                for i, size in enumerate([*sizes, 0])
                if size or i == table_index
            ]
            for sizes in seatings
            for table_index in range(len(sizes) + 1)
        ]
    expected = np.zeros(7)
    for sizes in seatings:
        expected[len(sizes)] += math.prod(
            k - 0.6 for size in sizes for k in range(1, size)
        )
    assert np.exp(seating.log_stirling(6, 0.6)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [1, 2, 30, seating.MAX_TABULATED_CUSTOMERS + 1])
@pytest.mark.parametrize("weight", [1e-6, 3.0, 60.0, 5_000.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    trials = 20_000
    log_weights = seating.log_stirling(customers, 0.8)[
        customers
    ] + table_counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = seating.sample_table_counts(
        np.full(trials, customers),
        np.full((1, trials), weight),
        0.8,
        np.arange(trials)[None],
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        (probs @ (table_counts - mean) ** 2) ** 0.5, rel=0.1, abs=0.02
    )


def test_token_counts_and_base_scores_match_reference(scores):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scores) == len(TEXTS)
    for row, doc_tokens in zip(scores, map(tokens, TEXTS)):
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        expected_base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_held_out_score_matches_sequential_sampler(scores):
    rng = random.Random(0)
    parent = Restaurant(None, len(VOCABULARY) + 1, rng)
    context_models = defaultdict(lambda: Restaurant(parent, None, rng))
    training_bigrams = [
        pair for text in TRAINING_TEXTS for pair in pairwise(["", *tokens(text)])
    ]
    for deltas in [(1,)] + [(-1, 1)] * 15:
        for context, word in training_bigrams:
            for delta in deltas:
                context_models[context].move(word, delta)
    held_out_bigrams = pairwise(["", *tokens(HELD_OUT_TEXTS[0])])
    expected = sum(
        math.log10(context_models[context].probability(word))
        for context, word in held_out_bigrams
    )
    row = scores[len(TRAINING_TEXTS)]
    assert row.score == pytest.approx(expected, rel=0.02)
    assert row.score > 0.75 * row.base_score


def test_text_probabilities_sum_to_one(spark):
    # Enumerate short texts over one known and one unknown word; longer ones have negligible probability.
    texts = [
        " ".join("ab"[n >> i & 1] for i in range(k))
        for k in range(12)
        for n in range(2**k)
    ]
    docs = documents(spark, ["a", "a", "a a", "", "", "", "a", *texts])
    rows = (
        score_documents(docs, col("doc_id") < 7, FAST_SAMPLER)
        .where("doc_id >= 7")
        .collect()
    )
    assert 0.995 < sum(10**row.score for row in rows) <= 1


def test_tile_size_does_not_affect_scores(spark, scores):
    tiled_scores = collect_scores(spark, replace(SAMPLER, tokens_per_tile=900))
    assert np.array(tiled_scores) == pytest.approx(np.array(scores))


def test_relayed_shuffle_does_not_affect_scores(spark, scores):
    relayed_scores = collect_scores(
        spark, replace(SAMPLER, tokens_per_tile=900, max_fan_out=4)
    )
    assert np.array(relayed_scores) == pytest.approx(np.array(scores))


def test_handles_duplicate_and_null_keys_with_empty_training_set(spark):
    docs = documents(
        spark, ["a b", "a b", "c", None, "d e f"], ids=[1, 1, 1, None, None]
    )
    rows = score_documents(docs, lit(None).cast("boolean"), FAST_SAMPLER).collect()
    expected_lengths = [(1, 3), (1, 3), (1, 2), (None, 1), (None, 4)]
    assert Counter(rows) == Counter(
        (*key_and_length, 0, 0, 0.0, 0.0, 1.0) for key_and_length in expected_lengths
    )


def test_handles_empty_input_and_rejects_invalid_discount(spark):
    assert score_documents(documents(spark, []), lit(True), FAST_SAMPLER).count() == 0
    with pytest.raises(SettingError):
        score_documents(documents(spark, []), lit(True), SamplerConfig(discount=1))
