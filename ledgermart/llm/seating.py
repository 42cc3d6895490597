"""Gibbs sampling for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish (word type),
so all customers (occurrences) of a dish are resampled as one block. The probability that c
customers occupy t tables is proportional to S(c, t) * a^t, where S is a generalised Stirling number
and a is the new-table weight (Teh, 2006). Sampling is deterministic given the dish's RNG key, so
task retries produce identical results.

This module is pickled by value when sent to executors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

import numpy as np
from pyspark import cloudpickle

from ledgermart.llm.batches import iter_run_bounds

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this customer count, sampling uses a saddle-point approximation of the distribution.
MAX_TABULATED_CUSTOMERS = 512

# Candidate values for the strength parameter, with a uniform prior over the grid.
_STRENGTH_GRID = np.logspace(-1, 6, 141)


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the table count of each dish. `weights` and `keys` have shape (chains, dishes)."""
    tables = np.minimum(customers, np.ones(weights.shape, np.int64))
    uniforms = hash_to_uniform(keys)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    stirling = log_stirling(customers[exact_idx].max(initial=1), discount)
    for start, end in iter_run_bounds(customers[exact_idx]):
        run_idx = exact_idx[start:end]
        count = customers[exact_idx[start]]
        support = np.arange(1, count + 1)[:, None, None]
        logits = stirling[count, support] + support * np.log(weights[:, run_idx])
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[:, run_idx] = 1 + (
            cumulative < uniforms[:, run_idx] * cumulative[-1]
        ).sum(axis=0)

    approx_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = extra_table_moments(
        customers[approx_idx], weights[:, approx_idx], discount
    )
    angle = 2 * np.pi * hash_to_uniform(~keys[:, approx_idx])
    normal = np.sqrt(-2 * np.log(uniforms[:, approx_idx])) * np.cos(angle)
    tables[:, approx_idx] = np.clip(
        np.rint(1 + mean + np.sqrt(variance) * normal), 1, customers[approx_idx]
    )
    return tables


def log_stirling(max_count: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c <= `max_count` via S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
    table = np.full((max_count + 1, max_count + 1), -np.inf)
    table[1, 1] = 0
    for count in range(1, max_count):
        existing_table_term = table[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        table[count + 1, 1 : count + 2] = np.logaddexp(
            table[count, : count + 1], np.append(existing_table_term, -np.inf)
        )
    return table


def extra_table_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count minus one, for large customer counts.

    Table sizes are exponentially tilted by x^size, with x found by bisection so that the sizes sum
    to the customer count.
    """
    low = np.full(weights.shape, -50.0)
    high = np.full(weights.shape, 50.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        untilted = weights * (1 + odds) ** -discount
        is_below_target = odds * (untilted + 1 - discount) < customers - 1
        low = np.where(is_below_target, mid, low)
        high = np.where(is_below_target, high, mid)
    mean = -weights * np.expm1(-discount * np.log1p(odds)) / discount
    size_variance = odds * (
        untilted * (1 + (1 - discount) * odds) + (1 - discount) * (1 + odds)
    )
    return mean, np.maximum(mean - (odds * untilted) ** 2 / size_variance, 0)


def sample_strength(
    customer_hist: Mapping[int, int],
    table_hist: Mapping[int, int],
    discount: float,
    key: np.ndarray,
) -> float:
    """Sample the shared strength from histograms of per-restaurant customer and table counts."""

    def sum_log_rising_factorials(start: float, histogram: Mapping[int, int]) -> float:
        base = math.lgamma(start)
        return math.fsum(
            n * (math.lgamma(start + count) - base) for count, n in histogram.items()
        )

    log_likelihoods = [
        sum_log_rising_factorials(x / discount, table_hist)
        - sum_log_rising_factorials(x, customer_hist)
        for x in _STRENGTH_GRID.tolist()
    ]
    cumulative = np.exp(np.array(log_likelihoods) - max(log_likelihoods)).cumsum()
    return _STRENGTH_GRID[
        np.searchsorted(cumulative, hash_to_uniform(key) * cumulative[-1])
    ].item()


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key to 64 bits with the SplitMix64 finaliser."""
    bits = keys.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a uniform value in the open interval (0, 1)."""
    return ((splitmix64(keys).view(np.uint64) >> 12) + 0.5) / 2**52
