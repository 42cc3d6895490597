"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives, the
third the member keys that the second accepts, and so on until a filter has no false positives.
The cascade is exact over the universe it was built for and uses a few bytes per member key,
regardless of key length. The membership test is a column expression and needs no join.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from ledgermart.errors import LedgerError
from ledgermart.functions.bits import WORD_BITS, bit_mask, word_index
from ledgermart.operators.staging import stage

# The filters are embedded in the query plan, so their total size is capped.
MAX_CASCADE_BYTES = 8 * 2**20

# Oversizing small filters avoids extra levels at almost no cost.
_MIN_WORDS = 16
_MAX_HASHES = 12
_MAX_ERROR_RATE = 0.02


class CascadeTooLargeError(LedgerError, ValueError):
    """Raised when a cascade would exceed its size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A bit array stored as 64-bit words. The seed makes false positives independent per level."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_words: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from the `key` column, collecting only the aggregated bit array."""
        bit_idx = _place(col("key"), col("probe"), seed, num_words)
        probes = keys.withColumn("probe", explode(lit(list(range(num_hashes)))))
        words = dict(
            probes.groupBy(word_index(bit_idx)).agg(bit_or(bit_mask(bit_idx))).collect()
        )
        return cls(tuple(words.get(i, 0) for i in range(num_words)), num_hashes, seed)

    def accepts(self, key: Column) -> Column:
        """Test whether the filter might contain `key`. There are no false negatives."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit_idx = _place(key, probe, self.seed, len(self.words))
            return (
                words[word_index(bit_idx).cast("int")].bitwiseAND(bit_mask(bit_idx))
                != 0
            )

        return forall(lit(list(range(self.hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternate between holding member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether `key` is a member. False for null; exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that is exact for every `key` in `universe`, ignoring nulls and duplicates.

    Raises `CascadeTooLargeError` before building a filter that takes the total over `max_bytes`.
    """
    included, excluded = (
        stage(df.select("key").dropna().distinct()) for df in (members, universe)
    )
    levels: list[BloomFilter] = []
    num_excluded = excluded.count()
    while num_included := included.count():
        num_words, num_hashes = _compute_filter_size(num_included, num_excluded)
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise CascadeTooLargeError(f"The cascade needs more than {max_bytes} bytes")
        levels.append(BloomFilter.of(included, num_words, num_hashes, seed=len(levels)))
        false_positives = excluded.where(levels[-1].accepts(col("key")))
        if len(levels) == 1:
            false_positives = false_positives.join(included, "key", "left_anti")
        included, excluded, num_excluded = (
            stage(false_positives),
            included,
            num_included,
        )
    return BloomCascade(tuple(levels))


def _compute_filter_size(num_keys: int, num_excluded: int) -> tuple[int, int]:
    """Return word and hash counts that keep the expected false positives below `num_keys`."""
    error_rate = min(_MAX_ERROR_RATE, num_keys / (2 * max(num_excluded, 1)))
    num_bits = -num_keys * math.log(error_rate) / math.log(2) ** 2
    num_words = max(_MIN_WORDS, math.ceil(num_bits / WORD_BITS))
    return num_words, min(
        _MAX_HASHES, round(num_words * WORD_BITS / num_keys * math.log(2))
    )


def _place(key: Column, probe: Column, seed: int, num_words: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), lit(num_words * WORD_BITS))
