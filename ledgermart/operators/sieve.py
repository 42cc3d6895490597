"""Bloom filtering to avoid shuffling rows that cannot match a set of keys.

The keys are added to a Bloom filter of bounded size, which is broadcast. It has no false negatives
but some false positives, so the rows that pass still need an exact match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, lit, pmod, shiftright

from ledgermart.functions.bits import bit_mask
from ledgermart.functions.counting import null_as_false

# The false positive rate is about 1 in 40, and rises once the filter reaches its 8 MB limit.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**20


class BloomSplit(NamedTuple):
    """Rows that may match a key (`candidates`) and rows that definitely do not (`others`)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> BloomSplit:
    """Split rows by whether their 64-bit `key_hash` may be in the single column of `hashes`.

    Both DataFrames should be cheap to scan: `hashes` is read twice, and `df` once per output.
    """
    flagged = with_bloom_match(df, key_hash, hashes, "_sieve_passes")
    is_match = col("_sieve_passes")
    return BloomSplit(
        *(flagged.where(cond).select(*df.columns) for cond in (is_match, ~is_match))
    )


def with_bloom_match(
    df: DataFrame, key_hash: Column, hashes: DataFrame, name: str
) -> DataFrame:
    """Add boolean column `name`, true for rows whose `key_hash` may be in `hashes`."""
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(value, 18), lit(num_words))

    def get_mask(value: Column) -> Column:
        first, second, third = (
            bit_mask(shiftright(value, shift)) for shift in (0, 6, 12)
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    hash_col = col("_sieve_hash")
    bloom_filter = (
        hashes.toDF("_sieve_hash")
        .groupBy(get_word_index(hash_col).alias("_sieve_word"))
        .agg(bit_or(get_mask(hash_col)).alias("_sieve_bits"))
    )
    joined = df.withColumn("_sieve_hash", key_hash).join(
        broadcast(bloom_filter), get_word_index(hash_col) == col("_sieve_word"), "left"
    )
    is_match = null_as_false(
        col("_sieve_bits").bitwiseAND(get_mask(hash_col)) == get_mask(hash_col)
    )
    return joined.select(*df.columns, is_match.alias(name))
