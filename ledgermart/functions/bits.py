"""Integer bitsets stored as 64-bit words, which can be merged with `bit_or`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bitwise_not, call_function, lit, shiftright

WORD_BITS = 64


def word_index(number: Column) -> Column:
    """Return the index of the word containing `number`. Negative numbers have negative indices."""
    return shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return a mask with only the bit for `number` set."""
    return _shifted(1, number)


def count_bits_below(word: Column, number: Column) -> Column:
    """Count the set bits in `word` below the bit for `number`."""
    return bit_count(word.bitwiseAND(bitwise_not(_shifted(-1, number))))


def _shifted(bits: int, number: Column) -> Column:
    bit_offset = number.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(bits).cast("bigint"), bit_offset)
