"""Fuzzy hashing with the perfect binary Golay code [23, 12, 7] (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and within distance 4 of
either one or six. Two words that differ in at most two bits always share one of those codewords,
so the codewords' 12-bit indices serve as join keys that tolerate two bit errors.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, from_json, lit, shiftright, transform

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
_LIST_RADIUS = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def nearby_codewords(word: Column) -> Column:
    """Return the indices of codewords within four bits of a 23-bit word, by syndrome decoding."""
    syndrome = sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(_parity_masks())
    )
    corrections = from_json(lit(json.dumps(_index_corrections())), "array<array<int>>")
    raw_index = shiftright(word, _CHECK_BITS)
    return transform(
        corrections[syndrome], lambda flip_mask: raw_index.bitwiseXOR(flip_mask)
    )


def _syndrome(word: int) -> int:
    """Return the remainder of dividing the word, as a polynomial, by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + _CHECK_BITS):
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _parity_masks() -> list[int]:
    """Return the rows of the parity-check matrix as bit masks, one per syndrome bit."""
    return [
        sum(
            1 << position
            for position in range(WORD_BITS)
            if _syndrome(1 << position) >> bit & 1
        )
        for bit in range(_CHECK_BITS)
    ]


@cache
def _index_corrections() -> list[list[int]]:
    """Map each syndrome to the index bits of its error patterns of up to four bits."""
    table = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(_LIST_RADIUS + 1):
        for positions in combinations(range(WORD_BITS), weight):
            error = sum(1 << position for position in positions)
            table[_syndrome(error)].append(error >> _CHECK_BITS)
    return table
