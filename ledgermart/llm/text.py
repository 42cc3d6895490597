"""Column expressions for text processing. None requires a shuffle; null text is treated as empty."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# In Java regex, this matches any run without a space, tab, line feed, vertical tab, form feed or CR.
WORD = r"\S+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Matched in order, most common first. Unmatched characters fall into a final "other" class.
CHARACTER_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\s\p{Z}]",
    "punctuation": r"""[.,;:!?'"¡¿…、。，\p{Pd}\p{Pi}\p{Pf}()]""",
    "upper": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside array functions or pushed-down filters,
    so an expensive expression would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(null_as_empty(text), lit(WORD), 0)


def indices(count: Column) -> Column:
    """Return an array from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingles(words: Column, length: int) -> Column:
    """Return space-joined n-grams of `length` words, keeping duplicates. Bind `words` with `let`."""
    return transform(
        indices(size(words) - length + 1),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(length))
        ),
    )


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def symbol_count(text: Column) -> Column:
    """Count the characters that are markup or code symbols."""
    return F.length(regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def character_class_counts(text: Column) -> Column:
    """Return the character count for each of `CHARACTER_CLASSES`, followed by the "other" count.

    Each class is stripped before the next is matched, so only the first scans the full text.
    Plain spaces are stripped up front, which merges words into fewer, longer regex matches.
    """

    def count_by_class(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(F.length(remaining))
        return let(
            regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: concat(
                array(F.length(remaining) - F.length(stripped)),
                count_by_class(stripped, patterns[1:]),
            ),
        )

    def count_including_spaces(without_spaces: Column) -> Column:
        space_count = octet_length(text) - octet_length(without_spaces)
        space_index = list(CHARACTER_CLASSES).index("space")
        return transform(
            count_by_class(without_spaces, list(CHARACTER_CLASSES.values())),
            lambda count, index: count
            + when(index == space_index, space_count).otherwise(0),
        )

    return let(replace(text, lit(" ")), count_including_spaces)


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def value_counts(values: Column) -> Column:
    """Return a map from each distinct array element to its frequency."""

    def count_sorted(sorted_values: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            counts = transform(
                run_ends,
                lambda end, index: end - coalesce(get(run_ends, index - 1), lit(-1)),
            )
            return map_from_arrays(
                transform(run_ends, lambda end: sorted_values[end]), counts
            )

        def is_run_end(index: Column) -> Column:
            return ~sorted_values[index].eqNullSafe(get(sorted_values, index + 1))

        return let(F.filter(indices(size(sorted_values)), is_run_end), build_count_map)

    return let(sort_array(values), count_sorted)


def repeated_word_count(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Bind `words` with `let`.

    Most texts have no duplicate n-gram hashes. For the rest, each hash and start index is packed
    into one integer. Sorting these finds the candidates, and only those are compared as strings.
    """

    def unpack_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        ngram = array_join(F.slice(words, start + 1, ngram_size), " ")
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(ngram_size))

        return total(transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(hashes, lambda value, start: shiftleft(value, 32) + start)
        candidates = _filter_duplicate_prefixes(
            packed, lambda value: shiftright(value, 32)
        )
        duplicates = _filter_duplicate_prefixes(
            transform(candidates, unpack_ngram), lambda entry: entry["words"]
        )
        has_duplicate_hash = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hash,
            let(sort_array(duplicates["start"]), count_covered_words),
        ).otherwise(0)

    starts = indices(size(words) - ngram_size + 1)
    ngram_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, ngram_size))
    )
    return let(ngram_hashes, count_from_hashes).cast("long")


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the values that share a prefix with another. The prefix must be the leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, index: Column) -> Column:
            before, after = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return get_prefix(value).isin(before, after)

        return F.filter(sorted_values, has_duplicate_prefix)

    return let(sort_array(values), filter_sorted)
