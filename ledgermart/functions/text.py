"""Text cleaning and whole-word matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

# Unicode whitespace, plus the four ASCII separator characters treated as whitespace.
_SPACE = r"[\s\x1c-\x1f]"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NEVER_MATCH = "(?!)"


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the ends. Nulls are preserved."""
    value = _to_column(text)
    # Fast path: most text is single-spaced printable ASCII, and checking is cheaper than replacing.
    is_clean = ~value.contains("  ") & value.rlike(r"\A[ -~]*\z")
    return trim(
        when(is_clean, value).otherwise(regexp_replace(value, f"(?U){_SPACE}+", " "))
    )


def squeeze_upper(text: Column | str) -> Column:
    """Normalize whitespace and convert to uppercase, for comparing codes and descriptions."""
    return upper(squeeze(text))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace of any kind, preserving internal whitespace."""
    value = _to_column(text)
    starts_clean, ends_clean = (
        substring(value, pos, 1).between("!", "~") for pos in (1, -1)
    )
    pattern = rf"(?U)\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z"
    return when(starts_clean & ends_clean, value).otherwise(
        regexp_replace(value, pattern, "")
    )


def has_outer_space(text: Column) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return concat(substring(text, 1, 1), substring(text, -1, 1)).rlike(f"(?U){_SPACE}")


def has_repeated_space(text: Column) -> Column:
    """Return whether the text contains consecutive whitespace characters."""
    return text.rlike(f"(?U){_SPACE}{_SPACE}")


def whole_words_pattern(phrases: Iterable[str | None]) -> str:
    """Build a regex matching any phrase literally, with no adjacent letter, digit or underscore.

    Longer phrases are tried first. Null and empty phrases never match.
    """
    sorted_phrases = sorted(
        {phrase for phrase in phrases if phrase}, key=lambda text: (-len(text), text)
    )
    if not sorted_phrases:
        return _NEVER_MATCH
    alternation = "|".join(_escape_regex(phrase) for phrase in sorted_phrases)
    return f"(?<!{_WORD_CHARACTER})(?:{alternation})(?!{_WORD_CHARACTER})"


def words(text: Column | str) -> Column:
    """Tokenize the text into runs of letters, digits and underscores."""
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _escape_regex(phrase: str) -> str:
    return "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in phrase
    )
