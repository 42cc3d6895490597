"""Detect licences using the Dice coefficient between passage and template word bigrams.

A notice is usually a small part of its document, so each sentence, line and paragraph is scored
separately, as is the full text. A long template can span those boundaries, so it is also compared
with word windows anchored wherever its first two or last two words occur.

For sets A and B, Dice is 2|A & B| / (|A| + |B|), so size bounds can prune templates without false
negatives. A template is a candidate only if the full text contains enough of its bigrams, which
lets most documents skip passage scoring. Each passage is then compared only with candidates of a
compatible size. The scan is a single column expression, with no shuffle and no Python UDF.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    col,
    concat,
    flatten,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ledgermart.errors import SettingError
from ledgermart.llm import text as T
from ledgermart.llm.licence_texts import standard_templates

MIN_DICE = 0.8

# Templates with fewer words must match a whole passage, or a passing mention would count.
LONG_TEMPLATE_THRESHOLD = 20

# Templates are embedded in the query plan, so their total size is limited.
MAX_TEMPLATE_BYTES = 2**20

_TEMPLATES_TYPE = (
    "array<struct<licence: string, bigrams: array<string>, words: int, "
    "opening: array<string>, closing: array<string>>>"
)

# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?|])\s+"


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    min_dice: float = MIN_DICE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, its best match (`licence`, `dice`, `passage`) and all `licences`.

    Templates are (licence, template text) pairs and default to `standard_templates()`. Rows with
    no match, including those with null or empty text, get nulls and an empty `licences` array.
    """
    matches = col("matches")
    matches_df = docs_df.select(
        key, licence_matches(text, templates, min_dice).alias("matches")
    )
    best_match = (
        get(matches, 0)[name].alias(name) for name in ("licence", "dice", "passage")
    )
    all_licences = sort_array(array_distinct(matches["licence"]))
    return matches_df.select(key, *best_match, all_licences.alias("licences"))


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read one template per UTF-8 file in a folder, e.g. `GPL-3.0.txt` for licence GPL-3.0."""
    files_df = spark.read.format("binaryFile").load(folder)
    _validate_template_size(files_df.agg(F.sum("length")).first()[0] or 0)
    licence = regexp_extract("path", r"([^/]+?)(\.txt)?$", 1)
    return sorted(
        map(tuple, files_df.select(licence, col("content").cast("string")).collect())
    )


def licence_matches(
    text: Column | str,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return the closest `licence` and its `dice` for each `passage` scoring at least `min_dice`.

    Matches are sorted best first, with ties broken alphabetically by licence. Matching ignores
    case, punctuation, line breaks and the "licence"/"license" spelling. A passage found by window
    matching is returned as its normalised words.
    """
    if not 0 < min_dice <= 1:
        raise SettingError("min_dice must lie in (0, 1]")
    templates = standard_templates() if templates is None else templates
    _validate_template_size(
        sum(len(template_text.encode()) for _, template_text in templates)
    )
    entries = [
        _build_template_entry(licence, template_text)
        for licence, template_text in templates
    ]
    template_array = from_json(lit(json.dumps(entries)), _TEMPLATES_TYPE)
    vocabulary = sorted({bigram for entry in entries for bigram in entry["bigrams"]})
    full_text = T.null_as_empty(text)

    def find_candidates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            # Upper bound: the best possible passage contains only the shared bigrams.
            def meets_threshold(shared: Column) -> Column:
                return _dice(shared, shared, F.size(template["bigrams"])) >= min_dice

            shared = F.size(array_intersect(template["bigrams"], doc_bigrams))
            return meets_threshold(F.size(doc_bigrams)) & T.let(shared, meets_threshold)

        return F.filter(template_array, is_candidate)

    def find_matches(candidates: Column) -> Column:
        parts = (
            split(full_text, sep) for sep in (_SENTENCE_BREAK, "\n", _PARAGRAPH_BREAK)
        )
        windows = T.let(
            _words(full_text),
            lambda words: _matching_windows(words, candidates, min_dice),
        )
        passages = array_distinct(concat(*parts, array(full_text), windows))
        scored = transform(
            when(F.size(candidates) > 0, passages).otherwise(array()),
            lambda passage: _best_match(passage, candidates, min_dice),
        )
        matches = sort_array(F.filter(scored, lambda match: -match["dice"] >= min_dice))
        return transform(matches, lambda match: match.withField("dice", -match["dice"]))

    known_bigrams = F.filter(
        _bigrams(full_text), lambda bigram: bigram.isin(vocabulary)
    )
    return T.let(T.let(array_distinct(known_bigrams), find_candidates), find_matches)


def _matching_windows(words: Column, candidates: Column, min_dice: float) -> Column:
    """Return windows that match a long template and share its length and first or last bigram."""

    def find_windows(template: Column) -> Column:
        length = template["words"]
        template_bigrams = template["bigrams"]

        def get_window(start: Column) -> Column:
            return F.slice(words, start + 1, length)

        def meets_threshold(bigrams: Column) -> Column:
            shared = F.size(array_intersect(bigrams, template_bigrams))
            return _dice(shared, F.size(bigrams), F.size(template_bigrams)) >= min_dice

        def matches_at(start: Column) -> Column:
            prefix_matches = F.slice(words, start + 1, 2) == template["opening"]
            suffix_matches = (
                F.slice(words, start + length - 1, 2) == template["closing"]
            )
            bigrams = T.let(
                get_window(start), lambda window: array_distinct(T.shingles(window, 2))
            )
            return (prefix_matches | suffix_matches) & T.let(bigrams, meets_threshold)

        starts = F.filter(T.indices(F.size(words) - length + 1), matches_at)
        return transform(starts, lambda start: array_join(get_window(start), " "))

    long_templates = F.filter(
        candidates, lambda template: template["words"] >= LONG_TEMPLATE_THRESHOLD
    )
    return flatten(transform(long_templates, find_windows))


def _best_match(passage: Column, candidates: Column, min_dice: float) -> Column:
    """Return the passage's best match, with `dice` negated so the highest score sorts first."""

    def select_best(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def has_compatible_size(template: Column) -> Column:
            template_size = F.size(template["bigrams"])
            return _dice(least(size, template_size), size, template_size) >= min_dice

        def score_template(template: Column) -> Column:
            shared = F.size(array_intersect(bigrams, template["bigrams"]))
            negated_dice = -_dice(shared, size, F.size(template["bigrams"]))
            licence = template["licence"].alias("licence")
            return struct(negated_dice.alias("dice"), licence, passage.alias("passage"))

        return array_min(
            transform(F.filter(candidates, has_compatible_size), score_template)
        )

    return T.let(array_distinct(_bigrams(passage)), select_best)


def _dice(shared: Column, size: Column, other_size: Column) -> Column:
    return try_divide(2 * shared, size + other_size)


def _words(passage: Column) -> Column:
    normalised = replace(lower(passage), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(passage: Column) -> Column:
    return T.let(_words(passage), lambda words: T.shingles(words, 2))


def _build_template_entry(licence: str, template_text: str) -> dict[str, object]:
    """Build a `_TEMPLATES_TYPE` entry, normalising the text the same way as `_words`."""
    words = re.findall(r"[^\W_]+", template_text.lower().replace("licenc", "licens"))
    return {
        "licence": licence,
        "bigrams": sorted({" ".join(pair) for pair in pairwise(words)}),
        "words": len(words),
        "opening": words[:2],
        "closing": words[-2:],
    }


def _validate_template_size(template_bytes: int) -> None:
    if template_bytes > MAX_TEMPLATE_BYTES:
        raise SettingError(
            f"One scan takes at most {MAX_TEMPLATE_BYTES} bytes of templates"
        )
