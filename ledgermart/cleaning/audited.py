"""Builds the audited layer, the source for every mart.

It is built in two steps. *Cleaned* lines are non-quarantined, deduplicated, normalized and have
their final line type, which is all that most reports need. The *audited* layer adds each line's
record ID and canonical product name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from ledgermart.cleaning.cancellations import (
    MATCH_KEY,
    leg_counts,
    match_partition_keys,
    relabel_cancelled,
    with_match_key,
)
from ledgermart.cleaning.classify import RULE_FLAGS, classify, with_rule_flags
from ledgermart.cleaning.duplicates import (
    DUPLICATE_FLAGS,
    with_business_duplicate_flag,
    deduplicate_groups,
)
from ledgermart.cleaning.names import (
    CODE,
    NAME,
    apply_canonical_names,
    stage_product_profiles,
)
from ledgermart.cleaning.normalize import (
    NORMALIZED_COLUMNS,
    with_clean_code,
    with_clean_values,
)
from ledgermart.cleaning.quarantine import kept
from ledgermart.functions.money import MAX_AMOUNT
from ledgermart.operators.numbering import (
    POSITION_COLUMNS,
    build_rank_index,
    with_position,
    with_rank,
    with_rank_by_position,
)
from ledgermart.operators.sieve import with_bloom_match
from ledgermart.operators.sizing import fits_broadcast, size_tasks_for_sort
from ledgermart.operators.skew import (
    SkewAwareGroups,
    Transform,
    find_duplicate_hashes,
    short_hash,
)
from ledgermart.operators.staging import stage
from ledgermart.parallel import run_concurrently
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import BUSINESS_KEY, RAW_COLUMNS, ROW_ID
from ledgermart.session import overriding

RECORD_ID = "raw_record_id"

# The sum of two larger quantities could overflow a long.
MAX_QUANTITY = 2**62 - 1

# Applying all rules in one pass generates a method too large for the JVM to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_TYPE_COLUMNS = ("line_type", "is_service_line")
_INPUT_COLUMNS = (ROW_ID, *RAW_COLUMNS)
_OUTCOME_COLUMNS = (*_INPUT_COLUMNS, CODE, *DUPLICATE_FLAGS, *_TYPE_COLUMNS)
_DERIVED_COLUMNS = (*NORMALIZED_COLUMNS, *DUPLICATE_FLAGS, *RULE_FLAGS, *_TYPE_COLUMNS)
CLEANED_COLUMNS = (ROW_ID, *RAW_COLUMNS, *_DERIVED_COLUMNS)
AUDITED_COLUMNS = (ROW_ID, *RAW_COLUMNS, RECORD_ID, *_DERIVED_COLUMNS, NAME)


class Audit(NamedTuple):
    """The audited lines and the staged product profiles that supply their product names."""

    lines: DataFrame
    products: DataFrame


def settle(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantine, deduplicate, classify, match cancellations and normalize, in one shuffle.

    Duplicates share a match key, so deduplication and matching use the same partitioning. Only raw
    columns are shuffled, with each invoice's lines adjacent so they compress well. Deduplication
    runs first because a duplicate sale would unbalance its cancellation group. Only a non-default
    business key requires a second shuffle, limited to candidate duplicates.
    """
    partitioned = SkewAwareGroups.of(
        kept(raw), MATCH_KEY, placed_by=match_partition_keys()
    )
    deduplicated = deduplicate_groups(partitioned.transform(_prepare_for_matching))
    counted = deduplicated.transform(partial(classify, rules=rules)).totalled(
        leg_counts()
    )
    cleaned = counted.transform(relabel_cancelled).rows()
    if set(rules.business_key) != set(BUSINESS_KEY):
        cleaned = with_business_duplicate_flag(
            stage(cleaned, compact=True), rules.business_key
        )
    return with_clean_values(cleaned, rules)


def stage_cleaning_outcomes(
    raw: DataFrame,
    columns: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    also: Transform | None = None,
) -> DataFrame:
    """Clean a materialized export and stage a subset of `CLEANED_COLUMNS`, with minimal shuffling.

    A line with a unique match key cannot duplicate or cancel another, so it needs no shuffle. A
    Bloom filter of duplicate key hashes flags candidate lines, and only those go through `settle`.
    `also` adds columns to the classified lines before any are shuffled or dropped. An export small
    enough to broadcast goes through `settle` in full, and `also` is not applied.
    """
    if fits_broadcast(raw):
        return stage(settle(raw, rules).select(*columns), compact=True)
    keyed = _prepare_for_matching(kept(raw))
    key_cols = [*match_partition_keys(), *MATCH_KEY]
    flagged = with_bloom_match(
        keyed,
        short_hash(key_cols),
        stage(find_duplicate_hashes(keyed, key_cols)),
        "_meets",
    )
    classified = classify(flagged, rules).withColumns(
        dict.fromkeys(DUPLICATE_FLAGS, lit(False))
    )
    is_candidate = col("_meets")
    input_only_cols = [name for name in _INPUT_COLUMNS if name not in columns]
    normalized = with_clean_values(classified, rules).select(
        *columns, *input_only_cols, is_candidate
    )
    lines = also(normalized) if also else normalized
    extra_cols = [name for name in lines.columns if name not in normalized.columns]
    with size_tasks_for_sort(raw.sparkSession), overriding(
        raw.sparkSession, _CODEGEN_CONF
    ):
        candidate_only_values = {
            name: when(is_candidate, col(name)) for name in input_only_cols
        }
        staged = stage(lines.withColumns(candidate_only_values), compact=True)
        candidates = settle(
            staged.where(is_candidate).select(*_INPUT_COLUMNS, *extra_cols), rules
        )
        candidates = stage(candidates.select(*columns, *extra_cols), compact=True)
    cleaned = (
        staged.where(~is_candidate).select(*candidates.columns).unionByName(candidates)
    )
    if (
        set(rules.business_key) == set(BUSINESS_KEY)
        or "is_business_duplicate" not in columns
    ):
        return cleaned
    # A custom business key can span match groups. Its columns must be among those staged.
    return stage(
        with_business_duplicate_flag(cleaned, rules.business_key), compact=True
    )


def stage_cleaned_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `CLEANED_COLUMNS` backed by a staged table, for callers that scan them repeatedly.

    Only the cleaning outcomes are staged, plus the positions used to assign record IDs for a large
    export. The other columns are derived per row and computed only when a caller selects them.
    """
    staged = stage_cleaning_outcomes(
        raw, _OUTCOME_COLUMNS, rules, partial(with_position, id_column=ROW_ID)
    )
    return _with_derived_columns(staged, rules).select(
        *CLEANED_COLUMNS, *_get_position_columns(staged)
    )


def build_record_index(raw: DataFrame) -> DataFrame:
    """Build an index numbering non-quarantined lines from 1 in file order, before deduplication."""
    return build_rank_index(kept(raw), ROW_ID)


def with_record_ids(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Add record IDs to the remaining lines using an index from `build_record_index`."""
    return with_rank(lines, index, ROW_ID, RECORD_ID)


def build_audited_lines(
    cleaned: DataFrame,
    products: DataFrame,
    index: DataFrame,
    rules: Rules = DEFAULT_RULES,
    misnamed: DataFrame | None = None,
) -> DataFrame:
    """Build the `AUDITED_COLUMNS` from the output of `stage_cleaned_lines`.

    Only staged columns pass through the joins.
    """
    staged = cleaned.select(*_OUTCOME_COLUMNS, *_get_position_columns(cleaned))
    with_names = apply_canonical_names(staged, products, misnamed)
    if _get_position_columns(cleaned):
        with_ids = with_rank_by_position(with_names, staged, index, ROW_ID, RECORD_ID)
    else:
        with_ids = with_record_ids(with_names, index)
    return _with_derived_columns(with_ids, rules).select(*AUDITED_COLUMNS)


def audit(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> Audit:
    """Build the audited layer. Cleaned lines are staged because product naming reads them twice."""
    cleaned = stage_cleaned_lines(raw, rules)
    (products, misnamed), index = run_concurrently(
        raw.sparkSession,
        lambda: stage_product_profiles(cleaned, rules),
        lambda: build_record_index(raw),
    )
    return Audit(
        build_audited_lines(cleaned, products, index, rules, misnamed), products
    )


def _get_position_columns(lines: DataFrame) -> list[str]:
    return [name for name in POSITION_COLUMNS if name in lines.columns]


def _prepare_for_matching(lines: DataFrame) -> DataFrame:
    return _validate_numeric_limits(with_match_key(with_clean_code(lines)))


def _with_derived_columns(outcomes: DataFrame, rules: Rules) -> DataFrame:
    return with_rule_flags(with_clean_values(outcomes, rules), rules)


def _validate_numeric_limits(keyed: DataFrame) -> DataFrame:
    """Fail on a quantity or amount that could overflow a sum, while its row ID is available."""
    amount = col("abs_amount")
    exceeds_limit = (amount >= MAX_AMOUNT) | ~col("quantity").between(
        -MAX_QUANTITY, MAX_QUANTITY
    )
    error_message = (
        f"The quantity or amount of {ROW_ID} %s is too large; correct or quarantine it"
    )
    error_expr = raise_error(format_string(error_message, col(ROW_ID).cast("string")))
    return keyed.withColumn(
        "abs_amount", when(exceeds_limit, error_expr).otherwise(amount)
    )
