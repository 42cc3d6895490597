"""Duplicate detection and removal. Raw values are compared as is, with null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, min_by, when

from ledgermart.functions.counting import null_as_false
from ledgermart.operators.sieve import BloomSplit, split_by_bloom_filter
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.operators.skew import (
    SkewAwareGroups,
    find_hot_keys,
    find_duplicate_hashes,
    short_hash,
    with_group_totals,
)
from ledgermart.operators.staging import stage
from ledgermart.schema import BUSINESS_KEY, FLAG, RAW_COLUMNS, ROW_ID

DUPLICATE_FLAGS = ("is_duplicate", "is_business_duplicate")

_FIRST_ROW_COLUMNS = {
    "_first_flagged": True,
    "_first_unflagged": False,
    "_first_unmarked": None,
}


def with_duplicate_flags(lines: DataFrame) -> DataFrame:
    """Flag each line that duplicates an earlier one, without dropping any rows.

    `is_duplicate` compares every raw column; `is_business_duplicate` ignores the quarantine flag.
    Both are computed from a single aggregation on the business key.
    """
    return _flag_duplicates(with_group_totals(lines, BUSINESS_KEY, _first_rows()))


def with_business_duplicate_flag(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set `is_business_duplicate` on staged lines: true if an earlier line has the same `key`."""
    candidates, unique_lines = split_duplicate_candidates(lines, key)
    grouped = with_group_totals(
        candidates, key, {"_first": F.min(ROW_ID)}, find_hot_keys(lines, key)
    )
    with_first_id = grouped.unionByName(unique_lines.withColumn("_first", col(ROW_ID)))
    is_duplicate = col(ROW_ID) > col("_first")
    return with_first_id.withColumn("is_business_duplicate", is_duplicate).drop(
        "_first"
    )


def first_copies(lines: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all raw columns, keeping the line with the lowest row ID.

    Partial aggregation shrinks large duplicate groups before the shuffle. `shared` lists extra
    columns that are equal across duplicates; all other columns come from the retained line.
    """
    keys = list(dict.fromkeys([*shared, *RAW_COLUMNS]))
    value_columns = [name for name in lines.columns if name not in (*keys, ROW_ID)]
    deduplicated = lines.groupBy(*keys).agg(
        F.min(ROW_ID).alias(ROW_ID),
        *(min_by(name, ROW_ID).alias(name) for name in value_columns),
    )
    return deduplicated.select(*lines.columns)


def split_duplicate_candidates(lines: DataFrame, key: Sequence[str]) -> BloomSplit:
    """Split staged lines into possible duplicates on `key` and lines known to be unique.

    Only key hashes are shuffled. If the input is small enough to broadcast, all are candidates.
    """
    if fits_broadcast(lines):
        return BloomSplit(lines, lines.limit(0))
    return split_by_bloom_filter(
        lines, short_hash(key), stage(find_duplicate_hashes(lines, key))
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate staged lines with `first_copies`, aggregating only the possible duplicates."""
    candidates, unique_lines = split_duplicate_candidates(lines, RAW_COLUMNS)
    groups = SkewAwareGroups.of(
        candidates, RAW_COLUMNS, find_hot_keys(lines, RAW_COLUMNS)
    )
    deduplicated = groups.transform(partial(first_copies, shared=groups.columns)).rows()
    # Grouping normalizes -0.0 to 0.0, so do the same for the lines that bypass it.
    normalized_zeros = {name: col(name) + 0.0 for name in ("price", "customer_id")}
    return deduplicated.unionByName(unique_lines.withColumns(normalized_zeros))


def deduplicate_groups(groups: SkewAwareGroups) -> SkewAwareGroups:
    """Drop exact duplicates from groups that contain all business duplicates of their lines.

    Non-skewed groups need no extra shuffle. Adds the `DUPLICATE_FLAGS` to the retained lines.
    """
    key_window = Window.partitionBy(*dict.fromkeys([*groups.columns, *BUSINESS_KEY]))

    def deduplicate(lines: DataFrame) -> DataFrame:
        first_row_ids = {
            name: agg.over(key_window) for name, agg in _first_rows().items()
        }
        return _flag_duplicates(lines.withColumns(first_row_ids)).where(
            ~col("is_duplicate")
        )

    return groups.transform_hot(partial(first_copies, shared=groups.columns)).transform(
        deduplicate
    )


def repeated_rows(lines: DataFrame, key: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Return every line whose `key` is duplicated, including the first occurrence."""
    with_counts = with_group_totals(lines, key, {"_copies": count("*")})
    return with_counts.where(col("_copies") > 1).drop("_copies")


def _first_rows() -> dict[str, Column]:
    """Build aggregates for the lowest row ID per quarantine flag value within a business key."""
    return {
        name: F.min(when(col(FLAG).eqNullSafe(flag), col(ROW_ID)))
        for name, flag in _FIRST_ROW_COLUMNS.items()
    }


def _flag_duplicates(lines: DataFrame) -> DataFrame:
    row_id = col(ROW_ID)
    flags = {
        "is_duplicate": ~null_as_false(row_id.isin(*map(col, _FIRST_ROW_COLUMNS))),
        "is_business_duplicate": row_id > least(*_FIRST_ROW_COLUMNS),
    }
    return lines.withColumns(flags).drop(*_FIRST_ROW_COLUMNS)
