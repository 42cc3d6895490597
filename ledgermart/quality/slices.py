"""Select slices of raw lines for review. Slices may overlap, and rows are returned unmodified."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, upper, when, xxhash64

from ledgermart.cleaning.classify import is_service_code
from ledgermart.cleaning.duplicates import repeated_rows, split_duplicate_candidates
from ledgermart.functions.counting import null_as_false
from ledgermart.functions.text import strip
from ledgermart.operators.reshape import explode_labelled_rows, union_all
from ledgermart.operators.staging import stage
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import FLAG, ROW_ID

# Hash buckets per requested row; enough to make collisions among a slice's first rows rare.
_BUCKETS_PER_ROW = 16


def build_slice_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Build the row-level filter conditions, keyed by slice name.

    They apply to the raw export: invoice numbers are not trimmed and codes keep inner spaces.
    """
    code = upper(strip("stock_code"))
    return {
        "return_candidates": (col("quantity") < 0)
        | has_invoice_prefix(rules.credit_note_prefix),
        "bad_debt_candidates": (
            (col("price") < 0)
            | has_invoice_prefix(rules.bad_debt_prefix)
            | code.isin(*rules.bad_debt_codes)
        ),
        "service_code_candidates": is_service_code(code, rules),
        "zero_price_rows": col("price") == 0,
        "anonymous_transactions": col("customer_id").isNull(),
        "missing_description_rows": col("description").isNull(),
    }


def has_invoice_prefix(prefix: str) -> Column:
    """Check whether the uppercased, untrimmed invoice number starts with `prefix`."""
    return upper("invoice").startswith(prefix)


def extract_row_slices(
    raw: DataFrame, conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Return the rows matching each highly selective condition, scanning the export once."""
    matching_rows = stage(raw.where(reduce(operator.or_, conditions.values())))
    return {
        name: matching_rows.where(condition) for name, condition in conditions.items()
    }


def extreme_rows(raw: DataFrame, top: int = 20) -> DataFrame:
    """Return the `top` lines by absolute quantity and the `top` lines by absolute price."""
    projected_df = raw.drop("invoice_date", FLAG)
    magnitudes = {
        "quantity": F.abs(col("quantity").cast("decimal(19)")),
        "price": F.abs("price"),
    }

    def get_top_rows(name: str, magnitude: Column) -> DataFrame:
        # A sort with a limit lets each task keep only its top N rows in memory.
        top_rows = (
            projected_df.where(col(name).isNotNull())
            .orderBy(magnitude.desc(), ROW_ID)
            .limit(top)
        )
        return _first_rows(
            top_rows, "extreme_metric", {name: lit(True)}, {name: top}, magnitude.desc()
        )

    return union_all(
        get_top_rows(name, magnitude) for name, magnitude in magnitudes.items()
    )


def build_previews(
    raw: DataFrame, sizes: Mapping[str, int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first lines of the export (as "raw") and each slice in `sizes`, in file order."""
    match_all = lit(True)
    candidates = stage(
        split_duplicate_candidates(raw, rules.business_key).candidates, compact=True
    )
    # Exact duplicates are a subset of business duplicates, so only those rows need checking.
    business_duplicates = stage(repeated_rows(candidates, rules.business_key))
    sources = [
        (raw, {"raw": match_all, **build_slice_conditions(rules)}),
        (business_duplicates, {"business_duplicate_rows": match_all}),
        (stage(repeated_rows(business_duplicates)), {"duplicate_rows": match_all}),
    ]
    return union_all(
        _first_rows(
            rows,
            "slice_name",
            _narrow_to_first_rows(rows, conditions, max(sizes.values())),
            sizes,
        )
        for rows, conditions in sources
    )


def _narrow_to_first_rows(
    rows: DataFrame, tests: Mapping[str, Column], limit: int
) -> dict[str, Column]:
    """Add a row ID upper bound to each condition, preserving its first `limit` matches.

    Rows are hashed into buckets. Once `limit` buckets contain a match at or below a given ID, no
    later row can be among the first matches, so later rows do not need to be sorted.
    """
    row_id = col(ROW_ID)
    bucket_id = pmod(xxhash64(row_id), lit(_BUCKETS_PER_ROW * max(limit, 1)))
    min_id_exprs = (
        F.min(when(condition, row_id)).alias(name) for name, condition in tests.items()
    )
    buckets = rows.groupBy(bucket_id).agg(*min_id_exprs).collect()

    def add_upper_bound(name: str, condition: Column) -> Column:
        min_ids = sorted(bucket[name] for bucket in buckets if bucket[name] is not None)
        return (
            condition & ~null_as_false(row_id > min_ids[limit])
            if len(min_ids) > limit
            else condition
        )

    return {name: add_upper_bound(name, condition) for name, condition in tests.items()}


def _first_rows(
    rows: DataFrame,
    label: str,
    tests: Mapping[str, Column],
    sizes: Mapping[str, int],
    *order: Column,
) -> DataFrame:
    """Return the first rows matching each condition in a single scan.

    All matching rows are sorted, so the conditions should match few rows.
    """
    entries = {
        name: [condition, lit(sizes.get(name, 0))] for name, condition in tests.items()
    }
    ordinal = row_number().over(Window.partitionBy(label).orderBy(*order, ROW_ID))
    return (
        rows.select("*", explode_labelled_rows(label, ["_passes", "_size"], entries))
        .where("_passes")
        .withColumn("ordinal", ordinal)
        .where(
            (col("ordinal") <= max(sizes.values())) & (col("ordinal") <= col("_size"))
        )
        .select(label, "ordinal", *rows.columns)
    )
