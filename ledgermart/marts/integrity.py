"""Referential integrity checks: find keys in new deliveries that are missing from the dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from ledgermart.cleaning.names import CODE
from ledgermart.cleaning.normalize import (
    normalize_customer_id,
    normalize,
    with_clean_code,
)
from ledgermart.cleaning.quarantine import kept
from ledgermart.functions.dates import invoice_day
from ledgermart.marts.calendar import build_date_dimension
from ledgermart.marts.countries import (
    COUNTRY,
    country_spellings,
    raise_on_missing_countries,
)
from ledgermart.marts.customers import CUSTOMER
from ledgermart.operators.reshape import explode_labelled_rows, union_all
from ledgermart.operators.skew import join_null_safe
from ledgermart.rules import DEFAULT_RULES, Rules

DIMENSION_KEYS = {
    "dim_country": COUNTRY,
    "dim_product": CODE,
    "dim_customer": CUSTOMER,
    "dim_date": "date",
}


def extract_dimension_keys(
    raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Extract each dimension's key column from a raw export without building the full dimension.

    Deduplication and cancellation matching never remove a key, so both are skipped.
    """
    lines = kept(raw)
    customer_ids = lines.select("customer_id").distinct()
    return {
        "dim_country": country_spellings(lines, rules).select(
            col("country_norm").alias(COUNTRY)
        ),
        "dim_product": with_clean_code(lines.select("stock_code").distinct()).select(
            CODE
        ),
        "dim_customer": customer_ids.select(
            normalize_customer_id(col("customer_id"), rules).alias(CUSTOMER)
        ),
        "dim_date": build_date_dimension(lines).select("date"),
    }


def missing_keys(
    deliveries: DataFrame,
    dimensions: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return one row per dimension and missing key, with its line count and first batch number.

    Quarantined lines, null keys and anonymous customer ids are not reported, and a retried line
    is counted once. If `strict` is set, a missing country raises `UnknownKeyError`.
    """
    key_expressions = {
        "dim_country": [col("country_norm")],
        "dim_product": [col(CODE)],
        "dim_customer": [when(col("customer_id").isNotNull(), col("customer_id_norm"))],
        "dim_date": [invoice_day().cast("string")],
    }
    delivery_keys = (
        normalize(kept(deliveries), rules)
        .select(
            "delivery_row",
            "batch_no",
            explode_labelled_rows("dimension", ["missing_key"], key_expressions),
        )
        .where(col("missing_key").isNotNull())
        .groupBy("dimension", "missing_key")
        .agg(
            count_distinct("delivery_row").alias("line_count"),
            F.min("batch_no").alias("first_batch_no"),
        )
    )
    existing_keys = union_all(
        dimensions[name].select(
            lit(name).alias("dimension"), col(key).cast("string").alias("missing_key")
        )
        for name, key in DIMENSION_KEYS.items()
    )
    # A regular join would push a null filter, and its cleaning expressions, below each `distinct`.
    missing = join_null_safe(
        delivery_keys, existing_keys, ["dimension", "missing_key"], "left_anti"
    )
    if strict:
        missing_countries = missing.where(col("dimension") == "dim_country")
        raise_on_missing_countries(
            missing_countries.select(col("missing_key").alias(COUNTRY))
        )
    return missing
