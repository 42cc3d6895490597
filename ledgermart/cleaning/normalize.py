"""Normalize key and text columns and compute line amounts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    raise_error,
    try_element_at,
    upper,
    when,
)

from ledgermart.functions.text import squeeze, squeeze_upper
from ledgermart.rules import DEFAULT_RULES, Rules

NORMALIZED_COLUMNS = (
    "stock_code_norm",
    "description_norm",
    "country_norm",
    "channel_norm",
    "customer_id_norm",
    "line_amount",
    "is_description_placeholder",
)


def normalize(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the `NORMALIZED_COLUMNS` alongside the raw columns. Rows are processed independently."""
    return with_clean_values(with_clean_code(lines), rules)


def with_clean_code(lines: DataFrame) -> DataFrame:
    """Add `stock_code_norm`, the only normalized column needed for classification and matching."""
    return lines.withColumn("stock_code_norm", squeeze_upper("stock_code"))


def with_clean_description(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `description_norm` and flag values that are null, empty or exactly an operator note."""
    is_placeholder = coalesce("description_norm", lit("")).isin(
        "", *rules.operator_notes
    )
    cleaned = lines.withColumn("description_norm", squeeze_upper("description"))
    return cleaned.withColumn("is_description_placeholder", is_placeholder)


def with_clean_values(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all normalized columns except `stock_code_norm`."""
    cleaned = with_clean_description(lines, rules).withColumn(
        "country_norm", squeeze("country")
    )
    return cleaned.withColumns(
        {
            "country_norm": resolve_alias(col("country_norm"), rules),
            "channel_norm": coalesce(
                lower(squeeze("channel")), lit(rules.unknown_channel)
            ),
            "customer_id_norm": normalize_customer_id(col("customer_id"), rules),
            "line_amount": line_amount(),
        }
    )


def line_amount() -> Column:
    """Return quantity times price, signed and unrounded."""
    return col("quantity") * col("price")


def resolve_alias(country: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a country alias to its canonical name, ignoring case. Other values are unchanged."""
    if not rules.country_aliases:
        return country
    aliases = create_map(*map(lit, chain.from_iterable(rules.country_aliases.items())))
    return coalesce(try_element_at(aliases, upper(country)), country)


def normalize_customer_id(customer_id: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Format the customer ID as an integer string, or use the anonymous label if it is null.

    A non-integer ID fails the job, since truncating it would merge distinct customers.
    """
    integer_id = customer_id.try_cast("bigint")
    error_msg = concat(
        lit("customer_id is not a whole number: "), customer_id.cast("string")
    )
    return (
        when(customer_id.isNull(), rules.anonymous_customer)
        .when(integer_id == customer_id, integer_id.cast("string"))
        .otherwise(raise_error(error_msg))
    )
