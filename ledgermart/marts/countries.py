"""The country dimension and its referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from ledgermart.cleaning.normalize import resolve_alias
from ledgermart.errors import UnknownKeyError
from ledgermart.functions.text import squeeze
from ledgermart.operators.skew import lookup
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import OTHER

COUNTRY = "country_name"


def country_spellings(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map each distinct raw spelling (`country_raw`) to its normalized name (`country_norm`)."""
    spellings = lines.select(col("country").alias("country_raw")).distinct()
    return spellings.withColumn(
        "country_norm", resolve_alias(squeeze("country_raw"), rules)
    )


def build_country_dimension(
    lines: DataFrame, country_regions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `country_norm`, including null. Regions are joined on the exact name."""
    countries = lines.select(col("country_norm").alias(COUNTRY)).distinct()
    return countries.join(country_regions, COUNTRY, "left").select(
        COUNTRY,
        coalesce("region_name", lit(OTHER)).alias("region"),
        col(COUNTRY).eqNullSafe(rules.home_country).alias("is_uk"),
    )


def with_region(df: DataFrame, countries: DataFrame, spread_by: str) -> DataFrame:
    """Add `region` and `is_uk` by joining the country dimension on `country_name`.

    Evaluating `region` raises an error if a non-null country is missing from the dimension.
    """
    is_unknown = col("region").isNull() & col(COUNTRY).isNotNull()
    error = raise_error(concat(lit("Country missing from dim_country: "), COUNTRY))
    joined = lookup(df, countries, [COUNTRY], spread_by=spread_by)
    return joined.withColumn("region", when(is_unknown, error).otherwise(col("region")))


def require_known_countries(lines: DataFrame, countries: DataFrame) -> None:
    """Raise `UnknownKeyError` if a non-null `country_norm` is missing from the dimension."""
    line_countries = (
        lines.select(col("country_norm").alias(COUNTRY)).dropna().distinct()
    )
    raise_on_missing_countries(line_countries.join(countries, COUNTRY, "left_anti"))


def raise_on_missing_countries(missing: DataFrame) -> None:
    """Raise `UnknownKeyError` with the sorted country names if `missing` is not empty."""
    if names := sorted(row[COUNTRY] for row in missing.collect()):
        raise UnknownKeyError(f"Countries missing from dim_country: {names}")
