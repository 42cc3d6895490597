"""Readers for input tables stored as NAME.parquet in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from ledgermart import files
from ledgermart.errors import MissingColumnError
from ledgermart.functions.money import finite_or_null
from ledgermart.schema import (
    DELIVERY_TYPES,
    EXPORT_TYPES,
    FLAG,
    RAW_COLUMNS,
    ROW_ID,
    WORKBOOK_TYPES,
)

TABLE_TYPES = {
    "invoice_lines": EXPORT_TYPES,
    "delivered_lines": DELIVERY_TYPES,
    "sheet_rows": {ROW_ID: "bigint", **dict.fromkeys(RAW_COLUMNS, "string")},
    "workbook_files": WORKBOOK_TYPES,
    "category_rules": {
        "product_category": "string",
        "priority": "bigint",
        "keywords": "array<string>",
    },
    "country_regions": {"country_name": "string", "region_name": "string"},
}

_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, prefilter: Column | None = None
) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    Conforming (see `conform_to_schema`) blocks predicate pushdown on doubles. `prefilter` applies
    to the stored values, so it can be pushed down, but it may match more rows than needed.
    """
    raw_df = spark.read.parquet(
        files.find_first_existing_path(spark, [table_path(data_dir, table_name)])
    )
    columns = _declared_columns(raw_df, TABLE_TYPES[table_name])
    return (raw_df if prefilter is None else raw_df.where(prefilter)).select(*columns)


def read_export(
    spark: SparkSession, data_dir: str, prefilter: Column | None = None
) -> DataFrame:
    """Read the main export of raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines", prefilter)


def read_identified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines with a customer ID. Anonymous lines cannot duplicate or cancel them."""
    has_customer = col("customer_id").isNotNull()
    return read_export(spark, data_dir, has_customer).where(has_customer)


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Select and cast the declared columns, failing fast if one is missing.

    Only the quarantine flag is optional: if absent, no line is flagged. NaN and infinity become
    null. Lossy numeric casts, such as a quantity of 1.5 to bigint, fail when evaluated.
    """
    return df.select(*_declared_columns(df, column_types))


def _declared_columns(df: DataFrame, column_types: Mapping[str, str]) -> list[Column]:
    source_types = dict(df.dtypes)
    missing_columns = [
        name for name in column_types if name not in source_types and name != FLAG
    ]
    if missing_columns:
        raise MissingColumnError(
            f"The input lacks the columns: {', '.join(missing_columns)}"
        )

    def cast_column(name: str, dtype: str) -> Column:
        source_col = col(name) if name in source_types else lit(None)
        typed_col = source_col.cast(dtype)
        if _may_lose_precision(source_types.get(name, dtype), dtype):
            source_decimal = source_col.cast("string").try_cast(_EXACT_DECIMAL_TYPE)
            error_message = concat(
                lit(f"Column {name} must hold {dtype} values, not "), source_col
            )
            is_lossy = source_decimal != typed_col.cast("string").try_cast(
                _EXACT_DECIMAL_TYPE
            )
            typed_col = when(is_lossy, raise_error(error_message)).otherwise(typed_col)
        return (finite_or_null(typed_col) if dtype == "double" else typed_col).alias(
            name
        )

    return [cast_column(name, dtype) for name, dtype in column_types.items()]


def _may_lose_precision(source_type: str, target_type: str) -> bool:
    if target_type in ("int", "bigint"):
        return source_type not in (target_type, "void", "tinyint", "smallint", "int")
    return (source_type, target_type) == ("bigint", "double")
