"""Sort order for small reporting tables. Line-level tables are left unsorted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

# Sort keys by table. A leading minus means descending, and nulls always sort last.
SORT_KEYS = {
    "fact_daily_summary": (
        "invoice_date",
        "country_name",
        "channel",
        "product_category",
    ),
    "dim_product": ("stock_code_norm",),
    "dim_country": ("country_name",),
    "dim_category_metrics": ("product_category",),
    "raw_missingness": ("-missing_count", "column_name"),
    "stock_description_issues": ("issue_type", "-variant_count", "entity"),
    "country_normalization": ("country_norm", "country_raw"),
    "extreme_rows": ("-extreme_metric", "ordinal"),
    "line_type_summary": ("-row_count", "line_type"),
}


def sort_for_output(df: DataFrame, table_name: str) -> DataFrame:
    """Sort by the table's `SORT_KEYS`, or return `df` unchanged if it has none."""
    sort_columns = [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in SORT_KEYS.get(table_name, ())
    ]
    return df.orderBy(*sort_columns) if sort_columns else df
