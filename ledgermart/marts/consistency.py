"""Cross-table consistency checks to run on the published marts before dashboards use them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermart.cleaning.names import CODE
from ledgermart.functions.money import to_micros
from ledgermart.marts.facts import LINE_FACTS, RETURNS_FACT, SALES_FACT
from ledgermart.marts.integrity import DIMENSION_KEYS
from ledgermart.marts.products import CATEGORY
from ledgermart.marts.summaries import DAILY_KEY
from ledgermart.operators.reshape import count_rows_by_table, union_all


def violations(marts: Mapping[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Return the violating keys by table and check. All are empty if the marts are consistent."""
    lines = union_all(marts[fact] for fact in LINE_FACTS).withColumn(
        "date", col("invoice_date")
    )
    daily = marts["fact_daily_summary"]
    metrics = marts["dim_category_metrics"]
    group_columns = [name for name in DAILY_KEY if name != CATEGORY]

    results = {}
    for name, key in DIMENSION_KEYS.items():
        fact_keys = lines.select(key).dropna().distinct()
        results[name, "repeated_keys"] = _find_duplicate_keys(marts[name], [key])
        results[name, "missing_keys"] = fact_keys.join(marts[name], key, "left_anti")
    results["dim_product", "line_counts_differ"] = _find_mismatched_totals(
        [CODE],
        marts["dim_product"],
        "source_row_count",
        lines.withColumn("one", lit(1)),
        "one",
    )
    results["fact_daily_summary", "repeated_keys"] = _find_duplicate_keys(
        daily, DAILY_KEY
    )
    results["fact_daily_summary", "sales_differ"] = _find_mismatched_totals(
        group_columns, daily, "sales_amount", marts[SALES_FACT], "line_amount"
    )
    refunds = marts[RETURNS_FACT].withColumn("refund", -col("line_amount"))
    results["fact_daily_summary", "returns_differ"] = _find_mismatched_totals(
        group_columns, daily, "returns_amount_abs", refunds, "refund"
    )
    results["dim_category_metrics", "sales_differ"] = _find_mismatched_totals(
        [CATEGORY], metrics, "category_revenue_total", daily, "sales_amount"
    )
    return results


def build_consistency_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and check, with the number of violating keys."""
    counts = count_rows_by_table(["table_name", "check_name"], violations(marts))
    return counts.withColumnRenamed("row_count", "violations")


def _find_duplicate_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    return table.groupBy(*key).count().where(col("count") > 1)


def _find_mismatched_totals(
    key: Sequence[str],
    summary: DataFrame,
    summary_column: str,
    detail: DataFrame,
    detail_column: str,
) -> DataFrame:
    """Return the keys whose totals differ between the summary and detail tables."""
    entries = summary.select(
        *key, to_micros(col(summary_column)).alias("entry")
    ).unionByName(detail.select(*key, (-to_micros(col(detail_column))).alias("entry")))
    return entries.groupBy(*key).agg(F.sum("entry").alias("gap")).where(col("gap") != 0)
