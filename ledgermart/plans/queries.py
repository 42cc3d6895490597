"""End-to-end jobs and their exports, exposed as queries over a data directory.

Each query writes under `output` and returns the data read back from there. If `output` is not
set, it writes to a scratch directory that exists for the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    from_json,
)

from ledgermart import files
from ledgermart.marts.consistency import build_consistency_report
from ledgermart.marts.facts import sort_partitions_by_product
from ledgermart.marts.products import read_categories
from ledgermart.marts.star import MART_NAMES, StarSchema
from ledgermart.operators.reshape import union_all
from ledgermart.operators.sizing import size_tasks_for_sort
from ledgermart.operators.staging import scratch_scope
from ledgermart.parallel import map_concurrently, run_concurrently
from ledgermart.plans.raw_audit import FINDINGS_TABLE, audit_export
from ledgermart.quality.bundle import (
    QA_TABLES,
    build_export_summary,
    publish_input_checks,
    publish_output_checks,
)
from ledgermart.rulebook import RuleBook
from ledgermart.sinks.layout import Layout
from ledgermart.sinks.sheets import export_sheets
from ledgermart.sources.tables import read_export, read_table, table_path


def raw_audit_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the raw export and return the row count, flagged count and amount per finding."""
    return audit_export(read_export(spark, data_dir), Layout.at(spark, output))[
        FINDINGS_TABLE
    ].rows


def row_capped_export(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export the marts as CSV files within the spreadsheet row limit and return a file report."""
    with scratch_scope(spark):
        return export_sheets(
            _build_star_schema(spark, data_dir).marts(),
            Layout.at(spark, output),
            strict,
        )


def _get_workbook_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, "workbook_files"), files.join(data_dir, "workbooks")]


def _build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    categories = read_categories(spark, data_dir)
    regions = read_table(spark, data_dir, "country_regions")
    return StarSchema.from_raw(read_export(spark, data_dir), regions, categories)


def _read_summary_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON summary and flatten its counts, including nested ones, into entry/value rows."""
    summary_df = spark.read.schema("qa_summary map<string, string>").json(
        path, multiLine=True
    )
    nested_counts = from_json("text", "map<string, bigint>")
    return (
        summary_df.select(explode("qa_summary").alias("name", "text"))
        .select("name", "text", explode_outer(nested_counts).alias("member", "count"))
        .select(
            concat_ws(".", "name", "member").alias("entry"),
            coalesce("count", col("text").try_cast("bigint")).alias("value"),
        )
        .dropna()
    )
