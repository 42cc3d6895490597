"""CSV exports split into files that fit the spreadsheet row limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgermart.errors import SheetOverflowError
from ledgermart.functions.counting import total
from ledgermart.operators.reshape import union_all
from ledgermart.parallel import map_concurrently
from ledgermart.sinks.csv import SHEET_ROWS, read_csv, write_csv
from ledgermart.sinks.layout import Layout
from ledgermart.sinks.order import sort_for_output


def export_sheets(
    tables: Mapping[str, DataFrame],
    layout: Layout,
    strict: bool = False,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Write each table as sheet-sized CSV files and read them back to report row and file counts.

    With `strict`, raise `SheetOverflowError` before writing anything if a table exceeds one sheet.
    """
    spark = next(iter(tables.values())).sparkSession
    max_rows = sheet_rows - 1
    if strict:
        for name, row_count in map_concurrently(
            spark, tables, lambda _, df: df.count()
        ).items():
            if row_count > max_rows:
                raise SheetOverflowError(
                    f"{name} has {row_count} rows, but a sheet holds {max_rows}"
                )

    def export_table(name: str, df: DataFrame) -> DataFrame:
        path = layout.path("sheets", name, "csv")
        write_csv(sort_for_output(df, name), path, rows_per_file=max_rows)
        written_df = read_csv(spark, path, df.columns)
        return (
            written_df.groupBy("_metadata.file_name")
            .count()
            .select(
                lit(name).alias("table_name"),
                total("count").alias("row_count"),
                (total("count") <= max_rows).alias("fits_one_sheet"),
                lit(len(written_df.inputFiles())).cast("bigint").alias("file_count"),
                coalesce(F.max("count"), lit(0)).alias("largest_file_rows"),
            )
        )

    return union_all(map_concurrently(spark, tables, export_table).values())
