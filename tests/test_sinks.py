"""Tests for the file contents of CSV exports, sheet-sized files and keyed tables."""

import csv
import math

import pyarrow.parquet as pq
import pytest

from ledgermart import files
from ledgermart.errors import SheetOverflowError
from ledgermart.sinks.layout import Layout
from ledgermart.sinks.sheets import export_sheets
from tests.compare import assert_same_rows

UTF8_BOM = b"\xef\xbb\xbf"


def read_csv_bytes(directory) -> list[bytes]:
    return [path.read_bytes() for path in sorted(directory.glob("*.csv"))]


def test_sheet_export_respects_row_limit_and_preserves_all_rows(spark, tmp_path):
    row_counts = {"empty": 0, "full": 9, "over": 10, "large": 95}
    tables = {
        name: spark.range(row_count, numPartitions=1).selectExpr(
            "id", "'two\nlines' AS text"
        )
        for name, row_count in row_counts.items()
    }
    report_df = export_sheets(tables, Layout(str(tmp_path)), sheet_rows=10)
    assert_same_rows(
        report_df.collect(),
        [
            ("empty", 0, True, 1, 0),
            ("full", 9, True, 1, 9),
            ("over", 10, False, 2, 9),
            ("large", 95, False, 11, 9),
        ],
    )
    for name, row_count in row_counts.items():
        contents = read_csv_bytes(tmp_path / f"data/sheets/{name}.csv")
        assert all(content.startswith(UTF8_BOM + b"id,text\n") for content in contents)
        sheets = [
            csv.DictReader(content.decode("utf-8-sig").splitlines())
            for content in contents
        ]
        assert sorted(int(row["id"]) for sheet in sheets for row in sheet) == list(
            range(row_count)
        )


def test_strict_sheet_export_raises_error_naming_oversized_table(spark, tmp_path):
    tables = {"full": spark.range(9), "over": spark.range(10)}
    with pytest.raises(SheetOverflowError, match="over has 10 rows"):
        export_sheets(tables, Layout(str(tmp_path)), strict=True, sheet_rows=10)
    assert not list(tmp_path.iterdir())


def make_keyed_df(spark, values_by_key):
    return spark.createDataFrame(list(values_by_key.items()), "key string, value int")
