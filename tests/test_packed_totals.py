"""Test that `aggregate_packed_totals` matches Spark's built-in aggregation."""

import pytest
from pyspark.sql import functions as F

from ledgermart.operators import packed_totals as packing

TOTALS = {"units": "sum", "first_day": "min", "last_day": "max"}


@pytest.mark.parametrize(("size", "max_slices"), [(3000, 4096), (3000, 1), (0, 4096)])
def test_matches_group_by_for_edge_case_keys(
    spark, configure, monkeypatch, size, max_slices
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(packing, "_GATHERED_BYTES", 20_000)
    monkeypatch.setattr(packing, "_MAX_SLICES", max_slices)
    # The last two strings are synthetic, deliberately invalid UTF-8.
    texts_expr = (
        "array(NULL, '', ' ', 'é🎁', repeat('x', 500), string(X'FF'), string(X'FE'))"
    )
    date_expr = "IF(id % 5 = 0, NULL, date_from_unix_date(int(id * 300 - 700000)))"
    df = spark.range(size, numPartitions=2).selectExpr(
        "nullif(least(id % 100, 30), 0) - 9 AS number",
        f"{texts_expr}[int(id % 7)] AS text",
        "IF(id % 4 = 0, NULL, id - 50) AS units",
        f"{date_expr} AS first_day",
        f"{date_expr} AS last_day",
    )
    actual_df = packing.aggregate_packed_totals(df, ["number", "text"], TOTALS, 200)
    aggregates = F.sum("units"), F.min("first_day"), F.max("last_day")
    expected_df = df.groupBy("number", "text").agg(*aggregates)
    assert actual_df.columns == ["number", "text", *TOTALS]
    assert actual_df.count() == expected_df.count()
    assert actual_df.exceptAll(expected_df).isEmpty()
