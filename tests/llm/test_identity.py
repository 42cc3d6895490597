"""Tests that row IDs are unique, ordered by key and independent of partitioning."""

from pyspark.sql.functions import create_map

from ledgermart.llm.identity import with_unique_id
from tests.llm.samples import documents, table, with_conflicting_columns


def test_unique_integer_keys_are_reused_as_ids_without_staging(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", None, "a"], ids=[7, -2, 2**62])
    )
    result_df = with_unique_id(docs)
    assert all(row_id == row.doc_id for row_id, row in result_df.collect())
    assert sorted(result_df.inputFiles()) == sorted(docs.inputFiles())


def test_ids_for_duplicate_and_null_keys_are_independent_of_partitioning(spark):
    input_rows = [(key, f"text {i % 5}") for i, key in enumerate([None, 3, 1] * 20)]
    docs = table(spark, input_rows, "doc_id long, text string")
    docs = with_conflicting_columns(docs).withColumn(
        "tags", create_map("text", "doc_id")
    )
    rows, repartitioned_rows = (
        with_unique_id(df).sort("id").collect() for df in (docs, docs.repartition(7))
    )
    assert [row_id for row_id, _ in rows] == list(range(60))
    assert [row.doc_id for _, row in rows] == [1] * 20 + [3] * 20 + [None] * 20
    assert rows == repartitioned_rows


def test_handles_string_keys_and_empty_input(spark):
    docs = table(spark, [("b",), ("a",)], "url string")
    assert sorted(with_unique_id(docs, "url").select("id", "row.*").collect()) == [
        (0, "a"),
        (1, "b"),
    ]
    assert with_unique_id(docs.where("false"), "url").count() == 0
