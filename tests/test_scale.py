"""Tests for partition balance and query plan efficiency on large and skewed data."""

import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from ledgermart.catalog import all_queries
from ledgermart.cleaning.audited import settle
from ledgermart.operators import sizing, skew, staging
from ledgermart.operators.staging import stage
from ledgermart.sources.tables import read_export
from ledgermart.streaming.jobs import deduplicate_within_chunks
from tests.samples import make_export, make_line

QUERIES = all_queries()
ROWS = 120_000

# Simulate a cluster, where tables are too large to broadcast and partitions too large to coalesce.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame where half the rows have a null key and the rest have unique keys."""
    configure(LARGE_SCALE_SETTINGS)
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id) AS key"
    )


def test_find_hot_keys_returns_only_skewed_keys(lopsided):
    assert len(skew.find_hot_keys(lopsided, ["key"])) == 1
    assert skew.find_hot_keys(lopsided, ["id"]) == []


def test_find_hot_keys_handles_thousands_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 100_000)
    df = spark.range(3_000 * 3 * skew.HOT_KEY_ROWS).selectExpr("id % 3000 AS key")
    assert len(skew.find_hot_keys(df, ["key"])) == 3_000


def test_oversized_hot_key_totals_are_joined_without_broadcast(
    lopsided, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_HOT_TOTALS_BYTES", 0)
    totals_df = skew.with_group_totals(lopsided, ["key"], {"size": count("*")})
    assert "Broadcast" not in get_query_plan(totals_df, capsys)
    assert dict(totals_df.groupBy("size").count().collect()) == {
        1: ROWS // 2,
        ROWS // 2: ROWS // 2,
    }


def test_group_totals_avoid_partition_skew_for_hot_key(lopsided):
    totals_df = skew.with_group_totals(lopsided, ["key"], {"size": count("*")})
    correct_df = totals_df.where(
        col("size") == when(isnull("key"), ROWS // 2).otherwise(1)
    )
    assert correct_df.count() == ROWS
    assert max_partition_fraction(correct_df) < 0.1


def test_semi_join_matches_hot_key_when_key_types_differ(lopsided):
    df = lopsided.fillna({"key": 0})
    keys_df = df.select(col("key").cast("int")).distinct()
    assert skew.semi_join_keys(df, keys_df, spread_by="id").count() == ROWS


def test_lookup_distributes_hot_key_across_partitions(lopsided):
    lookup_df = (
        lopsided.select("key").distinct().withColumn("found", coalesce("key", lit(-1)))
    )
    joined_df = skew.lookup(lopsided, lookup_df, ["key"], spread_by="id")
    correct_df = joined_df.where("found = coalesce(key, -1)")
    assert correct_df.count() == joined_df.count() == ROWS
    assert max_partition_fraction(correct_df) < 0.25


def test_cleaning_handles_skewed_duplicates_and_cancellation_pairs(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    source_row = col("source_row")
    is_duplicate = source_row % 3 == 0
    df = make_export(spark, [make_line()]).withColumn(
        "source_row", explode(sequence(lit(1), lit(ROWS)))
    )
    skewed_df = df.withColumns(
        {
            "invoice": when(is_duplicate, "0").otherwise(source_row.cast("string")),
            "quantity": when(is_duplicate, 9)
            .when(source_row % 3 == 1, 2)
            .otherwise(-2),
        }
    )
    cleaned_df = settle(stage(skewed_df.repartition(8)))
    line_type_counts = dict(cleaned_df.groupBy("line_type").count().collect())
    assert line_type_counts == {"cancelled_sale": 2 * ROWS // 3, "sale": 1}
    assert (
        max_partition_fraction(cleaned_df.where("line_type = 'cancelled_sale'")) < 0.2
    )


def test_streaming_deduplicates_within_chunks_before_shuffle(lopsided):
    deduplicated_df = deduplicate_within_chunks(lopsided.select("key"))
    assert deduplicated_df.where("key IS NULL").count() < ROWS // 1000
    assert deduplicated_df.distinct().count() == ROWS // 2 + 1


def test_cleaning_uses_one_scan_one_shuffle_and_one_sort(spark, messy_dir, capsys):
    plan = get_query_plan(settle(read_export(spark, messy_dir)), capsys)
    assert [steps(plan, name) for name in ("Scan", "Exchange", "Sort")] == [1, 1, 1]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["normalize_lines", "classify_lines", "bad_debt_candidates"]
)
def test_row_level_queries_do_not_shuffle(spark, messy_dir, capsys, name):
    assert (
        steps(get_query_plan(QUERIES[name](spark, messy_dir), capsys), "Exchange") == 0
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("missing_description_rows", "IsNull(description)"),
        ("zero_price_rows", "LessThanOrEqual(price,"),
        ("customer_metrics", "IsNotNull(customer_id)"),
        ("same_day_cancellations", "IsNotNull(customer_id)"),
        ("co_missingness", "IsNull(channel)"),
        ("quarantine_composition", "EqualTo(rnd,true)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, messy_dir, capsys, name, pushed):
    plan = get_query_plan(QUERIES[name](spark, messy_dir), capsys)
    assert pushed in re.search(r"PushedFilters: .*", plan)[0]


def test_reports_prune_unused_columns(spark, messy_dir, capsys):
    plan = get_query_plan(QUERIES["flag_rate_by_month"](spark, messy_dir), capsys)
    assert "ReadSchema: struct<invoice_date:timestamp_ntz,rnd:boolean>" in plan


def test_staged_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir()))
    assert all(
        f"{checkpoint_dir}/" in path for path in stage(spark.range(3)).inputFiles()
    )


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, configure, monkeypatch
):
    config_key = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(sizing, "estimated_bytes", lambda _: 2**36)
    configure({config_key: "5"})
    with sizing.size_shuffles_for(spark.range(1)):
        assert spark.conf.get(config_key) == "5"
    spark.conf.unset(config_key)
    with sizing.size_shuffles_for(spark.range(1)):
        assert spark.conf.get(config_key) == "4096"
    assert spark.conf.get(config_key, None) is None


@pytest.mark.parametrize(
    "name",
    [
        "sales_cross_filter_totals",
        "return_to_sale_matching",
        "products_bought_together",
        "incomplete_month_forecast",
    ],
)
def test_query_cleans_up_staged_tables_except_its_outputs(
    spark, worked_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(staging, "_shared_root", lambda _: str(tmp_path))
    result_df = QUERIES[name](spark, worked_dir)
    staged_files = set(tmp_path.rglob("part-*")) - set(
        tmp_path.glob("*/data/raw/*/part-*")
    )
    assert {path.as_uri() for path in staged_files} == set(result_df.inputFiles())


def test_top_n_applies_window_group_limit_before_shuffle(spark, messy_dir, capsys):
    plan = get_query_plan(QUERIES["top_products_by_category"](spark, messy_dir), capsys)
    assert steps(plan, "WindowGroupLimit") == 2
