"""Tests that shuffle volume, sort size and task memory stay low while results remain exact."""

import csv
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgermart.catalog import all_queries
from ledgermart.cleaning import audited, duplicates, names
from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.names import CODE, NAME, apply_canonical_names
from ledgermart.marts import customers, summaries
from ledgermart.marts.facts import SALES_FACT
from ledgermart.marts.star import StarSchema
from ledgermart.operators import sieve, sizing, skew
from ledgermart.operators.reshape import union_all
from ledgermart.operators.staging import stage
from ledgermart.quality import flags, profiles, slices
from ledgermart.rulebook import RuleBook
from ledgermart.rules import Rules
from ledgermart.sinks.parquet import write_parquet
from tests.compare import assert_same_rows
from tests.samples import make_export, make_line

ROWS = 4_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def lines(spark):
    """Return synthetic ten-line invoices, one per customer, plus ten duplicate lines."""
    line_index = col("source_row") % ROWS
    invoice = floor(line_index / 10)
    row_ids = explode(sequence(lit(0).cast("bigint"), lit(ROWS + 9)))
    columns = {
        "invoice": invoice.cast("string"),
        "customer_id": invoice.cast("double"),
        "quantity": line_index + 1,
    }
    return stage(
        make_export(spark, [make_line()])
        .withColumn("source_row", row_ids)
        .withColumns(columns)
    )


@pytest.fixture
def run(configure):
    """Provide a function that returns a DataFrame's rows and a metric summed over its executed plan."""

    def sum_metric(node, name: str) -> int:
        metric = node.metrics().get(name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_metric(children.apply(i), name) for i in range(children.size())
        )

    def collect_with_metric(df, metric="shuffleRecordsWritten"):
        configure({"spark.sql.adaptive.enabled": "false"})
        return df.collect(), sum_metric(df._jdf.queryExecution().executedPlan(), metric)

    return collect_with_metric


@pytest.fixture
def settled_by_shuffle(monkeypatch):
    """Record the input row count of each call to `settle`."""
    counts = []

    def spy_settle(raw_df, *args):
        counts.append(raw_df.count())
        return settle(raw_df, *args)

    monkeypatch.setattr(audited, "settle", spy_settle)
    return counts


def test_single_line_match_groups_are_cleaned_without_shuffle(
    spark, lines, settled_by_shuffle
):
    cancellation = make_line(source_row=-1, invoice="C1", quantity=-12)
    raw_df = lines.unionByName(make_export(spark, [cancellation]))
    staged_rows = (
        audited.stage_cleaned_lines(raw_df).select(*audited.CLEANED_COLUMNS).collect()
    )
    assert sorted(staged_rows) == sorted(
        settle(raw_df).select(*audited.CLEANED_COLUMNS).collect()
    )
    assert Counter(row.line_type for row in staged_rows) == {
        "sale": ROWS - 1,
        "cancelled_sale": 2,
    }
    assert 0 < sum(settled_by_shuffle) < ROWS / 5


def test_row_numbering_shuffles_only_files_with_overlapping_id_ranges(lines, run):
    filters = [
        "source_row >= 100",
        *(f"source_row < 100 AND source_row % 2 = {n}" for n in (0, 1)),
    ]
    flagged_df = lines.withColumn("rnd", col("source_row") % 8 == 0)
    rows, shuffle_records = run(
        audited.audit(
            union_all(stage(flagged_df.where(expr)) for expr in filters)
        ).lines
    )
    expected = enumerate(
        (source_row for source_row in range(ROWS) if source_row % 8), start=1
    )
    assert sorted((row.raw_record_id, row.source_row) for row in rows) == list(expected)
    assert shuffle_records < ROWS / 5


def test_custom_business_key_applies_to_lines_cleaned_without_shuffle(lines):
    staged_df = audited.stage_cleaned_lines(lines, Rules(business_key=("invoice",)))
    first_occurrences = staged_df.where(~col("is_business_duplicate")).collect()
    assert sorted(row.source_row for row in first_occurrences) == list(
        range(0, ROWS, 10)
    )


def test_basket_analysis_cleans_most_lines_without_shuffle(
    spark, lines, tmp_path, settled_by_shuffle
):
    raw_df = lines.withColumn("stock_code", (col("source_row") % 10).cast("string"))
    raw_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    pairs = all_queries()["products_bought_together"](spark, str(tmp_path)).collect()
    assert [row.pair_baskets for row in pairs] == [ROWS // 10] * 45
    assert 0 < sum(settled_by_shuffle) < ROWS / 5


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 4)
    df, key_hash = spark.range(ROWS), xxhash64("id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, key_hash, spark.range(100).select(key_hash)
    )
    assert unmatched_df.where("id < 100").isEmpty()
    assert candidates_df.count() + unmatched_df.count() == ROWS


def test_semi_join_filters_unmatched_rows_before_shuffle(spark, run):
    df = spark.range(ROWS).selectExpr("id", "nullif(id, 0) AS key")
    rows, shuffle_records = run(
        skew.semi_join_keys(df, df.where("id < 50").select("key"), "id")
    )
    assert sorted(row.id for row in rows) == list(range(50))
    assert shuffle_records < ROWS / 5


def test_daily_summary_shuffles_each_line_once(spark, lines, configure, run):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    source_row = col("source_row")
    raw_df = lines.withColumns(
        {"invoice": source_row.cast("string"), "customer_id": source_row.cast("double")}
    )
    star = StarSchema.from_raw(raw_df, RuleBook.of(spark).country_regions)
    (summary,), shuffle_records = run(star.mart("fact_daily_summary"))
    assert (
        summary.sales_orders == summary.sales_customers == shuffle_records == ROWS + 10
    )


def test_category_lookup_does_not_shuffle_lines_of_frequent_products(
    spark, monkeypatch, run
):
    monkeypatch.setattr(skew, "_POPULAR_ROWS", 5, raising=False)
    df = spark.range(ROWS).selectExpr(
        "id AS source_row", f"nullif(least(id, 50), 1) AS {CODE}"
    )
    products_df = (
        df.where("source_row > 0").groupBy(CODE).count().toDF(CODE, "source_row_count")
    )
    products_df = stage(
        products_df.selectExpr("*", f"concat_ws('', 'C', {CODE}) AS product_category")
    )
    rows, shuffle_records = run(summaries.with_category(df, products_df))
    rare_counts = dict.fromkeys(
        ["Other", "C", *(f"C{code}" for code in range(2, 50))], 1
    )
    assert Counter(row.product_category for row in rows) == {
        **rare_counts,
        "C50": ROWS - 50,
    }
    assert shuffle_records < ROWS / 5


def test_cleaning_colocates_invoice_lines_in_one_partition(lines, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    invoice_partitions = settle(lines).select("invoice", spark_partition_id()).collect()
    assert len(set(invoice_partitions)) == ROWS // 10


def test_star_schema_cleans_most_lines_without_shuffle(
    spark, lines, settled_by_shuffle
):
    star = StarSchema.from_raw(lines, RuleBook.of(spark).country_regions)
    assert star.lines.count() == ROWS
    assert 0 < sum(settled_by_shuffle) < ROWS / 5


def test_write_parquet_uses_zstd_unless_codec_is_configured(spark, tmp_path, configure):
    def write_and_get_codecs(name):
        written_df = write_parquet(spark.range(3), str(tmp_path / name))
        return {path.split(".")[-2] for path in written_df.inputFiles()}

    assert write_and_get_codecs("default") == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs("chosen") == {"snappy"}


def test_high_cardinality_repeated_strings_are_dictionary_encoded(spark, tmp_path):
    strings_df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(id DIV 2 % 20000), 512)"
    )
    for written_df in (
        write_parquet(strings_df, str(tmp_path)),
        stage(strings_df, compact=True),
    ):
        (path,) = written_df.inputFiles()
        assert pq.read_metadata(path).row_group(0).total_byte_size < 2 * 20_000 * 128


def test_custom_business_key_shuffles_only_duplicate_candidates(lines, run):
    rows, shuffle_records = run(
        duplicates.with_business_duplicate_flag(lines, ["quantity"])
    )
    duplicate_ids = sorted(row.source_row for row in rows if row.is_business_duplicate)
    assert (len(rows), duplicate_ids) == (ROWS + 10, list(range(ROWS, ROWS + 10)))
    assert shuffle_records < ROWS / 5


def test_customer_profiles_count_invoices_without_computing_invoice_totals(lines):
    activity_df = customers.aggregate_invoice_activity(settle(lines))
    invoices = (
        customers._aggregate_grouping_sets(activity_df)
        .where("invoice IS NOT NULL")
        .collect()
    )
    assert [(row.sale_lines, row.revenue) for row in invoices] == [(10, None)] * (
        ROWS // 10
    )
    profile = (
        customers.build_profiles_from_activity(activity_df)
        .where("customer_id = '0'")
        .first()
    )
    assert (profile.order_count, profile.total_revenue, profile.total_quantity) == (
        1,
        137.5,
        55,
    )


def test_previews_sort_only_a_few_leading_rows(lines, monkeypatch):
    original_first_rows = slices._first_rows
    sort_input_counts = []

    def spy_first_rows(df, label, conditions, sizes):
        sort_input_counts.extend(df.select(*map(count_if, conditions.values())).first())
        return original_first_rows(df, label, conditions, sizes)

    monkeypatch.setattr(slices, "_first_rows", spy_first_rows)
    preview_rows = slices.build_previews(
        lines, {"raw": 3, "duplicate_rows": 12}
    ).collect()
    expected = [0, 1, 2, *range(10), ROWS, ROWS + 1]
    assert Counter(row.source_row for row in preview_rows) == Counter(expected)
    assert max(sort_input_counts) < 50


def test_lines_already_using_canonical_name_are_not_shuffled(spark, run):
    description = (
        "CASE id WHEN 0 THEN 'mog' WHEN 1 THEN NULL ELSE ' red  mug' END AS description"
    )
    df = spark.range(ROWS).selectExpr(
        "id AS source_row", f"IF(id = 2, NULL, 'A') {CODE}", description
    )
    products_df = spark.sql(f"SELECT 'A' AS {CODE}, 'RED MUG' AS {NAME}")
    rows, shuffle_records = run(apply_canonical_names(df, products_df))
    assert Counter(row[NAME] for row in rows) == {
        "RED MUG": ROWS - 1,
        "UNKNOWN PRODUCT": 1,
    }
    assert shuffle_records < ROWS / 5


def test_sales_fact_does_not_reaggregate_description_variants(
    spark, lines, monkeypatch
):
    description = when(col("source_row") == 50, "mog").otherwise(col("description"))
    star = StarSchema.from_raw(
        lines.withColumn("description", description), RuleBook.of(spark).country_regions
    )
    monkeypatch.delattr("ledgermart.cleaning.names.stage")
    assert star.mart(SALES_FACT).groupBy(NAME).count().collect() == [("RED MUG", ROWS)]


def test_flag_totals_shuffle_only_duplicate_candidates(lines, run):
    flag_totals, shuffle_records = run(flags.aggregate_flag_totals(lines))
    assert {row.duplicate_rows: row.rows for row in flag_totals} == {
        True: 20,
        False: ROWS - 10,
    }
    assert shuffle_records < ROWS / 5


def test_duplicate_detection_partitions_scale_with_row_count(lines, monkeypatch):
    monkeypatch.setattr(skew, "_HASHES_PER_TASK", 100)
    duplicate_hashes_df = skew.find_duplicate_hashes(lines, ["quantity"])
    assert duplicate_hashes_df.rdd.getNumPartitions() > ROWS / 100
    assert duplicate_hashes_df.count() == 10


def test_invoice_totals_reshuffle_only_split_invoices(spark, lines, run):
    late_line = make_line(
        source_row=-1, invoice="0", quantity=5, invoice_date=datetime(2024, 3, 1)
    )
    raw_df = lines.unionByName(make_export(spark, [late_line]))
    star = StarSchema.from_raw(raw_df, RuleBook.of(spark).country_regions)
    broadcast_star = StarSchema(star.lines, star.products, broadcast(star.countries))
    rows, shuffle_records = run(broadcast_star.mart(SALES_FACT))
    totals = Counter(
        (row.invoice_id, row.invoice_total, row.invoice_item_count) for row in rows
    )
    assert (totals["0", 150.0, 11], totals["1", 387.5, 10], len(rows)) == (
        11,
        10,
        ROWS + 1,
    )
    assert shuffle_records < ROWS / 5


def test_subtotals_with_same_count_but_different_lines_are_not_used_as_totals(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    sales = [make_line(quantity=quantity) for quantity in (1, 2, 3, 4)]
    cancellations = [
        make_line(invoice="C1", quantity=quantity) for quantity in (-2, -4)
    ]
    raw_df = stage(make_export(spark, [*sales, *cancellations]).coalesce(1))
    star = StarSchema.from_raw(raw_df, RuleBook.of(spark).country_regions)
    subtotals_df = star.lines.where("line_type = 'sale'").select(
        "subtotal", "subtotal_lines"
    )
    assert sorted(subtotals_df.collect()) == [(7.5, 2), (17.5, 2)]
    totals_df = star.mart(SALES_FACT).select("invoice_total", "invoice_item_count")
    assert totals_df.collect() == [(10.0, 2)] * 2


def test_misnamed_lines_and_split_invoices_are_corrected_without_shuffle(
    spark, lines, run
):
    source_row = col("source_row")
    description = when(source_row % 10 == 0, "mog").otherwise(col("description"))
    raw_df = union_all(
        stage(lines.withColumn("description", description).where(source_row % 2 == n))
        for n in (0, 1)
    )
    star = StarSchema.from_raw(raw_df, RuleBook.of(spark).country_regions)
    broadcast_star = StarSchema(star.lines, star.products, broadcast(star.countries))
    rows, shuffle_records = run(broadcast_star.mart(SALES_FACT))
    actual = Counter(
        (row[NAME], row.invoice_total, row.invoice_item_count) for row in rows
    )
    assert actual == {
        ("RED MUG", 137.5 + 250 * invoice, 10): 10 for invoice in range(ROWS // 10)
    }
    assert shuffle_records == 0


@pytest.mark.parametrize(("sent_rows", "width"), [(5, 1), (50, 200)])
def test_sparse_lookup_uses_shuffle_join_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, run, sent_rows, width
):
    monkeypatch.setattr(skew, "_POPULAR_ROWS", sent_rows)
    df = spark.range(ROWS).selectExpr("id", "nullif(id, 0) AS key")
    text_expr = f"repeat(string(id), {width}) AS text"
    lookup_df = stage(df.where("id < 50").selectExpr("key", "id AS uses", text_expr))
    rows, shuffle_records = run(
        skew.lookup_sparse(df, lookup_df, ["key"], uses="uses", spread_by="id")
    )
    expected = [(n, n or None, str(n) * width if n < 50 else None) for n in range(ROWS)]
    assert_same_rows(rows, expected)
    assert 0 < shuffle_records < ROWS / 5


def test_duplicate_detection_shuffles_few_bytes_per_row(spark, run):
    df = spark.range(400_000, numPartitions=2).selectExpr("id % 399990 AS key")
    duplicate_hashes, shuffle_bytes = run(
        skew.find_duplicate_hashes(df, ["key"]), "shuffleBytesWritten"
    )
    assert len(duplicate_hashes) == 10
    assert shuffle_bytes < 5 * 400_000


def test_high_cardinality_descriptions_are_aggregated_with_few_shuffle_bytes(
    spark, monkeypatch, run
):
    stage_inputs = []

    def spy_stage(df, **options):
        stage_inputs.append(df)
        return stage(df, **options)

    cleaned_df = spark.range(80_000, numPartitions=2).selectExpr(
        f"string(id % 40000) AS {CODE}",
        "concat('MUG NO ', id % 40000) AS description",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 7)) AS invoice_date",
        "IF(id % 3 = 0, 'test', 'sale') AS line_type",
    )
    monkeypatch.setattr(names, "stage", spy_stage)
    names.stage_product_profiles(cleaned_df)
    actual, shuffle_bytes = run(stage_inputs[0], "shuffleBytesWritten")
    expected, baseline_bytes = run(
        names.aggregate_votes(names.to_description_votes(cleaned_df)),
        "shuffleBytesWritten",
    )
    assert sorted(actual) == sorted(expected)
    assert shuffle_bytes < baseline_bytes / 2


def test_deduplication_shuffles_only_duplicate_candidates(lines, run):
    rows, shuffle_records = run(duplicates.deduplicate_lines(lines))
    assert sorted(row.source_row for row in rows) == list(range(ROWS))
    assert shuffle_records < ROWS / 5


def test_distinct_invoice_count_partitions_scale_with_input(lines, monkeypatch):
    monkeypatch.setattr(skew, "_HASHES_PER_TASK", 100)
    assert (
        skew.get_distinct_values(lines, "invoice").rdd.getNumPartitions() > ROWS / 100
    )
    assert dict(profiles.profile(lines).collect())["invoice_unique"] == str(ROWS // 10)


def test_aggregation_partitions_scale_with_input_size(lines, monkeypatch):
    monkeypatch.setattr(sizing, "estimated_bytes", lambda _: 2**33)
    with sizing.size_tasks_for_aggregation(lines):
        assert sizing.shuffle_partitions(lines) == 1024
    assert sizing.shuffle_partitions(lines) == 8


def test_extreme_rows_peak_memory_does_not_grow_with_input_size(spark, lines, run):
    def measure_peak_memory(copies):
        replicated_df = lines.withColumn("copy", explode(sequence(lit(1), lit(copies))))
        rows, peak_memory = run(
            slices.extreme_rows(replicated_df.drop("copy"), 3), "peakMemory"
        )
        assert max(row.quantity for row in rows) == ROWS
        return peak_memory

    assert measure_peak_memory(20) == measure_peak_memory(1)
