"""Test the marts against hand-computed values and cross-table invariants."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.normalize import normalize
from ledgermart.errors import UnknownKeyError
from ledgermart.marts import queries
from ledgermart.marts.calendar import build_date_dimension
from ledgermart.marts.countries import require_known_countries
from ledgermart.marts.customers import build_customer_dimension
from ledgermart.marts.facts import LINE_FACTS, SALES_FACT, build_line_fact
from ledgermart.marts.products import read_categories
from ledgermart.marts.star import StarSchema
from ledgermart.sources.tables import conform_to_schema, read_export, read_table
from tests.compare import assert_same_rows, query_reference_rows
from tests.samples import write_data_folder, make_delivery, make_export, make_line


def collect_marts(spark, data_dir):
    regions_df = read_table(spark, data_dir, "country_regions")
    star_schema = StarSchema.from_raw(
        read_export(spark, data_dir), regions_df, read_categories(spark, data_dir)
    )
    return {name: mart_df.collect() for name, mart_df in star_schema.marts().items()}


@pytest.fixture(scope="module")
def worked(spark, worked_dir):
    return collect_marts(spark, worked_dir)


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return collect_marts(spark, messy_dir)


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def test_customer_dimension_matches_worked_example(worked):
    columns = (
        "total_revenue",
        "order_count",
        "customer_tier",
        "primary_country",
        "channel",
    )
    assert_same_rows(
        select_columns(worked["dim_customer"], "customer_id", *columns, "has_returns"),
        [
            ("1", 10.0, 1, "Medium", "United Kingdom", "web", 1),
            ("2", 0.0, 0, "Low", "Ireland", "store", 0),
            ("3", 50.0, 2, "Top", "United States", "app", 1),
            ("4", 1.0, 1, "Medium", "South Africa", "web", 1),
            ("ANONYMOUS", 6.0, 1, "Anonymous", "UNKNOWN", "unknown", 1),
        ],
    )


def test_return_rates_match_worked_example(worked):
    assert_same_rows(
        worked["dim_category_metrics"],
        [
            ("Kitchen", 55.0, 25.0, 1, 45.45),
            ("Lighting", 5.0, 5.0, 1, 100.0),
            ("Other", 1.0, -2.0, 2, -200.0),
            ("Storage", 6.0, 6.0, 1, 100.0),
        ],
    )


def test_invoice_totals_are_computed_per_fact_table(worked):
    columns = ("invoice_id", "invoice_total", "invoice_item_count")
    assert [len(worked[fact]) for fact in LINE_FACTS] == [6, 5, 10]
    assert ("1001", 10.0, 2) in select_columns(worked["fact_sales_lines"], *columns)
    assert ("1001", 18.0, 1) in select_columns(worked["fact_service_lines"], *columns)


def test_price_and_amount_are_rounded_separately(worked):
    sales = select_columns(
        worked["fact_sales_lines"], "quantity", "unit_price", "line_amount"
    )
    assert (8, 0.12, 1.0) in sales


def test_date_dimension_fills_gaps_and_flags_incomplete_month(spark, worked):
    assert select_columns(
        worked["dim_date"], "date", "is_month_end", "is_last_incomplete_month"
    ) == [
        (date(2020, 1, 30), False, False),
        (date(2020, 1, 31), True, False),
        (date(2020, 2, 1), False, True),
        (date(2020, 2, 2), False, True),
    ]
    timestamps = (datetime(2020, 2, 28, 18), datetime(2020, 2, 29, 9))
    dim_date_df = build_date_dimension(
        make_export(spark, [make_line(invoice_date=ts) for ts in timestamps])
    )
    month_flags = select_columns(
        dim_date_df.collect(), "month_name", "is_last_incomplete_month"
    )
    assert month_flags == [("February", False)] * 2


def test_equal_revenues_are_top_tier_and_anonymous_row_always_exists(spark):
    lines = [make_line(customer_id=float(customer_id)) for customer_id in range(3)]
    customers = build_customer_dimension(settle(make_export(spark, lines))).collect()
    assert_same_rows(
        select_columns(
            customers, "customer_tier", "total_revenue", "first_invoice_date"
        ),
        [("Top", 5.0, date(2024, 1, 15))] * 3 + [("Anonymous", 0.0, None)],
    )


def test_fact_row_counts_sum_to_audited_line_count(messy, messy_dir):
    audited = query_reference_rows("audited_lines", messy_dir)
    assert sum(len(messy[fact]) for fact in LINE_FACTS) == len(audited)


@pytest.mark.parametrize(
    "dimension, key",
    [
        ("dim_product", "stock_code_norm"),
        ("dim_customer", "customer_id"),
        ("dim_country", "country_name"),
    ],
)
def test_every_fact_key_has_exactly_one_dimension_row(messy, dimension, key):
    fact_keys = {row[key] for fact in LINE_FACTS for row in messy[fact]}
    assert_same_rows(
        select_columns(messy[dimension], key), [(value,) for value in fact_keys]
    )


def test_summary_totals_reconcile_with_sales_fact(messy):
    expected_total = pytest.approx(
        sum(row.line_amount for row in messy["fact_sales_lines"]), abs=1e-3
    )
    assert (
        sum(row.sales_amount for row in messy["fact_daily_summary"]) == expected_total
    )
    assert (
        sum(row.category_revenue_total for row in messy["dim_category_metrics"])
        == expected_total
    )


def test_unknown_countries_are_reported_in_sorted_order(spark):
    countries = ("Peru", None, "France", "Chad", "Peru")
    lines_df = normalize(
        make_export(spark, [make_line(country=country) for country in countries])
    )
    dim_country_df = spark.createDataFrame([("France",)], ["country_name"])
    with pytest.raises(UnknownKeyError, match=r"\['Chad', 'Peru'\]$"):
        require_known_countries(lines_df, dim_country_df)


def test_strict_key_integrity_check_fails_only_on_unknown_countries(spark, tmp_path):
    def check_key_integrity(name, *lines):
        data_dir = write_data_folder(
            tmp_path / name, [make_line()], delivered_lines=make_delivery(1, lines)
        )
        return queries.star_key_integrity(spark, data_dir, strict=True)

    report_df = check_key_integrity(
        "tolerated", make_line(stock_code="new"), make_line(country="Peru", rnd=True)
    )
    assert_same_rows(report_df.collect(), [("dim_product", "NEW", 1, 1)])
    with pytest.raises(UnknownKeyError, match=r"\['Ireland', 'Peru'\]"):
        check_key_integrity(
            "refused", make_line(country="Peru"), make_line(country="eire")
        )


def test_star_schema_reports_all_countries_missing_from_dimension(spark):
    countries = [f"Land {i:03}" for i in range(600)]
    lines_df = settle(
        make_export(spark, [make_line(country=country) for country in countries])
    )
    dim_country_df = spark.sql(
        "SELECT 'France' AS country_name, 'West' AS region, false AS is_uk"
    )
    with pytest.raises(UnknownKeyError) as exc_info:
        StarSchema(lines_df, lines_df, dim_country_df)
    assert str(exc_info.value).endswith(str(countries))
    named_lines_df = lines_df.withColumn("product_name_canonical", lit("MUG"))
    with pytest.raises(Exception, match="Country missing from dim_country: Land"):
        build_line_fact(named_lines_df, SALES_FACT, dim_country_df).collect()


def test_keyword_categories_supports_large_rule_sets(spark, tmp_path):
    rules = [
        {
            "product_category": f"Kind {priority}",
            "priority": priority,
            "keywords": [f"WORD{priority}"],
        }
        for priority in range(1_001)
    ]
    data_dir = write_data_folder(
        tmp_path, [make_line(description="WORD1000")], category_rules=rules
    )
    assert (
        queries.keyword_categories(spark, data_dir).first().product_category
        == "Kind 1000"
    )


def test_large_prices_are_summed_without_overflow(spark, tmp_path):
    marts = collect_marts(
        spark,
        write_data_folder(tmp_path, [make_line(price=1e22), make_line(price=3e22)]),
    )
    assert marts["dim_category_metrics"][0].category_revenue_total == pytest.approx(
        8e22
    )


@pytest.mark.parametrize(
    "cells", [{"quantity": -(2**63), "price": 0.0}, {"price": 1e300}]
)
def test_overflow_error_reports_source_row(spark, cells):
    with pytest.raises(Exception, match="source_row 2 is too large"):
        settle(make_export(spark, [make_line(), make_line(**cells)])).collect()
    assert (
        settle(make_export(spark, [make_line(), make_line(**cells, rnd=True)])).count()
        == 1
    )


@pytest.mark.parametrize(
    "column, whole, lossy", [("quantity", 2.0, 1.5), ("customer_id", 7, 2**53 + 1)]
)
def test_conform_to_schema_rejects_lossy_casts(spark, column, whole, lossy):
    def conform_value(value):
        return conform_to_schema(
            make_export(spark, [make_line()]).withColumn(column, lit(value))
        ).first()[column]

    assert conform_value(whole) == whole
    with pytest.raises(Exception, match=f"Column {column} must hold .* not {lossy}"):
        conform_value(lossy)
