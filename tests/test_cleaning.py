"""Test the cleaning rules against hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from ledgermart.cleaning import queries
from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.names import build_product_profiles
from ledgermart.cleaning.normalize import normalize
from ledgermart.errors import MissingColumnError, SettingError
from ledgermart.rules import Rules
from ledgermart.sources.tables import conform_to_schema
from tests.compare import assert_same_rows
from tests.samples import make_export, make_line, make_worked_example_lines


def collect_final_line_types(spark, lines, rules=Rules()):
    classified_df = settle(make_export(spark, lines), rules).orderBy("source_row")
    return [row.line_type for row in classified_df.collect()]


def make_credit_line(**changes):
    return make_line(**{"invoice": "C1", "quantity": -2, **changes})


def test_worked_example_lines_have_expected_outcomes(spark, worked_dir):
    audited = {
        row.source_row: row
        for row in queries.audited_lines(spark, worked_dir).collect()
    }
    quarantined_ids = {
        row.source_row for row in queries.quarantine_split(spark, worked_dir).collect()
    }
    outcomes = {row_id: row.line_type for row_id, row in audited.items()}
    outcomes.update(dict.fromkeys(quarantined_ids, "quarantined"))
    for line in make_worked_example_lines():
        assert outcomes.get(line["source_row"], "duplicate") == line["fate"]
    # Record numbers skip the quarantined row 3, but leave a gap for the duplicate in row 2.
    assert [audited[row_id].raw_record_id for row_id in (1, 4, 8, 24)] == [1, 3, 7, 23]


def test_quarantine_split_writes_each_line_to_exactly_one_output(
    spark, worked_dir, tmp_path
):
    queries.quarantine_split(spark, worked_dir, tmp_path)
    outputs = ("qa/rnd_filtered_rows", "interim/kept_lines")
    written_df = spark.read.parquet(
        *(f"{tmp_path}/data/{output}.parquet" for output in outputs)
    )
    assert sorted(row.source_row for row in written_df.collect()) == list(range(1, 25))


@pytest.mark.parametrize(
    "lines, expected",
    [
        (
            [make_credit_line(), make_line(country="France", channel="Store")],
            ["cancelled_sale"] * 2,
        ),
        (
            [
                make_line(),
                make_line(invoice="2"),
                make_credit_line(),
                make_credit_line(invoice="C2"),
            ],
            ["cancelled_sale"] * 4,
        ),
        (
            [make_line(), make_line(invoice="2"), make_credit_line()],
            ["sale", "sale", "return"],
        ),
        (
            [
                make_line(),
                make_line(),
                make_line(invoice="2", rnd=True),
                make_credit_line(),
            ],
            ["cancelled_sale"] * 2,
        ),
        (
            [make_line(), make_line(rnd=None), make_credit_line()],
            ["sale", "sale", "return"],
        ),
        (
            [make_line(customer_id=None), make_credit_line(customer_id=None)],
            ["sale", "return"],
        ),
        (
            [make_line(invoice_date=None), make_credit_line(invoice_date=None)],
            ["cancelled_sale"] * 2,
        ),
        (
            [make_line(), make_credit_line(invoice_date=datetime(2024, 1, 15, 23, 59))],
            ["cancelled_sale"] * 2,
        ),
        (
            [make_line(), make_credit_line(invoice_date=datetime(2024, 1, 16))],
            ["sale", "return"],
        ),
        ([make_line(), make_credit_line(price=2.501)], ["cancelled_sale"] * 2),
        (
            [make_line(), make_credit_line(), make_line(invoice="A1")],
            ["cancelled_sale", "cancelled_sale", "bad_debt"],
        ),
    ],
    ids=[
        "order, country and channel play no part",
        "two against two",
        "two against one",
        "copies and flagged lines do not count",
        "a business duplicate counts",
        "anonymous",
        "undated",
        "later that day",
        "next day",
        "equal to the cent",
        "other types in the group stay",
    ],
)
def test_cancellation_matching(spark, lines, expected):
    assert collect_final_line_types(spark, lines) == expected


def test_canonical_product_name_prefers_trade_lines(spark):
    lines = [
        # A tie among sales, which the cancelled pair must not break.
        make_line(stock_code="tie", description="b", quantity=1),
        make_line(stock_code="TIE ", description="a", quantity=1),
        make_line(stock_code="tie", description="b"),
        make_credit_line(stock_code="tie", description="b"),
        make_line(stock_code="free", description="sample", price=0.0),
        make_line(stock_code="free", description="damaged"),
        make_line(stock_code="notes", description="?"),
        make_line(stock_code=None, description="nameless"),
    ]
    profiles_df = build_product_profiles(settle(make_export(spark, lines)))
    assert_same_rows(
        profiles_df.select(
            "stock_code_norm", "product_name_canonical", "name_source"
        ).collect(),
        [
            ("TIE", "A", "trade"),
            ("FREE", "SAMPLE", "fallback"),
            ("NOTES", "UNKNOWN PRODUCT", "none"),
            (None, "UNKNOWN PRODUCT", "none"),
        ],
    )


def test_normalize_rejects_fractional_customer_id(spark):
    with pytest.raises(PySparkException, match="not a whole number: 12.5"):
        normalize(make_export(spark, [make_line(customer_id=12.5)])).collect()


def test_missing_columns_fail_fast_but_quarantine_flag_is_optional(spark):
    raw_df = make_export(spark, [make_line(rnd=True)])
    with pytest.raises(MissingColumnError, match="price, country"):
        conform_to_schema(raw_df.drop("country", "price"))
    assert settle(conform_to_schema(raw_df.drop("rnd"))).count() == 1


def test_rules_can_be_overridden(spark):
    codes = {"shipping_codes": ["SHIP"], "test_codes": []}
    rules = Rules.from_settings(
        {**codes, "bad_debt_prefix": "W", "country_aliases": {}}
    )
    lines = [
        make_line(stock_code="ship"),
        make_line(stock_code="POST"),
        make_line(invoice="W1"),
    ]
    assert collect_final_line_types(spark, lines, rules) == [
        "shipping",
        "sale",
        "bad_debt",
    ]


@pytest.mark.parametrize(
    "settings", [{"shiping_codes": ["X"]}, {"shipping_codes": "POST"}]
)
def test_rules_reject_unknown_keys_and_invalid_types(settings):
    with pytest.raises(SettingError, match=next(iter(settings))):
        Rules.from_settings(settings)
