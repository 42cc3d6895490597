"""Report tests on the 24-line worked example, with expected values computed by hand, not by SQL."""

from datetime import date, datetime

import pytest

from ledgermart.analytics.customers import compute_purchase_intervals
from ledgermart.analytics.prices import get_price_periods
from ledgermart.cleaning.audited import settle
from ledgermart.marts.invoices import build_invoice_fact
from tests.compare import assert_same_rows
from tests.samples import (
    write_data_folder,
    make_export,
    make_line,
    make_worked_example_lines,
)

JAN, FEB = "2020-01", "2020-02"
THU = date(2020, 1, 30)
FRI = date(2020, 1, 31)
SUN = date(2020, 2, 2)

# Amounts for the line types that have a single line, with quantity 1, in February.
SINGLE_LINE_AMOUNTS = {
    "bad_debt": 100.0,
    "commission_fee": 15.0,
    "manual_adjustment": 7.0,
    "gift_voucher": 20.0,
    "test": 1.0,
    "unknown": 0.0,
}
NON_NULL_COLUMNS = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_date",
    "price",
    "country",
)

# Expected `source_row` values for each slice.
EXPECTED_SLICE_ROWS = {
    "duplicate_rows": [1, 2, 6, 7],
    "business_duplicate_rows": [1, 2, 3, 6, 7],
    "return_candidates": [8, 11, 13, 14, 15, 16, 24],
    "bad_debt_candidates": [17],
    "service_code_candidates": [5, 16, 17, 19, 20, 21],
    "zero_price_rows": [15, 22],
    "anonymous_transactions": [12, 13, 15, 17, 18, 20, 22],
    "missing_description_rows": [22],
}


def test_purchase_intervals_use_distinct_days(spark):
    days = enumerate([1, 1, 3, 10])
    lines = [
        make_line(invoice=str(i), invoice_date=datetime(2024, 1, day, i))
        for i, day in days
    ]
    assert compute_purchase_intervals(settle(make_export(spark, lines))).collect() == [
        ("1", 3, 4.5, 7, 0)
    ]


def test_price_periods_span_months_without_sales_and_allow_recurring_prices(spark):
    sales = [(1, 2.0), (1, 2.0), (1, 1.0), (3, 2.0), (3, 5.0), (4, 3.0), (6, 2.0)]
    lines = [
        make_line(
            invoice=str(i),
            invoice_date=datetime(2024, month, 9),
            price=price,
            quantity=i + 1,
        )
        for i, (month, price) in enumerate(sales)
    ]
    assert sorted(get_price_periods(settle(make_export(spark, lines))).collect()) == [
        ("10", date(2024, 1, 1), date(2024, 4, 1), 2.0, None, 5, 3),
        ("10", date(2024, 4, 1), date(2024, 6, 1), 3.0, 2.0, 1, 1),
        ("10", date(2024, 6, 1), None, 2.0, 3.0, 1, 1),
    ]


def test_invoice_fact_aggregates_lines_and_flags_conflicts(spark):
    consistent = [
        make_line(),
        make_line(stock_code="POST", country=None),
        make_line(stock_code="D", quantity=-1),
    ]
    conflicting = [
        make_line(invoice=None, stock_code="M"),
        make_line(invoice=None, customer_id=None, quantity=-4),
    ]
    day, country = date(2024, 1, 15), "United Kingdom"
    assert_same_rows(
        build_invoice_fact(
            settle(make_export(spark, consistent + conflicting))
        ).collect(),
        [
            ("100", day, "1", country, False, 3, 5.0, 0.0, 5.0, -2.5, 0.0, 7.5),
            (None, day, None, country, True, 2, 0.0, -10.0, 0.0, 0.0, 5.0, -5.0),
        ],
    )
