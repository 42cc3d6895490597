"""Test that sketch-based estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgermart.analytics.queries import approx_distinct_rollup
from ledgermart.analytics.rollups import roll_up_sketches
from ledgermart.marts.queries import approx_customer_tiers
from ledgermart.quality.queries import approx_raw_profile
from ledgermart.schema import RAW_COLUMNS
from tests.compare import assert_same_rows, query_reference_frame, query_reference_rows


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir):
    data_dirs = {
        "sample": str(data_root / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_raw_profile_is_within_error_bounds(spark, data_dir):
    raw_pdf = query_reference_frame("raw_lines", data_dir)
    report = approx_raw_profile(spark, data_dir).collect()
    assert [row.column_name for row in report] == list(RAW_COLUMNS)
    for row in report:
        values = raw_pdf[row.column_name].dropna()
        assert row.non_null_count == len(values)
        assert row.distinct_estimate == close_to(values.nunique())
        quantiles = {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}
        if row.column_name not in ("quantity", "price") or values.empty:
            assert set(quantiles.values()) == {None}
            continue
        sorted_values = sorted(values)
        rank_tolerance = 0.001 * len(values) + 1
        for fraction, value in quantiles.items():
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= fraction * len(values)
                <= max_rank + rank_tolerance
            )


def test_approx_customer_tiers_are_within_error_bounds(spark, data_dir):
    tiers = approx_customer_tiers(spark, data_dir).collect()
    exact_tiers = query_reference_rows("customer_tiers", data_dir)
    assert_same_rows([row[:2] for row in tiers], [row[:2] for row in exact_tiers])
    revenues = sorted(row.total_revenue for row in tiers)
    assert len({(row.q25, row.q75) for row in tiers}) <= 1
    for row in tiers:
        for fraction, threshold in ((0.25, row.q25), (0.75, row.q75)):
            assert (
                bisect_left(revenues, threshold) <= (fraction + 0.001) * len(tiers) + 1
            )
            assert (
                bisect_right(revenues, threshold) >= (fraction - 0.001) * len(tiers) - 1
            )
        thresholds_met = (row.total_revenue >= row.q25) + (row.total_revenue >= row.q75)
        assert row.customer_tier == ("Low", "Medium", "Top")[thresholds_met]
