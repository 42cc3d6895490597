"""Test the models for held-out accuracy on the sample data and valid output on edge cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from ledgermart.cleaning.audited import settle
from ledgermart.marts.products import Category
from ledgermart.models import queries
from ledgermart.models.categories import extract_non_keyword_tokens, suggest_categories
from ledgermart.models.forecast import forecast_month
from ledgermart.models.quarantine import score_flags
from ledgermart.models.repeat_purchase import score_repeat_buyers
from ledgermart.models.segments import MEASURES, segment_customers
from ledgermart.schema import BUSINESS_KEY
from tests.compare import query_reference_frame
from tests.samples import write_data_folder, make_export, make_line


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def is_about_one_fifth(mask) -> bool:
    return 0.17 < mask.mean() < 0.23


@pytest.mark.parametrize(
    "query",
    [
        queries.category_suggestions,
        queries.customer_segments,
        queries.quarantine_flag_model,
        queries.repeat_purchase_model,
        queries.incomplete_month_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_category_suggestions_beat_majority_class_baseline(spark, sample_dir):
    suggestions_pdf = to_pandas(queries.category_suggestions(spark, sample_dir))
    labelled_pdf = suggestions_pdf[suggestions_pdf.rule_category != "Other"]
    test_pdf = labelled_pdf[labelled_pdf.is_test]
    train_pdf = labelled_pdf[~labelled_pdf.is_test]
    baseline_accuracy = (
        test_pdf.rule_category == train_pdf.rule_category.mode()[0]
    ).mean()
    assert is_about_one_fifth(labelled_pdf.is_test)
    assert (
        test_pdf.rule_category == test_pdf.suggested_category
    ).mean() >= baseline_accuracy + 0.25


def test_no_category_is_suggested_without_labelled_products(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, [make_line(description="PLAIN THING")])
    suggestions = queries.category_suggestions(spark, data_dir).collect()
    assert [tuple(row) for row in suggestions] == [("10", "Other", False, None, None)]


def test_category_features_exclude_rule_keywords(spark):
    categories = [
        Category("Storage", ["POT", "POT STAND"]),
        Category("Garden", ["FLOWER POT"]),
    ]
    names = ["BLUE FLOWER POT, SPOTTED", "FLOWER POT STAND X2", "POT-FLOWER"]
    tokens = (
        spark.range(1)
        .select(*(extract_non_keyword_tokens(lit(name), categories) for name in names))
        .first()
    )
    assert list(tokens) == [["BLUE", "SPOTTED"], ["X2"], ["FLOWER"]]


def test_segments_are_compact_converged_and_ordered_by_revenue(spark, sample_dir):
    segments_pdf = to_pandas(queries.customer_segments(spark, sample_dir))
    log_features = np.log1p(segments_pdf[list(MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert segments_pdf.groupby("segment").total_revenue.mean().is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()


def test_segment_features_match_mart_metrics(spark, messy_dir):
    expected_pdf = query_reference_frame("repeat_purchase_gaps", messy_dir).merge(
        query_reference_frame("customer_metrics", messy_dir)
    )
    actual_pdf = to_pandas(queries.customer_segments(spark, messy_dir))
    assert (
        len(actual_pdf)
        == len(expected_pdf)
        == len(actual_pdf.merge(expected_pdf, on=["customer_id", *MEASURES]))
    )


@pytest.mark.parametrize("quantities", [[1], [1, 1, 5], [1] * 50 + [1000, 1001, 1002]])
def test_few_distinct_feature_vectors_get_separate_segments(spark, quantities):
    lines = [
        make_line(customer_id=float(n), quantity=units)
        for n, units in enumerate(quantities)
    ]
    rows = segment_customers(settle(make_export(spark, lines))).collect()
    rank_by_revenue = {
        2.5 * units: rank for rank, units in enumerate(sorted(set(quantities)), start=1)
    }
    assert [row.segment for row in rows] == [
        rank_by_revenue[row.total_revenue] for row in rows
    ]


def test_flag_model_beats_base_rate_log_loss(spark, sample_dir):
    scored_pdf = (
        to_pandas(queries.quarantine_flag_model(spark, sample_dir))
        .dropna()
        .astype({"rnd": bool})
    )
    test_pdf = scored_pdf[scored_pdf.is_test]

    def log_loss(probability):
        return -np.log(np.where(test_pdf.rnd, probability, 1 - probability)).mean()

    assert is_about_one_fifth(scored_pdf.is_test) and is_about_one_fifth(
        scored_pdf.is_test[scored_pdf.rnd]
    )
    assert log_loss(test_pdf.flag_probability) <= 0.97 * log_loss(
        scored_pdf.rnd[~scored_pdf.is_test].mean()
    )


def test_flag_model_scores_every_line_by_business_key_only(spark, messy_dir):
    raw_pdf = query_reference_frame("raw_lines", messy_dir).drop(columns="rnd")
    scored_pdf = raw_pdf.merge(
        to_pandas(queries.quarantine_flag_model(spark, messy_dir)), how="left"
    )
    assert len(scored_pdf) == len(raw_pdf)
    assert scored_pdf.flag_probability.between(0, 1, inclusive="neither").all()
    assert not scored_pdf.is_test[scored_pdf.rnd.isna()].any()
    assert (
        scored_pdf.groupby(list(BUSINESS_KEY), dropna=False).flag_probability.nunique()
        == 1
    ).all()


@pytest.mark.parametrize("flag", [True, False, None])
def test_constant_flag_gives_probabilities_strictly_between_zero_and_one(spark, flag):
    scores = score_flags(make_export(spark, [make_line(rnd=flag)] * 10)).collect()
    assert all(0 < row.flag_probability < 1 for row in scores)


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_dir):
    scored_pdf = to_pandas(queries.repeat_purchase_model(spark, sample_dir))
    test_pdf = scored_pdf[scored_pdf.is_test]
    scores = test_pdf.repeat_probability.to_numpy()
    margins = scores[test_pdf.bought_again][:, None] - scores[~test_pdf.bought_again]
    assert is_about_one_fifth(scored_pdf.is_test)
    assert (np.sign(margins).mean() + 1) / 2 >= 0.70


def test_sales_after_cutoff_set_label_without_leaking_into_features(spark):
    latest_date = datetime(2024, 6, 1)
    days_ago = {
        1: [90, 0],
        2: [90],
        3: [89],
        **{n: [100 + n, n % 2 * 95] for n in range(4, 30)},
    }
    lines = [
        make_line(
            customer_id=float(customer_id), invoice_date=latest_date - timedelta(days)
        )
        for customer_id, day_offsets in days_ago.items()
        for days in day_offsets
    ]
    scored_df = score_repeat_buyers(
        settle(make_export(spark, [*lines, make_line(invoice_date=None)]))
    )
    rows = {row.customer_id: row for row in scored_df.collect()}
    assert set(rows) == {str(customer_id) for customer_id in days_ago} - {"3"}
    assert (rows["1"].bought_again, rows["2"].bought_again) == (True, False)
    assert rows["1"].repeat_probability == rows["2"].repeat_probability


def compute_expected_daily_sales(data_dir) -> pd.Series:
    summary_pdf = query_reference_frame("fact_daily_summary", data_dir).query(
        "sales_quantity > 0"
    )
    return summary_pdf.groupby(["product_category", "invoice_date"]).sales_amount.sum()


def test_backtest_learns_weekly_seasonality_without_holdout_leakage(spark):
    levels = {
        date(2024, 3, 20) - timedelta(days_ago): 50.0 if days_ago < 28 else 10.0
        for days_ago in range(49)
    }
    rows = [("Garden", day, day.weekday() * level) for day, level in levels.items()]
    sales_df = spark.createDataFrame(
        rows, ["product_category", "invoice_date", "sales_amount"]
    )
    for row in forecast_month(sales_df.where("sales_amount > 0")).collect():
        level = 10 if row.is_backtest else 50
        assert row.forecast_amount == pytest.approx(row.invoice_date.weekday() * level)


def test_outlier_date_does_not_dilute_forecast_with_zero_sales_days(spark):
    days = [
        date(1924, 3, 5),
        *(date(2024, 3, 20) - timedelta(days_ago) for days_ago in range(70)),
    ]
    rows = [("Garden", day, 10.0) for day in days]
    sales_df = spark.createDataFrame(
        rows, ["product_category", "invoice_date", "sales_amount"]
    )
    assert {row.forecast_amount for row in forecast_month(sales_df).collect()} == {10.0}


@pytest.mark.parametrize("history_days", [150, 364, 366, 900])
def test_forecast_total_is_within_tolerance_for_intermittent_demand(
    spark, history_days
):
    intervals = {"Daily": 1, "Every third day": 3, "Every third week": 21}
    rows = [
        (category, date(2024, 3, 3) - timedelta(days_ago), 10.0 * interval)
        for category, interval in intervals.items()
        for days_ago in range(0, history_days, interval)
    ]
    sales_df = spark.createDataFrame(
        rows, ["product_category", "invoice_date", "sales_amount"]
    )
    totals_df = (
        forecast_month(sales_df)
        .groupBy("product_category", "is_backtest")
        .sum("forecast_amount")
    )
    assert [row[2] for row in totals_df.collect()] == pytest.approx([280] * 6, rel=0.2)


def test_large_vocabulary_is_not_truncated(spark):
    # Each category has 140,000 common tokens, but only the rarest identify the unlabelled products.
    def make_product_name(prefix, num_tokens):
        return " ".join(f"{prefix}{i}" for i in range(num_tokens))

    rows = [
        (f"{category}{n}", make_product_name(category, 140_000 + n), category)
        for category in "AB"
        for n in range(3)
    ]
    rows += [
        (f"{category}-{n}", f"RARE{category}{n} THING", category)
        for category in "AB"
        for n in range(9)
    ]
    rows += [
        (category, make_product_name(f"RARE{category}", 9), "Other")
        for category in "AB"
    ]
    columns = ["stock_code_norm", "product_name_canonical", "product_category"]
    products_df = spark.createDataFrame(rows, columns).withColumn(
        "is_service_code", lit(False)
    )
    unlabelled_df = suggest_categories(products_df, []).where("rule_category = 'Other'")
    assert dict(unlabelled_df["stock_code_norm", "suggested_category"].collect()) == {
        "A": "A",
        "B": "B",
    }
