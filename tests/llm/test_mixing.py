"""Tests for source mixing: per-source targets, sampling rates and document copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgermart.llm import mixing
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)


def measure_rows(spark, rows, covariates=()):
    """Build and measure documents from (word count, language, source) tuples."""
    doc_rows = [
        (key, "w " * size or None, *rest) for key, (size, *rest) in enumerate(rows)
    ]
    docs = with_conflicting_columns(table(spark, doc_rows, DOCUMENT_SCHEMA))
    return mixing.measure_documents(docs, covariates)


def compute_targets(measured_df, cycle=(1, 2, 3), budget=1.0):
    return mixing.compute_source_targets(
        measured_df, mixing.assign_cyclic_weights(measured_df, cycle), budget
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 700, "a": 90, "z": 10, "é": 200, None: 0}
    measured_df = measure_rows(
        spark, [(size, "en", source) for source, size in sizes.items()]
    )
    # Weights are 1, 2, 3, 1, 2. "a" exceeds its cap only after receiving excess from "z" and null.
    expected = {"B": 350, "a": 270, "z": 30, "é": 350, None: 0}
    assert {
        row.source: row.target for row in compute_targets(measured_df).collect()
    } == expected
    capped_targets = compute_targets(measured_df, budget=9).collect()
    assert all(row.target == 3 * row.source_size for row in capped_targets)


def test_rates_match_iterative_scaling_and_copy_counts_meet_targets(spark):
    rng = random.Random(0)
    source_specs = {"a": (600, 0.8), "b": (250, 0.5), "c": (190, 0.3)}
    rows = [
        (rng.randint(1, 40), "en" if rng.random() < english_fraction else None, source)
        for source, (count, english_fraction) in source_specs.items()
        for _ in range(count)
    ]
    measured_df = measure_rows(spark, rows, [col("lang") == "en"])
    targets_df = compute_targets(measured_df, cycle=(2, 3, 4))
    plan_df = mixing.plan_mix(measured_df, targets_df)
    plan = plan_df.toPandas().sort_values("id", ignore_index=True)

    # Find the same optimum by coordinate updates: rescale each source, then adjust the language tilt.
    size, source = plan["size"], plan["source"]
    is_english = size * 0 + [language == "en" for _, language, _ in rows]
    centred = is_english - (size * is_english).sum() / size.sum()
    scale = size * 0 + 1.0
    tilt = 0.0
    for _ in range(600):
        rate = (scale * np.exp(tilt * centred)).clip(upper=3)
        scale *= plan["target"] / (size * rate).groupby(source).transform("sum")
        tilt -= 3 * ((size * rate * centred).sum() / size.sum() + 0.01 * tilt)
    assert plan["rate"].tolist() == pytest.approx(rate.tolist(), rel=1e-3)
    assert plan["rate"].max() == 3 and tilt > 0.5

    assert ((plan["copies"] - plan["rate"]).abs() < 1).all()
    sampled_size = (size * plan["copies"]).groupby(source).transform("sum")
    assert ((sampled_size - plan["target"]).abs() <= 2).all()
    repartitioned_plan_df = mixing.plan_mix(measured_df.repartition(5), targets_df)
    assert [row.copies for row in sorted(repartitioned_plan_df.collect())] == plan[
        "copies"
    ].tolist()


def test_targets_take_precedence_when_covariates_cannot_be_balanced(spark):
    rows = (
        [(10, "en", "a")] * 30
        + [(10, "de", "b")] * 30
        + [(5, "de", "c"), (0, None, None)]
    )
    measured_df = measure_rows(spark, rows, [col("lang") == "en"])
    plan = mixing.plan_mix(measured_df, compute_targets(measured_df)).collect()
    rates = {row.source: row.rate for row in plan}
    assert rates == pytest.approx(
        {"a": 590 / 900, "b": 1180 / 900, "c": 3, None: 0}, rel=1e-5
    )


def test_handles_long_text_without_covariates_and_empty_input(spark):
    measured_df = measure_rows(spark, [(200_000, "en", "a")])
    assert [
        row.copies
        for row in mixing.plan_mix(measured_df, compute_targets(measured_df)).collect()
    ] == [1]
    assert (
        mixing.plan_mix(
            measure_rows(spark, []), compute_targets(measure_rows(spark, []))
        ).count()
        == 0
    )


def test_apply_mix_replicates_documents_according_to_plan(spark):
    docs = with_conflicting_columns(
        documents(spark, list("abcdd"), ids=[1, 2, None, 4, 4])
    )
    plan_df = table(
        spark, [(1, 0), (2, 3), (None, 1), (4, 1), (4, 3)], "id long, copies int"
    )
    mixed_df = mixing.apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row.text for row in mixed_df.collect()) == {"b": 3, "c": 1, "d": 4}
