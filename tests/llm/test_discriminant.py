"""Test the quality classifier against a NumPy reference implementation and on held-out data."""

import numpy as np
import pytest

from ledgermart.llm import discriminant, queries
from ledgermart.llm.corpus import read_corpus_table
from ledgermart.operators.staging import stage
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    table,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [generate_prose(40 + 9 * seed, seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [generate_junk(40 + 9 * seed, seed) for seed in range(20)]
LABELS = [
    (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS)))
    for doc_id in range(len(HIGH_QUALITY_TEXTS) + len(LOW_QUALITY_TEXTS))
]


@pytest.fixture(scope="module")
def features(spark):
    docs = documents(
        spark,
        [
            *HIGH_QUALITY_TEXTS,
            *LOW_QUALITY_TEXTS,
            *ODD_TEXTS,
            generate_prose(40_000, 0),
        ],
    )
    return stage(discriminant.extract_document_features(with_conflicting_columns(docs)))


def fit(features, labels):
    labels_df = table(features.sparkSession, labels, "doc_id long, quality int")
    return discriminant.fit_quality_model(
        features, labels_df, pooling=0.2, shrinkage=0.3
    )


def test_scores_match_regularized_gaussian_posterior(features):
    model = fit(features, [*LABELS, (55, None), (None, 1), (999, 0)])
    x = np.array([row.features for row in sorted(features.collect())])
    class_samples = [x[30:50], x[:30]]
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.4 * class_covs[0] + 0.6 * class_covs[1]
    diagonal_cov = np.diag(np.maximum(x[:50].var(axis=0), 1e-4))
    log_densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.7 * (0.8 * class_cov + 0.2 * pooled_cov) + 0.3 * diagonal_cov
        centered = x - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,ij->i", centered @ np.linalg.inv(shrunk_cov), centered
        )
        log_densities.append(
            np.log(len(samples))
            - (np.linalg.slogdet(shrunk_cov)[1] + mahalanobis_sq) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    expected[
        [50 + i for i, text in enumerate(ODD_TEXTS) if not (text or "").strip()]
    ] = 0

    scored_rows = sorted(discriminant.classify_quality(features, model).collect())
    assert [row.score for row in scored_rows] == pytest.approx(
        expected, rel=1e-5, abs=1e-300
    )
    assert [row.predicted for row in scored_rows] == list(expected >= 0.7)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)]
)
def test_score_is_constant_when_a_class_is_missing(features, labels, score):
    scored_df = discriminant.classify_quality(features, fit(features, labels))
    assert {row.score for row in scored_df.collect()} == {score}


def test_fits_with_one_example_per_class(features):
    scored_rows = sorted(
        discriminant.classify_quality(features, fit(features, LABELS[29:31])).collect()
    )
    assert [row.predicted for row in scored_rows[29:31]] == [1, 0]


def test_filter_keeps_prose_and_preserves_columns(spark, features):
    texts = [generate_prose(200, 77), generate_prose(200, 77), generate_junk(200, 77)]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 2]))
    model = fit(features, LABELS)
    filtered_df = discriminant.filter_by_quality_model(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1]
    assert (
        discriminant.filter_by_quality_model(documents(spark, []), model).count() == 0
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).where("held_out")
    rows = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
