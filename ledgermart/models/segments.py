"""Behavioural customer segments, which complement the revenue-only tiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ledgermart.analytics.customers import with_days_since_last
from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.money import money_sum, to_cents
from ledgermart.marts.customers import CUSTOMER
from ledgermart.operators.staging import stage
from ledgermart.parallel import run_concurrently
from ledgermart.schema import SALE

MEASURES = ("days_since_last", "order_count", "total_revenue")

# K-means can converge to a poor local optimum, so fit it with several seeds.
_SEEDS = (0, 1, 2)

# A fit has converged once no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def segment_customers(settled_lines: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster identified buyers by recency, order count and revenue (RFM) using k-means.

    Features are log-transformed and standardized. Segments are numbered from 1 by ascending
    mean revenue.
    """
    buyers = with_days_since_last(stage(_aggregate_buyer_metrics(settled_lines)))
    points = stage(
        buyers.withColumn("point", array(*_standardize_log_features(buyers)))
    )
    clustered = points.withColumn(
        "cluster", _assign_cluster(_fit_centroids(points, num_segments))
    )

    mean_revenues = (
        clustered.groupBy("cluster").agg(avg("total_revenue").alias("mean")).collect()
    )
    clusters_by_revenue = [
        row.cluster
        for row in sorted(mean_revenues, key=lambda row: (row.mean, row.cluster))
    ]
    segment = array_position(
        lit(clusters_by_revenue).cast("array<bigint>"), col("cluster")
    )
    return clustered.select(CUSTOMER, *MEASURES, segment.cast("int").alias("segment"))


def _aggregate_buyer_metrics(settled_lines: DataFrame) -> DataFrame:
    return (
        settled_lines.where(is_line_type(SALE) & ~col("is_anonymous_customer"))
        .groupBy(col("customer_id_norm").alias(CUSTOMER))
        .agg(
            F.max(invoice_day()).alias("last_day"),
            count_distinct("invoice").alias("order_count"),
            to_cents(money_sum(col("line_amount"))).alias("total_revenue"),
        )
        .where(col("last_day").isNotNull())
    )


def _standardize_log_features(buyers: DataFrame) -> list[Column]:
    log_features = [log1p(name) for name in MEASURES]
    stats = buyers.select(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Sequence[float]]:
    """Return the centroids of the fit with the most non-empty clusters, breaking ties by lowest cost."""
    distinct_points = points.select("point").distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(row.point for row in distinct_points)

    vectors = points.select(array_to_vector(col("point")).alias("features"))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE)
        for seed in _SEEDS
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return sum(map(bool, model.summary.clusterSizes)), -model.summary.trainingCost

    return [
        centroid.tolist() for centroid in max(models, key=score_model).clusterCenters()
    ]


def _assign_cluster(centroids: Sequence[Sequence[float]]) -> Column:
    squared_distances = array(
        *(
            sum(
                (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return array_position(squared_distances, array_min(squared_distances))
