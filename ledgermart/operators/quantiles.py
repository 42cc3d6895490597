"""Exact quantiles for groups of any size.

Spark's `percentile` collects every distinct value of a group in one task. Here a histogram with
narrow logarithmic bins locates each target rank, and only that bin's distinct values are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, floor, lit, log1p, signum, when

from ledgermart.operators.skew import join_null_safe

# A bin is 0.1% wide, so amounts up to a trillion fill fewer than 28,000 bins of each sign.
_BINS_PER_LOG_UNIT = 1_000


def compute_exact_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a quantile column for each named fraction. Nulls are ignored.

    The quantile p of n values is at zero-based position p(n - 1) in ascending order, with linear
    interpolation between values.
    """
    value = col("_value")
    count = col("_count")
    position = col("_position")
    value_counts = (
        df.where(col(column).isNotNull())
        .groupBy(*by, col(column).alias("_value"))
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
        )
    )

    histogram_window = Window.partitionBy(*by, "_fraction")
    target_bins = (
        value_counts.groupBy(*by, "_bin")
        .agg(F.sum(count).alias("_count"))
        .withColumn(
            "_fraction", explode(lit(sorted(set(map(float, fractions.values())))))
        )
        .withColumns(
            {
                "_before": F.sum(count).over(histogram_window.orderBy("_bin")) - count,
                "_position": col("_fraction")
                * (F.sum(count).over(histogram_window) - 1),
            }
        )
        .where(col("_before").between(floor(position) - count + 1, ceil(position)))
        .drop("_count")
    )

    bin_window = Window.partitionBy(*by, "_fraction", "_bin").orderBy(value)
    low = F.max(when(col("_first_rank") <= floor(position), value))
    high = F.max(when(col("_first_rank") <= ceil(position), value))
    quantiles = (
        join_null_safe(value_counts, target_bins, [*by, "_bin"], "inner")
        .withColumn(
            "_first_rank", col("_before") + F.sum(count).over(bin_window) - count
        )
        .groupBy(*by, "_fraction", "_position")
        .agg((low + (high - low) * (position - floor(position))).alias("_quantile"))
    )
    return quantiles.groupBy(*by).agg(
        *(
            F.max(when(col("_fraction") == fraction, col("_quantile"))).alias(name)
            for name, fraction in fractions.items()
        )
    )
