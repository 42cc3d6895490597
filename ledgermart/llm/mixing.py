"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among sampling rates that meet each source's target word count, entropy balancing picks those
closest to 1 in relative entropy while preserving the means of chosen covariates, such as language
or length. The rates have the form min(cap, exp(a[source] + dot(b, covariates))), and Newton's
method solves the convex dual for a and b. The multipliers a stay in a DataFrame regardless of the
number of sources: their block of the Hessian is diagonal, so only its Schur complement, which has
the dimension of b, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermart.errors import LedgerError, SettingError
from ledgermart.llm.text import split_words
from ledgermart.operators.numbering import with_running_offset
from ledgermart.operators.skew import join_null_safe, lookup
from ledgermart.operators.staging import stage, stage_result

MAX_COPIES = 3

# This ridge penalty relaxes covariate balance when the targets make exact balance infeasible.
_RIDGE = 1e-2
_TOLERANCE = 1e-6
_MAX_STEPS = 100

# Maximum change in a multiplier per Newton step. A step must also reduce the objective.
_MAX_STEP_SIZE = 4.0
_ROUNDING_NOISE = 1e-12


class NotConvergedError(LedgerError, ArithmeticError):
    """Raised when Newton's method does not converge to the targets."""


def measure_documents(
    docs_df: DataFrame,
    covariates: Sequence[Column] = (),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Stage and return each row's `id`, `source`, `size` in words and `covariates`.

    Covariates should have low cardinality and a magnitude of about 1. A null covariate counts as
    0, null text has zero words, and a null source is treated as its own source.
    """
    values = (coalesce(value.cast("double"), lit(0.0)) for value in covariates)
    return stage(
        docs_df.select(
            col(key).alias("id"),
            col(source).alias("source"),
            F.size(split_words(text)).cast("long").alias("size"),
            array(*values).cast("array<double>").alias("covariates"),
        )
    )


def assign_cyclic_weights(stats_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights` in source order, nulls last."""
    sources_df = stage(
        stats_df.select("source", isnull("source").alias("is_null")).distinct()
    )
    ranked_df = with_running_offset(sources_df, ["is_null", "source"], lit(1), "rank")
    weight = lit(list(map(float, weights)))[(col("rank") % len(weights)).cast("int")]
    return ranked_df.select("source", weight.alias("weight"))


def compute_source_targets(
    stats_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    A total of `budget` times the corpus word count is allocated by weight. Each target is capped
    at `max_copies` times its source size, and the excess is redistributed by weight until no
    target exceeds its cap. A source without a positive weight gets a target of 0.
    """
    if budget < 0 or max_copies < 1:
        raise SettingError("A mix needs a budget of at least 0 and at least one copy")
    weight = greatest("weight", lit(0.0))
    size = col("source_size")
    sizes_df = stats_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = stage(
        join_null_safe(
            sizes_df, weights_df.select("source", "weight"), ["source"], "left"
        )
    )
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale > max_copies * size
        remaining = budget * F.sum(size) - max_copies * F.sum(
            when(is_capped, size).otherwise(0)
        )
        words_per_weight = try_divide(remaining, F.sum(when(~is_capped, weight)))
        num_capped, new_scale = sources_df.agg(
            count_if(is_capped), words_per_weight
        ).first()
        if num_capped == prev_num_capped or new_scale is None:
            break
        scale = max(scale, new_scale)
        prev_num_capped = num_capped
    target = least(weight * scale, max_copies * size)
    return sources_df.select("source", size, target.alias("target"))


def plan_mix(
    stats_df: DataFrame,
    targets_df: DataFrame,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.

    `copies` is the rate rounded down or up so that each source ends within half a document of its
    target. Rounding uses a hash of the id, so it is deterministic. Rows with no words get 0 copies.
    """

    def build_plan() -> DataFrame:
        stratum_keys = ["source", "covariates"]
        strata_df = stats_df.groupBy(*stratum_keys).agg(F.sum("size").alias("mass"))
        strata_df = stage(join_null_safe(strata_df, targets_df, ["source"], "inner"))
        rates_df = stage(_solve_sampling_rates(strata_df, max_copies).drop("mass"))
        plan_df = _round_rates_to_copies(
            stage(lookup(stats_df, rates_df, stratum_keys, spread_by="id")), seed
        )
        return plan_df.select(
            "id", "source", "size", "source_size", "target", "rate", "copies"
        )

    return stage_result(stats_df.sparkSession, build_plan)


def apply_mix(docs_df: DataFrame, plan_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeat each document by its planned number of copies, preserving all columns.

    A key identifies one document. Rows with a duplicate key, including null, each get the rounded
    mean of that key's copy counts.
    """
    copies_df = plan_df.groupBy("id").agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    rows_df = docs_df.select(col(key).alias("id"), struct("*").alias("row"))
    rows_df = lookup(
        rows_df,
        stage(copies_df.where("copies > 0")),
        ["id"],
        spread_by="row",
        how="inner",
    )
    return rows_df.select(inline(array_repeat("row", col("copies"))))


def _solve_sampling_rates(strata_df: DataFrame, cap: int) -> DataFrame:
    """Add a sampling `rate` to each stratum. Sources with a zero or capped target have fixed rates."""
    target = col("target")
    max_target = cap * col("source_size")
    total_words, target_words, num_covariates = strata_df.agg(
        F.sum("mass"),
        F.sum(try_divide(col("mass") * target, "source_size")),
        F.max(F.size("covariates")),
    ).first()
    if not target_words:
        return strata_df.withColumn("rate", lit(0.0))

    covariates = [col("covariates")[i] for i in range(num_covariates)]
    means = strata_df.agg(
        array(*(F.sum(col("mass") * x) / total_words for x in covariates))
    ).first()[0]
    dual = _DualObjective(
        strata_df, [x - mean for x, mean in zip(covariates, means)], cap, target_words
    )
    free_df = strata_df.where((target > 0) & (target < max_target))
    initial_a = free_df.select(
        "source", log(target / col("source_size")).alias("a")
    ).distinct()
    return dual.tilted(
        *dual.minimise(stage(initial_a), np.zeros(num_covariates))
    ).select(*strata_df.columns, "rate")


class _DualObjective:
    """The dual objective over a DataFrame of source multipliers `a` and a coefficient vector `b`."""

    def __init__(
        self, strata_df: DataFrame, centred: list[Column], cap: int, words: float
    ) -> None:
        self._cells = strata_df
        self._centred = centred
        self._cap = cap
        self._words = words

    def tilted(self, a: DataFrame, b: np.ndarray) -> DataFrame:
        """Return the strata with their exponential `tilt` and `rate` for the given multipliers."""
        tilt = sum(
            (x * coef for x, coef in zip(self._centred, b.tolist())), zeroifnull("a")
        )
        fixed_rate = when(col("target") > 0, float(self._cap)).otherwise(0.0)
        rate = when(isnull("a"), fixed_rate).otherwise(least(exp(tilt), lit(self._cap)))
        return join_null_safe(self._cells, a, ["source"], "left").withColumns(
            {"tilt": tilt, "rate": rate}
        )

    def minimise(self, a: DataFrame, b: np.ndarray) -> tuple[DataFrame, np.ndarray]:
        """Run Newton's method from `a` and `b`, halving each step until the objective decreases."""
        best_objective, step_size = math.inf, 1.0
        for _ in range(_MAX_STEPS):
            sources_df = stage(self._by_source(a, b))
            objective, error, b_step = self._newton_system(sources_df, b)
            if error < _TOLERANCE:
                return a, b
            if objective <= best_objective + _ROUNDING_NOISE:
                best_objective = objective
                last_accepted = (sources_df, b, b_step)
                step_size = _MAX_STEP_SIZE / np.abs(b_step).max(initial=_MAX_STEP_SIZE)
            else:
                step_size /= 2
            a, b = self._stepped(*last_accepted, step_size)
        raise NotConvergedError(
            f"The mix is still off by {error:.2g} after {_MAX_STEPS} steps"
        )

    def _by_source(self, a: DataFrame, b: np.ndarray) -> DataFrame:
        """Aggregate each source's contribution to the objective, gradient and Hessian."""
        share = col("mass") / self._words
        rate = col("rate")
        xs = self._centred
        is_free = col("a").isNotNull()
        target = col("target") / self._words
        conjugate = rate * (col("tilt") + when(is_free, 1 - log(rate)).otherwise(0))
        # A capped stratum has zero curvature; a small epsilon keeps every source's step finite.
        curvature = when(
            is_free, share * rate * when(rate < self._cap, 1.0).otherwise(_TOLERANCE)
        )
        return (
            self.tilted(a, b)
            .groupBy("source", "target", "a")
            .agg(
                (F.sum(share * conjugate) - zeroifnull("a") * target).alias(
                    "objective"
                ),
                (F.sum(share * rate) - target).alias("excess"),
                F.sum(curvature).alias("bend"),
                _sums_as_array([share * rate * x for x in xs]).alias("imbalance"),
                _sums_as_array([curvature * x for x in xs]).alias("coupling"),
                _sums_as_array([curvature * x * y for x in xs for y in xs]).alias(
                    "moments"
                ),
            )
        )

    def _newton_system(
        self, sources_df: DataFrame, b: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        """Return the objective, the largest constraint violation and the Newton step for `b`."""
        dims = range(len(b))
        excess = col("excess")
        curvature = col("bend")
        imbalance, coupling, moments = map(col, ("imbalance", "coupling", "moments"))
        schur_terms = [
            moments[row * len(b) + column]
            - coupling[row] * coupling[column] / curvature
            for row in dims
            for column in dims
        ]
        objective, max_target_error, gradient, gradient_correction, schur = (
            sources_df.agg(
                F.sum("objective"),
                F.max(try_divide(F.abs(excess) * self._words, "target")),
                _sums_as_array([imbalance[i] for i in dims]),
                _sums_as_array([coupling[i] * excess / curvature for i in dims]),
                _sums_as_array(schur_terms),
            ).first()
        )
        gradient = np.array(gradient) + _RIDGE * b
        hessian = np.reshape(schur, (len(b), len(b))) + _RIDGE * np.eye(len(b))
        step = -np.linalg.solve(hessian, gradient - gradient_correction)
        return (
            objective + _RIDGE * b @ b / 2,
            np.abs(gradient).max(initial=max_target_error),
            step,
        )

    @staticmethod
    def _stepped(
        sources_df: DataFrame, b: np.ndarray, b_step: np.ndarray, step_size: float
    ) -> tuple[DataFrame, np.ndarray]:
        damped_curvature = greatest(col("bend"), F.abs("excess") / _MAX_STEP_SIZE)
        cross_term = sum(
            col("coupling")[i] * step for i, step in enumerate(b_step.tolist())
        )
        new_a = col("a") - step_size * (
            try_divide("excess", damped_curvature) + cross_term / col("bend")
        )
        return sources_df.select("source", new_a.alias("a")), b + step_size * b_step


def _sums_as_array(values: Sequence[Column]) -> Column:
    return array(*(zeroifnull(F.sum(value)) for value in values)).cast("array<double>")


def _round_rates_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Convert rates to `copies`, rounding up in Pareto order until each source meets its target.

    With Pareto sampling (Rosen, 1997), a row's probability of being rounded up is approximately the
    fractional part of its rate. Once the next row no longer fits, the remaining gap is filled by
    the row closest to it in size.
    """
    size, base_copies = col("size"), floor("rate")
    fraction = col("rate") - base_copies
    uniform = (pmod(xxhash64(lit(seed), "id"), 2**32) + 0.5) / 2**32
    pareto_key = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    eligible_size = when(fraction > 0, size).otherwise(0)
    order_by = ["source", "turn", "id", "size"]
    ranked_df = stage(
        with_running_offset(
            rates_df.withColumn("turn", pareto_key), order_by, eligible_size, "before"
        )
    )
    shortfall = first("target") - F.sum(base_copies * size)
    limits_df = stage(
        ranked_df.groupBy("source").agg((F.min("before") + shortfall).alias("limit"))
    )
    with_limit_df = lookup(ranked_df, limits_df, ["source"], spread_by="id")

    offset, gap = col("before"), col("gap")
    within_limit = offset + size <= col("limit")
    overflow_df = with_limit_df.where((eligible_size > 0) & ~within_limit)
    gaps_df = stage(
        overflow_df.groupBy("source").agg(F.max(col("limit") - offset).alias("gap"))
    )
    best_fit_df = stage(
        lookup(overflow_df, gaps_df, ["source"], spread_by="id", probe=ranked_df)
        .where(size < 2 * gap)
        .groupBy("source")
        .agg(F.min(struct(F.abs(size - gap), offset))["before"].alias("closer"))
    )
    rounds_up = (fraction > 0) & (within_limit | offset.eqNullSafe(col("closer")))
    copies = (
        when(size > 0, base_copies + rounds_up.cast("int")).otherwise(0).cast("int")
    )
    joined_df = lookup(
        with_limit_df, best_fit_df, ["source"], spread_by="id", probe=ranked_df
    )
    return joined_df.withColumn("copies", copies)
