"""Quasi-Newton solver for logistic regression, using one aggregation per pass over the data.

The classes are nearly separable, so first-order methods need dozens or hundreds of passes. Here
each pass also sums the curvature per category. That gives the full Hessian except for the cross
terms between categorical features, which are approximated and then corrected from recent steps as
in L-BFGS. Each pass returns a few values per weight, each step is linear in the number of weights,
and any number of models of any dimension can share one or two dozen passes.
"""

import json
import math
from collections import deque
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
)

from txnlake.ml.features import FeatureSpec, TrainingProfile, with_category_lookup
from txnlake.session import create_lookup_df, persisted

# Convergence tolerance on the gradient norm, which bounds the weight error under the L2 penalty.
# The per-row term allows for rounding error in sums over very many rows.
_GRADIENT_TOLERANCE = 1e-4
_TOLERANCE_PER_ROW = 1e-10
# Accept a step if it achieves this fraction of the decrease predicted by the gradient.
_ARMIJO_COEFFICIENT = 0.1
_SUMMATION_TOLERANCE = 1e-11
_MIN_STEP_SIZE = 1e-9
# While the predicted decrease exceeds this fraction of the objective, a unit step undershoots,
# so the step size is doubled.
_FAR_FROM_MINIMUM_THRESHOLD = 0.2
# Past steps reflect the Hessian only while the relative change in total curvature is below this.
_STABLE_CURVATURE_THRESHOLD = 0.2
_STEP_HISTORY_SIZE = 20


class FitState:
    """Optimizer state for a single model.

    `point` holds the feature weights followed by the intercept. Numeric features are centered
    during fitting, which only shifts the intercept and keeps the Hessian well conditioned.
    """

    def __init__(self, key: object, profile: TrainingProfile, strength: float):
        self.key = key
        self.profile = profile
        self.strength = strength
        self.point = np.zeros(profile.encoding.width + 1)
        self.objective = math.inf
        self.iterations = 0
        self.converged = False
        self._step = np.zeros_like(self.point)
        self._length = 2.0
        self._promise = 0.0
        self._gradient = np.zeros_like(self.point)
        self._curvature = math.inf
        self._history = deque(maxlen=_STEP_HISTORY_SIZE)
        # Indices of the terms present in every row: the numeric features and the intercept.
        self._dense = [*range(len(profile.means)), len(self.point) - 1]

    @property
    def trial(self) -> np.ndarray:
        """The candidate point to evaluate in the next pass."""
        return self.point + self._length * self._step

    def can_improve(self, max_iterations: int) -> bool:
        """Return True unless the fit has converged, stalled or reached the iteration limit."""
        is_stalled = self._length < _MIN_STEP_SIZE
        return not (self.converged or is_stalled) and self.iterations < max_iterations

    def solution(self) -> tuple[float, tuple[float, ...]]:
        """Return the intercept and weights for uncentered features."""
        scaled_means = np.divide(self.profile.means, self.profile.encoding.divisors)
        intercept = self.point[-1] - self.point[: len(scaled_means)] @ scaled_means
        return float(intercept), tuple(self.point[:-1].tolist())

    def advance(self, term_indices: np.ndarray, sums: np.ndarray) -> None:
        """Run one iteration using `_loss_and_derivative_sums` evaluated at `trial`.

        Accept the trial point if it meets the Armijo condition; otherwise halve the step size.
        """
        self.iterations += 1
        term_sums = np.zeros((len(self.point), sums.shape[1]))
        term_sums[term_indices] = self.strength * sums
        loss, residuals, curvatures = np.split(
            term_sums, [1, len(self._dense) + 1], axis=1
        )
        weights = np.append(self.trial[:-1], 0.0)
        objective = float(loss[-1, 0] + weights @ weights / 2)
        required_decrease = _ARMIJO_COEFFICIENT * min(self._length, 1.0) * self._promise
        if (
            not objective
            <= self.objective * (1 + _SUMMATION_TOLERANCE) - required_decrease
        ):
            self._length /= 2
            return

        gradient = weights + residuals[:, -1]
        gradient[self._dense] = weights[self._dense] + residuals[-1]
        point_delta = self.trial - self.point
        grad_delta = gradient - self._gradient
        is_stable = math.isclose(
            curvatures[-1, -1], self._curvature, rel_tol=_STABLE_CURVATURE_THRESHOLD
        )
        if is_stable and point_delta @ grad_delta > 0:
            self._history.append((point_delta, grad_delta))
        else:
            self._history.clear()
        self.point, self.objective = self.trial, objective
        self._gradient, self._curvature = gradient, curvatures[-1, -1]

        self._step = -self._corrected(self._estimated_inverse(curvatures), gradient)
        self._promise = -float(gradient @ self._step)
        should_double = (
            self._length > 1 and self._promise > _FAR_FROM_MINIMUM_THRESHOLD * objective
        )
        self._length = 2.0 if should_double else 1.0
        tolerance = (
            _GRADIENT_TOLERANCE + _TOLERANCE_PER_ROW * self.strength * self.profile.rows
        )
        self.converged = bool(np.linalg.norm(gradient) <= tolerance)
        if self.converged:
            # This close to the minimum, the final step needs no line search. The extra precision
            # matters for rows with very large feature values.
            self.point, self.objective = (
                self.point + self._step,
                objective - self._promise / 2,
            )

    def _estimated_inverse(
        self, curvatures: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the approximate inverse Hessian to a vector.

        Assumes categorical features interact only through the dense terms. After eliminating those
        terms, each feature's block is a diagonal matrix minus a low-rank matrix.
        """
        size, dense_idx = len(self._dense), self._dense
        dense_block = np.zeros((size, size))
        for (i, j), total in zip(_factor_index_pairs(size - 1), curvatures[-1]):
            dense_block[i, j] = dense_block[j, i] = total + (i == j < size - 1)
        border = curvatures[
            :, [j == size - 1 for _, j in _factor_index_pairs(size - 1)]
        ]
        border[dense_idx] = 0
        diagonal = 1 + border[:, -1]

        def apply_inverse(vector: np.ndarray) -> np.ndarray:
            result = (
                vector - border @ np.linalg.solve(dense_block, vector[dense_idx])
            ) / diagonal
            for start, end in pairwise(self.profile.encoding.offsets):
                block = border[start:end]
                scaled = border[start:end] / diagonal[start:end, None]
                shift = np.linalg.solve(
                    dense_block - block.T @ scaled, block.T @ result[start:end]
                )
                result[start:end] += scaled @ shift
            result[dense_idx] = np.linalg.solve(
                dense_block, vector[dense_idx] - border.T @ result
            )
            return result

        return apply_inverse

    def _corrected(
        self, apply_inverse: Callable[[np.ndarray], np.ndarray], vector: np.ndarray
    ):
        """Return `apply_inverse(vector)`, corrected by the L-BFGS two-loop recursion."""
        alphas = []
        for point_delta, grad_delta in reversed(self._history):
            alphas.append(point_delta @ vector / (point_delta @ grad_delta))
            vector = vector - alphas[-1] * grad_delta
        result = apply_inverse(vector)
        for (point_delta, grad_delta), alpha in zip(self._history, reversed(alphas)):
            result += (
                alpha - grad_delta @ result / (point_delta @ grad_delta)
            ) * point_delta
        return result


def solve(
    df: DataFrame, group_col: Column, fits: Sequence[FitState], max_iterations: int
) -> None:
    """Optimize each fit in place over the rows where `group_col` equals its key."""
    profiles = {fit.key: fit.profile for fit in fits}
    spec = fits[0].profile.encoding.spec
    # Index -1 is the intercept, the last element of `point`. Its sums cover all rows.
    term = explode(
        array(lit(-1), *(f"p{index}" for index in range(len(spec.categorical))))
    )
    agg_exprs = _loss_and_derivative_sums(len(spec.numeric))

    with persisted(
        _aggregate_training_points(df, group_col, profiles, spec)
    ) as points_df:
        while active_fits := [fit for fit in fits if fit.can_improve(max_iterations)]:
            trials = {key: [] for key in profiles}
            for fit_index, fit in enumerate(active_fits):
                trials[fit.key].append({"fit": fit_index, "w": fit.trial.tolist()})
            scored_df = _score_trials(
                points_df, list(trials.values()), spec
            ).withColumn("term", term)
            sums = np.array(
                scored_df.groupBy("fit", "term").agg(*agg_exprs).collect(), dtype=float
            )
            for fit_index, fit in enumerate(active_fits):
                fit_sums = sums[sums[:, 0] == fit_index]
                fit.advance(fit_sums[:, 1].astype(int), fit_sums[:, 2:])


def _aggregate_training_points(
    df: DataFrame,
    group_col: Column,
    profiles: dict[object, TrainingProfile],
    spec: FeatureSpec,
) -> DataFrame:
    """Count rows (`copies`) and positive labels (`positives`) per group and feature combination.

    Prices and categories repeat, so the result grows much more slowly than the input. Numeric
    features are standardized as `x0`, `x1`, ..., and categories are indexed as `p0`, `p1`, ...
    """
    feature_cols = dict.fromkeys((*spec.numeric, *spec.categorical))
    points_df = (
        df.withColumn("_key", group_col)
        .groupBy("_key", *feature_cols)
        .agg(
            count("*").alias("_copies"),
            count_if(spec.is_positive()).alias("_positives"),
        )
    )
    groups_df = create_lookup_df(
        df.sparkSession,
        (
            (key, group_no, profile.means, profile.encoding.divisors)
            for group_no, (key, profile) in enumerate(profiles.items())
        ),
        f"_key {points_df.schema['_key'].dataType.simpleString()}, _group_no int, "
        "_means array<double>, _divisors array<double>",
    )
    points_df = points_df.join(groups_df, "_key")
    columns = ["_group_no AS group_no", "_copies AS copies", "_positives AS positives"]
    for index, name in enumerate(spec.numeric):
        columns.append(
            f"(double(`{name}`) - _means[{index}]) / _divisors[{index}] AS x{index}"
        )
    for index, name in enumerate(spec.categorical):
        lookups = [profile.encoding.positions(index) for profile in profiles.values()]
        points_df = with_category_lookup(
            points_df, name, lookups, f"_p{index}", "int", col("_group_no")
        )
        columns.append(f"_p{index} AS p{index}")
    return points_df.selectExpr(*columns)


def _score_trials(
    points_df: DataFrame, trials: list[list[dict]], spec: FeatureSpec
) -> DataFrame:
    """Return one row per point and trial in its group, with margin `z` and probability `p`."""
    # Spark constant-folds this expression, so each pass avoids a join and reuses the compiled code.
    trials_by_group = from_json(
        lit(json.dumps(trials)), "array<array<struct<fit int, w array<double>>>>"
    )
    margin_terms = [
        "element_at(w, -1)",
        *(f"w[{index}] * x{index}" for index in range(len(spec.numeric))),
        *(f"w[p{index}]" for index in range(len(spec.categorical))),
    ]
    return (
        points_df.select("*", inline(get(trials_by_group, "group_no")))
        .selectExpr("*", f"{' + '.join(margin_terms)} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
    )


def _loss_and_derivative_sums(num_numeric: int) -> list[Column]:
    """Build sums for the log loss, the gradient per factor and the Hessian per factor pair."""
    factors = _factor_exprs(num_numeric)
    summands = [
        "copies * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z",
        *(f"(copies * p - positives) * {factor}" for factor in factors),
        *(
            f"copies * p * (1 - p) * {factors[i]} * {factors[j]}"
            for i, j in _factor_index_pairs(num_numeric)
        ),
    ]
    return [expr(f"sum({term})") for term in summands]


def _factor_exprs(num_numeric: int) -> list[str]:
    """Return the weight multipliers: each numeric feature, then 1 for indicators and intercept."""
    return [*(f"x{index}" for index in range(num_numeric)), "1"]


def _factor_index_pairs(num_numeric: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(num_numeric + 1), 2))
