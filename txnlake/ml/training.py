"""Train classifiers, either individually or together in shared passes over the data.

Training minimizes `strength` times the summed log loss plus half the sum of the squared weights.
The intercept is not regularized. A fit that fails to converge never produces a model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnlake.errors import Untrainable
from txnlake.functions.evaluation import evaluate_once
from txnlake.functions.timestamps import format_iso_timestamp
from txnlake.ml import newton
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec, profile_groups
from txnlake.ml.model import LogisticModel

MAX_ITERATIONS = 500


@dataclass(frozen=True)
class TrainingResult:
    """Trained models by group key, and the reason for each skipped group."""

    models: dict[object, LogisticModel]
    skipped: dict[object, str]


def fit(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES, strength: float = 1.0
) -> LogisticModel:
    """Fit one model on all rows. Raises `Untrainable` if either class is missing."""
    return fit_regularization_path(df, [strength], spec)[0]


def fit_regularization_path(
    df: DataFrame, strengths: Sequence[float], spec: FeatureSpec = DEFAULT_FEATURES
) -> list[LogisticModel]:
    """Fit one model on all rows for each value in `strengths`."""
    # Spark would constant-fold a plain literal, leaving downstream joins without a join key.
    df = df.withColumn("_all", evaluate_once(lit(0)))
    group_col = col("_all")
    profile = profile_groups(df, spec, group_col).get(0)
    if profile is None or profile.obstacle:
        raise Untrainable(
            profile.obstacle if profile else "there are no rows to train on"
        )
    states = [newton.FitState(0, profile, strength) for strength in strengths]
    newton.solve(df, group_col, states, MAX_ITERATIONS)
    for state in states:
        if not state.converged:
            raise Untrainable(_non_convergence_message(state))
    return list(map(_build_model, states))


def fit_groups(
    df: DataFrame, by: str, spec: FeatureSpec = DEFAULT_FEATURES
) -> TrainingResult:
    """Fit one model per value of `by`, each with its own feature scaling and categories."""
    profiles = dict(sorted(profile_groups(df, spec, col(by)).items()))
    skipped = {
        key: profile.obstacle for key, profile in profiles.items() if profile.obstacle
    }
    trainable_keys = [key for key in profiles if key not in skipped]
    states = [newton.FitState(key, profiles[key], 1.0) for key in trainable_keys]
    if states:
        newton.solve(
            df.filter(col(by).isin(trainable_keys)), col(by), states, MAX_ITERATIONS
        )
    skipped |= {
        state.key: _non_convergence_message(state)
        for state in states
        if not state.converged
    }
    return TrainingResult(
        {state.key: _build_model(state) for state in states if state.converged}, skipped
    )


def _non_convergence_message(state: newton.FitState) -> str:
    return f"the fit was short of its minimum after {state.iterations} passes"


def _build_model(state: newton.FitState) -> LogisticModel:
    training_stats = (state.profile.rows, state.iterations, state.objective)
    return LogisticModel(
        state.profile.encoding,
        *state.solution(),
        *training_stats,
        format_iso_timestamp(),
    )
