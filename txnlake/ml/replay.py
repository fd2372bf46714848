"""Point-in-time replay of logged requests against the model that was current when each arrived."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros

from txnlake.functions.timestamps import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    to_epoch_day,
)
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.ml.model import LogisticModel
from txnlake.ml.scoring import with_prediction, with_margin
from txnlake.ml.training import fit_groups
from txnlake.operators.requests import validate
from txnlake.session import create_lookup_df

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
_MAX_TIMESTAMP_MICROS = 2**63 - 1

# Identifies a processing run: (write timestamp in microseconds, ingest date).
RunKey = tuple[int, str]


def train_models_by_run(
    processed_df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> dict[RunKey, LogisticModel]:
    """Train one model per run, using the rows for its date that were stored as of that run.

    There are only a few runs per day, regardless of data volume. Runs whose training data lacks
    either class are skipped.
    """
    run_rows = (
        processed_df.select(unix_micros("ingest_ts"), "ingest_dt").distinct().collect()
    )
    runs = sorted(map(tuple, run_rows))
    runs_df = create_lookup_df(
        processed_df.sparkSession,
        ((run_no, *run) for run_no, run in enumerate(runs)),
        "run_no int, run_at bigint, dt string",
    )
    train_df = processed_df.join(runs_df, "dt").filter(
        unix_micros("ingest_ts") <= col("run_at")
    )
    result = fit_groups(train_df, "run_no", spec)
    return {runs[run_no]: model for run_no, model in result.models.items()}


def score_as_of(
    requests_df: DataFrame, models: dict[RunKey, LogisticModel]
) -> DataFrame:
    """Score each valid request with the latest model as of its `received_at`.

    Adds `model_dt`, `model_ts`, the score and the prediction. All are null for requests that
    predate the first model.
    """
    runs = sorted(models)
    intervals_df = create_lookup_df(
        requests_df.sparkSession,
        _validity_intervals_by_day(runs),
        "_day int, _model int, _from bigint, _until bigint, model_dt string",
    )
    # Using the day as a join key makes this an equi-join with a few candidates per request.
    day = least(
        to_epoch_day(col("received_at")),
        lit(runs[-1][0] // _MICROS_PER_DAY if runs else 0),
    )
    ts = unix_micros("received_at")
    join_condition = (day == col("_day")) & (ts >= col("_from")) & (ts < col("_until"))
    matched_df = (
        validate(requests_df)
        .filter("valid")
        .join(intervals_df, join_condition, "left")
        .withColumn("model_ts", timestamp_micros("_from"))
        .select(*requests_df.columns, "model_dt", "model_ts", "_model")
    )
    if runs:
        scored_df = with_margin(
            matched_df, [models[run] for run in runs], col("_model")
        )
    else:
        scored_df = matched_df.withColumn("margin", lit(None).cast("double"))
    return with_prediction(scored_df).drop("_model")


def _validity_intervals_by_day(runs: Sequence[RunKey]) -> Iterator[tuple]:
    """Yield each model's validity interval once per day it spans, up to the last run's day."""
    end_times = [*(start for start, _ in runs[1:]), _MAX_TIMESTAMP_MICROS]
    for model_index, ((start, ingest_dt), end) in enumerate(zip(runs, end_times)):
        for day in range(
            start // _MICROS_PER_DAY, min(end, runs[-1][0]) // _MICROS_PER_DAY + 1
        ):
            yield day, model_index, start, end, ingest_dt
