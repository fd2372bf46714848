"""Train models on the processed table and write predictions."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from txnlake.lake import Lake
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.ml.model import LogisticModel
from txnlake.ml.scoring import validate_and_score_requests, score
from txnlake.ml.training import TrainingResult, fit, fit_groups
from txnlake.plans.publish import try_copy, publish_table

log = logging.getLogger(__name__)


def train_day(
    lake: Lake,
    day: str | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
    mirror: Lake | None = None,
) -> LogisticModel:
    """Train a model on one event date, save it under that date and make it the current model.

    `day` defaults to the progress marker's date, falling back to today. Raises `DataError` without
    saving anything if the table is missing, the partition is empty or there is only one class.
    """
    day, df = lake.read_day(day)
    model = replace(fit(df, spec), dt=day)
    lake.models.save(model)
    log.info(
        "trained on %d rows of %s in %d passes",
        model.training_rows,
        day,
        model.iterations,
    )
    if mirror:
        try_copy(mirror.models.path, lambda: mirror.models.save(model))
    return model


def train_days(
    lake: Lake, days: Sequence[str], spec: FeatureSpec = DEFAULT_FEATURES
) -> TrainingResult:
    """Train and save one model per event date, sharing passes over the data.

    The model with the latest date becomes the current model.
    """
    result = fit_groups(lake.processed.read(dt=days), "dt", spec)
    models = {day: replace(model, dt=day) for day, model in result.models.items()}
    skipped = {
        day: result.skipped.get(day, "no rows") for day in days if day not in models
    }
    for day, model in models.items():
        lake.models.save(model, make_current=day == max(models))
    for day, reason in skipped.items():
        log.warning("no model for %s: %s", day, reason)
    return TrainingResult(models, skipped)


def predict_day(lake: Lake, day: str | None = None, mirror: Lake | None = None) -> str:
    """Score one event date with the current model, overwrite its predictions and return the date.

    `day` has the same default as in `train_day`. Raises `EmptyDay` without writing
    anything if the partition is empty.
    """
    day, df = lake.read_day(day)
    lake.predictions.replace(score(df, lake.models.load()), dt=[day])
    if mirror:
        publish_table(lake.predictions, mirror.predictions.path, [day])
    return day


def rescore_all(lake: Lake) -> None:
    """Rescore all stored dates with the current model and overwrite their predictions."""
    lake.predictions.write(
        score(lake.processed.read(), lake.models.load()), "overwrite"
    )


def score_requests(lake: Lake, requests_df: DataFrame) -> DataFrame:
    """Validate batch or streaming requests and score the valid ones with the current model."""
    return validate_and_score_requests(requests_df, lake.models.load())
