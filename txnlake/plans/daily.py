"""End-to-end daily pipeline, intended to be called by a scheduler."""

import logging

from txnlake.lake import Lake
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.plans.ingest import Feeds, ingest_feeds
from txnlake.plans.models import predict_day, train_day
from txnlake.plans.process import process_day

log = logging.getLogger(__name__)

STAGES = ("ingest", "process", "train", "predict")


def run_day(
    lake: Lake,
    day: str,
    feeds: Feeds,
    spec: FeatureSpec = DEFAULT_FEATURES,
    mirror: Lake | None = None,
    start_at: str = "ingest",
) -> None:
    """Ingest a day's REST responses and files, process them, train the classifier and predict.

    A stage failure is logged and re-raised, so downstream stages don't run. Stages share state only
    through the lake, so a failed run can resume from any stage with `start_at`. A full rerun is
    also safe, because processing deduplicates rows that were ingested twice.
    """
    actions = {
        "ingest": lambda: ingest_feeds(feeds, lake.raw, day),
        "process": lambda: process_day(lake, day, mirror=mirror),
        "train": lambda: train_day(lake, day, spec, mirror),
        "predict": lambda: predict_day(lake, day, mirror),
    }
    if start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at!r}; choose from {', '.join(STAGES)}")
    for stage in STAGES[STAGES.index(start_at) :]:
        try:
            actions[stage]()
        except Exception as error:
            log.error("the run for %s stopped in stage %r: %s", day, stage, error)
            raise
