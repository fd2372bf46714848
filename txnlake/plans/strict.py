"""Fail-fast daily pipeline that does not publish incomplete days.

If a feed has no deliveries for a day, or any of them is rejected, it ingests nothing for that day
and blocks the downstream stages. Stage results are stored in the lake, so rerunning a day resumes
it and skips the stages that already succeeded.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from txnlake.errors import StageFailedError
from txnlake.functions.timestamps import calendar_day
from txnlake.lake import Lake
from txnlake.ml.features import DEFAULT_FEATURES, FeatureSpec
from txnlake.ml.scoring import with_prediction, with_margin
from txnlake.ml.training import fit_groups
from txnlake.plans.ingest import (
    Feeds,
    ingest_files,
    ingest_responses,
    read_rejection_reports,
)
from txnlake.plans.process import process_days
from txnlake.plans.publish import try_copy, publish_table
from txnlake.session import collect_distinct_days
from txnlake.sources import rest
from txnlake.sources.tables import materialized

log = logging.getLogger(__name__)

OK, FAILED, BLOCKED = "ok", "failed", "blocked"
INGEST_STAGES = ("ingest_api", "ingest_files")
# Stages in execution order, each mapped to the upstream stages that must succeed first.
STAGE_DEPENDENCIES = {
    "ingest_api": (),
    "ingest_files": (),
    "process": INGEST_STAGES,
    "train": ("process",),
    "predict": ("train",),
}


@dataclass(frozen=True)
class StageResult:
    """A stage's status for one day, with its row count or failure reason.

    `rows` counts the rows ingested, stored, trained on or scored, depending on the stage.
    """

    status: str
    rows: int = 0
    reason: str | None = None


def run_day(
    lake: Lake,
    day: str,
    feeds: Feeds,
    spec: FeatureSpec = DEFAULT_FEATURES,
    mirror: Lake | None = None,
) -> None:
    """Run or resume one day. Raises `StageFailedError` if any stage fails."""
    (results,) = run_days(lake, [day], feeds, spec, mirror).values()
    failures = [
        f"{stage}: {res.reason}"
        for stage, res in results.items()
        if res.status == FAILED
    ]
    if failures:
        raise StageFailedError(f"the run for {day} failed in {'; '.join(failures)}")


def run_days(
    lake: Lake,
    days: Sequence[str],
    feeds: Feeds,
    spec: FeatureSpec = DEFAULT_FEATURES,
    mirror: Lake | None = None,
    stages: Sequence[str] = tuple(STAGE_DEPENDENCIES),
) -> dict[str, dict[str, StageResult]]:
    """Run or resume multiple days as a batch, and return the results by day and stage.

    A failure is logged and blocks only the affected day. Day D trains on and scores the rows of
    event day D that had landed by D, so the result is the same as running the days sequentially.
    """
    runner = _StageRunner(lake, feeds, spec, mirror)
    results = {
        day: {
            stage: StageResult(**entry)
            for stage, entry in lake.progress.stage_log(day).items()
        }
        for day in sorted(map(calendar_day, days))
    }

    def get_statuses(day: str, *stage_names: str) -> set[str | None]:
        return {
            results[day][name].status if name in results[day] else None
            for name in stage_names
        }

    for stage, upstream in STAGE_DEPENDENCIES.items():
        unfinished = [day for day in results if get_statuses(day, stage) != {OK}]
        updates = {
            day: StageResult(BLOCKED)
            for day in unfinished
            if get_statuses(day, *upstream) - {OK, None}
        }
        ready = [day for day in unfinished if get_statuses(day, *upstream) <= {OK}]
        if ready and stage in stages:
            updates |= getattr(runner, stage)(ready)
        for day, result in updates.items():
            results[day][stage] = result
            lake.progress.note_stage(day, stage, asdict(result))
            if result.status == FAILED:
                log.error("stage %r failed for %s: %s", stage, day, result.reason)
    return results


def exclude_rejected_deliveries(feeds: Feeds, lake: Lake) -> Feeds:
    """Filter out previously rejected deliveries so their days can be resumed without them."""

    def drop_rejected(
        feed_df: DataFrame | None, source: str, join_key: str
    ) -> DataFrame | None:
        rejections_df = read_rejection_reports(lake.raw, source)
        if feed_df is None or rejections_df is None:
            return feed_df
        return feed_df.join(rejections_df, [join_key, "ingest_dt"], "left_anti")

    return Feeds(
        urls=drop_rejected(feeds.urls, "api", "fetch_id"),
        responses=drop_rejected(feeds.responses, "api", "fetch_id"),
        files=drop_rejected(feeds.files, "files", "drop_id"),
    )


@dataclass(frozen=True)
class _StageRunner:
    """Stage implementations. Each takes the days ready to run and returns a result per day."""

    lake: Lake
    feeds: Feeds
    spec: FeatureSpec
    mirror: Lake | None

    def ingest_api(self, days: list[str]) -> dict[str, StageResult]:
        urls = self.feeds.urls
        responses = self.feeds.responses
        with ExitStack() as stack:
            if urls is not None:
                lazy_responses = rest.fetch(urls.filter(col("ingest_dt").isin(days)))
                fetched = stack.enter_context(materialized(lazy_responses))
                responses = (
                    fetched
                    if responses is None
                    else responses.unionByName(fetched, True)
                )
            return self._ingest(ingest_responses, responses, "api", days)

    def ingest_files(self, days: list[str]) -> dict[str, StageResult]:
        return self._ingest(ingest_files, self.feeds.files, "files", days)

    def process(self, days: list[str]) -> dict[str, StageResult]:
        validation = process_days(self.lake, days, self.mirror)
        passed = {
            day: StageResult(OK, validation.outcomes[day].rows)
            for day in validation.passed
        }
        return passed | _build_failure_results(validation.failed)

    def train(self, days: list[str]) -> dict[str, StageResult]:
        trained = fit_groups(self._known_rows(days), "dt", self.spec)
        models = [replace(model, dt=day) for day, model in trained.models.items()]

        def save_models(lake: Lake) -> None:
            for model in models:
                lake.models.save(model, make_current=model is models[-1])

        save_models(self.lake)
        if self.mirror:
            try_copy(self.mirror.models.path, lambda: save_models(self.mirror))
        failures = _build_failure_results(
            dict.fromkeys(days, "there are no rows to train on") | trained.skipped
        )
        return failures | {
            model.dt: StageResult(OK, model.training_rows) for model in models
        }

    def predict(self, days: list[str]) -> dict[str, StageResult]:
        models = list(map(self.lake.models.load, days))
        predictions = self.lake.predictions
        model_index = array_position(lit(days), col("dt")).cast("int") - 1
        scored_df = with_prediction(
            with_margin(self._known_rows(days), models, model_index)
        )
        predictions.replace(scored_df, dt=days)
        if self.mirror:
            publish_table(predictions, self.mirror.predictions.path, days)
        counts = dict(predictions.read(dt=days).groupBy("dt").count().collect())
        return {day: StageResult(OK, counts.get(day, 0)) for day in days}

    def _ingest(
        self,
        job: Callable[..., DataFrame],
        df: DataFrame | None,
        source: str,
        days: list[str],
    ) -> dict[str, StageResult]:
        no_delivery = dict.fromkeys(days, "there is no delivery")
        if df is None:
            return _build_failure_results(no_delivery)
        df, counts_before = df.filter(col("ingest_dt").isin(days)), self._raw_lines(
            source, days
        )
        rejections_df = job(df, self.lake.raw, whole_days=True)
        summary = expr("concat(count(*), ' rejected, for example as ', min(reason))")
        errors = dict(rejections_df.groupBy("ingest_dt").agg(summary).collect())
        accepted_days = [
            day for day in collect_distinct_days(df, "ingest_dt") if day not in errors
        ]
        ingested_counts = self._raw_lines(source, accepted_days) - counts_before
        return _build_failure_results(no_delivery | errors) | {
            day: StageResult(OK, ingested_counts[day]) for day in accepted_days
        }

    def _raw_lines(self, source: str, days: list[str]) -> Counter:
        existing_days = list(filter(self.lake.raw.has_day, days))
        if not existing_days:
            return Counter()
        lines_df = self.lake.raw.lines(existing_days).filter(col("source") == source)
        return Counter(dict(lines_df.groupBy("ingest_dt").count().collect()))

    def _known_rows(self, days: list[str]) -> DataFrame:
        return self.lake.processed.read(dt=days).filter("ingest_dt <= dt")


def _build_failure_results(reasons: dict[str, object]) -> dict[str, StageResult]:
    return {
        day: StageResult(FAILED, reason=str(reason)) for day, reason in reasons.items()
    }
