"""Process landing days from raw rows into the processed table, metrics, exports and marker.

A run has two phases. The first cleans and validates the rows, records a write intent, writes the
rows, and marks their days as pending. The second derives all other outputs from the stored data.
Writes are idempotent: each overwrites the previous output of the same landing day, so either phase
can be retried after an interruption.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txnlake.errors import ContractViolationError
from txnlake.functions.timestamps import calendar_day
from txnlake.lake import Lake
from txnlake.operators.cleaning import clean
from txnlake.operators.contracts import STANDARD_CONTRACT, Contract, ValidationResult
from txnlake.operators.metrics import finish, merge_totals, totals
from txnlake.plans.publish import mirror_landing_days
from txnlake.schema import METRIC_KEYS
from txnlake.session import run_concurrently, persisted

log = logging.getLogger(__name__)

MAX_DAYS_PER_BATCH = 16


@dataclass(frozen=True)
class DailyValidationResults:
    """Contract validation results for each landing day, in date order."""

    outcomes: dict[str, ValidationResult]

    @property
    def passed(self) -> list[str]:
        return [day for day, result in self.outcomes.items() if not result.violation]

    @property
    def failed(self) -> dict[str, ContractViolationError]:
        return {
            day: result.violation
            for day, result in self.outcomes.items()
            if result.violation
        }


def process_day(
    lake: Lake,
    day: str,
    output_format: str | None = None,
    mirror: Lake | None = None,
    contract: Contract = STANDARD_CONTRACT,
) -> None:
    """Process the raw files of one landing day, and copy the outputs to `mirror` if given.

    Raises `MissingInputError` if the day has no files. Raises `ContractViolationError`, before
    anything is written, if its cleaned rows violate the contract.
    """
    lake = lake.with_format(output_format)
    day = calendar_day(day)
    validation = process_days(lake, [day], mirror, contract)
    if validation.failed:
        raise validation.failed[day]


def backfill(
    lake: Lake,
    first_day: str | None = None,
    last_day: str | None = None,
    mirror: Lake | None = None,
    contract: Contract = STANDARD_CONTRACT,
    days_at_once: int = MAX_DAYS_PER_BATCH,
) -> DailyValidationResults:
    """Process all landing days in an inclusive range, skipping days that fail validation."""
    days = [
        day
        for day in lake.raw.days()
        if calendar_day(first_day or day) <= day <= calendar_day(last_day or day)
    ]
    if not days:
        log.warning("%s has no landing days in the given range", lake.raw.path)
        return DailyValidationResults({})
    return process_days(lake, days, mirror, contract, days_at_once)


def reprocess_stale_days(
    lake: Lake, mirror: Lake | None = None, contract: Contract = STANDARD_CONTRACT
) -> DailyValidationResults:
    """Process only the landing days that are new or whose raw files grew since their last run.

    A day that fails validation keeps its stored rows, does not block other days, and is not retried
    until it receives more raw data.
    """
    raw_sizes = lake.raw.sizes(lake.raw.days())
    recorded_sizes = lake.progress.raw_sizes()
    stale_days = [
        day for day, size in raw_sizes.items() if size != recorded_sizes.get(day)
    ]
    if not stale_days:
        return DailyValidationResults({})
    validation = process_days(lake, stale_days, mirror, contract)
    lake.progress.note_raw_sizes({day: raw_sizes[day] for day in validation.failed})
    return validation


def process_days(
    lake: Lake,
    days: Sequence[str],
    mirror: Lake | None = None,
    contract: Contract = STANDARD_CONTRACT,
    days_at_once: int = MAX_DAYS_PER_BATCH,
) -> DailyValidationResults:
    """Process landing days from their raw files, and record the input size of each valid day.

    Days are cached and processed in batches of up to `days_at_once`.
    """
    outcomes = {}
    for start in range(0, len(days), days_at_once):
        batch_days = sorted(days)[start : start + days_at_once]
        # Capture sizes before reading, so a file that lands during the run makes its day stale.
        raw_sizes = lake.raw.sizes(batch_days)
        validation = process_rows(
            lake, lake.raw.read(batch_days), batch_days, mirror, contract
        )
        lake.progress.note_raw_sizes(
            {day: raw_sizes.get(day, 0) for day in validation.passed}
        )
        outcomes |= validation.outcomes
    return DailyValidationResults(outcomes)


def process_rows(
    lake: Lake,
    raw: DataFrame,
    days: Sequence[str],
    mirror: Lake | None = None,
    contract: Contract = STANDARD_CONTRACT,
) -> DailyValidationResults:
    """Process the given landing days from `raw`, which must contain all of their rows."""
    with checked(raw, days, contract) as (clean_df, validation):
        store_rows(lake, clean_df, validation.passed)
        _store_totals(lake, validation.passed, clean_df)
    if validation.passed:
        finalize_pending_days(lake, mirror, contract, counted=validation.passed)
    return validation


@contextmanager
def checked(
    raw: DataFrame, days: Sequence[str], contract: Contract = STANDARD_CONTRACT
) -> Iterator[tuple[DataFrame, DailyValidationResults]]:
    """Yield the cleaned rows and each landing day's validation result, without writing anything.

    The rows stay cached until the context exits.
    """
    with persisted(clean(raw.filter(col("ingest_dt").isin(*days)))) as clean_df:
        validation = DailyValidationResults(
            contract.check(clean_df, "ingest_dt", sorted(days))
        )
        for day, error in validation.failed.items():
            log.error("landing day %s is held back: %s", day, error)
        yield clean_df, validation


def store_rows(lake: Lake, df: DataFrame, days: Sequence[str]) -> None:
    """Overwrite the given landing days with cached or stored rows, and mark the days as pending."""
    if days:
        write_rows(lake, df, days)
        lake.progress.end_writes(days)


def write_rows(lake: Lake, df: DataFrame, days: Sequence[str]) -> None:
    """Record the write intent, then write the rows. This is the first step of `store_rows`."""
    df = df.filter(col("ingest_dt").isin(*days))
    lake.progress.begin_writes(_compute_write_fingerprints(df, days))
    lake.processed.replace(df, ingest_dt=days)


def finalize_pending_days(
    lake: Lake,
    mirror: Lake | None = None,
    contract: Contract = STANDARD_CONTRACT,
    counted: Sequence[str] = (),
) -> list[str]:
    """Write the metrics, exports and finally the marker for pending days, and return those days.

    This reads only stored state, so it also resumes an interrupted run. Days with incomplete writes
    are first reloaded from the raw zone and validated against `contract`. `counted` lists the days
    whose totals the caller has just stored; their rows are not read again.
    """
    _recover_open_writes(lake, contract)
    days = lake.progress.pending()
    if days:
        _store_totals(lake, [day for day in days if day not in counted])
        run_concurrently(
            lake.spark,
            lambda: _store_metrics(lake, days),
            lambda: lake.warehouse.export(
                finish(lake.totals.read(ingest_dt=days)), days
            ),
        )
        lake.progress.mark(days[-1])
        if mirror:
            mirror_landing_days(lake, mirror, days)
        lake.progress.clear_pending()
        log.info("finished landing days %s", ", ".join(days))
    return days


def refresh_metrics(lake: Lake, days: Sequence[str]) -> None:
    """Rebuild the metrics of the event days on which the given landing days have or had rows."""
    _store_totals(lake, days)
    _store_metrics(lake, days)


def import_history(lake: Lake, processed: DataFrame) -> None:
    """Initialize a lake from externally processed rows, and build their metrics."""
    lake.processed.write(processed, "overwrite")
    refresh_metrics(lake, lake.processed.values("ingest_dt"))


def rebuild_metrics(
    lake: Lake, landing_days: Sequence[str], event_days: Sequence[str]
) -> None:
    """Recompute the totals for `landing_days`, and rewrite the metrics for `event_days` only."""
    _store_totals(lake, landing_days)
    _merge_totals(lake, event_days)


def _compute_write_fingerprints(df: DataFrame, days: Sequence[str]) -> dict[str, str]:
    """Fingerprint each day by row count and latest `ingest_ts` to detect incomplete writes."""
    fingerprint = expr("concat(count(*), ' rows of ', max(unix_micros(ingest_ts)))")
    return dict.fromkeys(days, "no rows") | dict(
        df.groupBy("ingest_dt").agg(fingerprint).collect()
    )


def _recover_open_writes(lake: Lake, contract: Contract) -> None:
    expected = lake.progress.open_writes()
    if not expected:
        return
    actual = _compute_write_fingerprints(
        lake.processed.read(ingest_dt=expected), list(expected)
    )
    lake.progress.end_writes([day for day in expected if actual[day] == expected[day]])
    if retry_days := list(filter(lake.raw.has_day, lake.progress.open_writes())):
        with checked(lake.raw.read(retry_days), retry_days, contract) as (
            clean_df,
            validation,
        ):
            store_rows(lake, clean_df, validation.passed)
    if incomplete := list(lake.progress.open_writes()):
        log.error(
            "the write of %s broke off; these days must be run again",
            ", ".join(incomplete),
        )


def _store_totals(
    lake: Lake, days: Sequence[str], cached_df: DataFrame | None = None
) -> None:
    if days:
        df = lake.processed.read(ingest_dt=days) if cached_df is None else cached_df
        df = df.filter(col("ingest_dt").isin(*days))
        lake.totals.replace(totals(df, ["ingest_dt", *METRIC_KEYS]), ingest_dt=days)


def _store_metrics(lake: Lake, days: Sequence[str]) -> None:
    _merge_totals(lake, lake.processed.values("dt", ingest_dt=days))


def _merge_totals(lake: Lake, event_days: Sequence[str]) -> None:
    merged_df = merge_totals(lake.totals.read(dt=event_days), METRIC_KEYS)
    lake.metrics.replace(finish(merged_df), dt=event_days)
