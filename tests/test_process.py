"""Tests for batch processing: write order, reruns, late-arriving rows, recovery and repairs."""

from pathlib import Path

import pytest

from tests.helpers import (
    DAY1,
    DAY2,
    DAY3,
    assert_same_rows,
    at,
    collect_dicts,
    files_under,
    make_df,
    processed,
    raw,
)
from txnlake import schema
from txnlake.errors import ContractViolationError, MissingInputError
from txnlake.operators.contracts import Contract
from txnlake.operators.metrics import summarize
from txnlake.plans import maintenance, process
from txnlake.plans.quarantine import quarantine_rejects, store_days_with_quarantine
from txnlake.plans.upsert import initialize_current_table, upsert_days
from txnlake.sources.progress import ProgressStore
from txnlake.sources.tables import Table
from txnlake.sources.warehouse import Warehouse


def land(lake, *rows):
    lake.raw.land(make_df(lake.spark, rows))


def make_raw_row(day, transaction_id, **overrides):
    """Build a raw row whose ingest date and event date are both `day`, unless overridden."""
    return raw(transaction_id, ingest_dt=day, event_time=f"{day}T10:00:00Z") | overrides


def counts(lake):
    """Assert that the metrics match the processed rows and return transaction counts by event date."""
    metrics = collect_dicts(lake.metrics.read())
    assert_same_rows(summarize(lake.processed.read()), metrics)
    return {row["dt"]: row["txn_count"] for row in metrics}


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_process_day_writes_and_mirrors_all_outputs(lake, mirror):
    land(
        lake,
        make_raw_row(DAY2, "a"),
        make_raw_row(DAY2, "a", source="kafka"),
        make_raw_row(DAY2, "b", event_time=DAY1),
        raw(),
    )
    process.process_day(lake, DAY2, mirror=mirror)
    assert counts(lake) == {DAY1: 1, DAY2: 1}
    assert lake.progress.marker().last_processed_dt == DAY2
    assert_same_rows(
        lake.warehouse.read([DAY2]).drop("ingest_dt"),
        collect_dicts(lake.metrics.read()),
    )
    for table_name in ("processed", "metrics", "warehouse"):
        assert_same_rows(
            getattr(mirror, table_name).read(),
            collect_dicts(getattr(lake, table_name).read()),
        )


def test_failed_day_writes_no_output(lake):
    land(
        lake,
        raw("a", currency="XYZ"),
        raw("b", amount=0.0),
        raw("c", amount=0.0),
        raw("d"),
    )
    with pytest.raises(
        ContractViolationError, match=r"currency_in_set \(1 rows\); amount_between \(2"
    ):
        process.process_day(lake, DAY1)
    with pytest.raises(MissingInputError):
        process.process_day(lake, DAY2)
    with pytest.raises(ValueError, match="unknown table format"):
        process.process_day(lake, DAY1, "orc")
    assert [path.name for path in Path(lake.raw.root).parent.iterdir()] == ["raw"]


def test_mirror_write_failure_only_logs_warning(lake, unwritable, caplog):
    land(lake, raw())
    process.process_day(lake, DAY1, mirror=unwritable)
    assert "not up to date" in caplog.text
    assert (lake.progress.choose_day(), lake.progress.pending()) == (DAY1, [])


def test_late_rows_merge_idempotently_without_rewriting_other_partitions(lake):
    land(
        lake,
        make_raw_row(DAY1, "a"),
        make_raw_row(DAY2, "b"),
        make_raw_row(DAY3, "c"),
        make_raw_row(DAY3, "late", event_time=DAY1),
    )
    process.backfill(lake, last_day=DAY2)
    unaffected_partitions = [
        f"{lake.metrics.path}/dt={DAY2}",
        f"{lake.processed.path}/dt={DAY1}/ingest_dt={DAY1}",
    ]
    files_before = list(map(files_under, unaffected_partitions))
    process.process_day(lake, DAY3)
    process.process_day(lake, DAY3)
    assert counts(lake) == {DAY1: 2, DAY2: 1, DAY3: 1}
    assert list(map(files_under, unaffected_partitions)) == files_before


def test_rerun_removes_superseded_row_from_old_partition(lake, mirror):
    land(lake, make_raw_row(DAY2, "a"))
    process.process_day(lake, DAY2, mirror=mirror)
    land(lake, make_raw_row(DAY2, "a", event_time=DAY1))
    process.process_day(lake, DAY2, mirror=mirror)
    assert counts(lake) == counts(mirror) == {DAY1: 1}


@pytest.mark.parametrize("days_at_once", [2, 3])
def test_backfill_skips_only_days_that_fail_validation(lake, days_at_once):
    land(
        lake,
        make_raw_row("2026-05-31", "z"),
        make_raw_row(DAY1, "a", currency=""),
        make_raw_row(DAY2, "b"),
        make_raw_row(DAY3, None),
    )
    validation_results = process.backfill(
        lake, first_day=DAY1, days_at_once=days_at_once
    )
    assert (validation_results.passed, list(validation_results.failed)) == (
        [DAY2],
        [DAY1, DAY3],
    )
    assert counts(lake) == {DAY2: 1}
    assert len(files_under(lake.warehouse.path)) == 1
    assert lake.progress.choose_day() == DAY2


def test_custom_contract_overrides_default(lake):
    land(lake, raw(currency="CHF"))
    process.process_day(
        lake, DAY1, contract=Contract().expect_in_set("currency", ["CHF"])
    )
    assert counts(lake) == {DAY1: 1}


@pytest.mark.parametrize(
    "step",
    [
        (ProgressStore, "end_writes"),
        (process, "_store_totals"),
        (process, "_store_metrics"),
        (Warehouse, "export"),
        (ProgressStore, "mark"),
    ],
)
def test_interrupted_run_preserves_progress_marker_and_resumes_from_lake(
    lake, monkeypatch, step
):
    raw_df = make_df(
        lake.spark,
        [
            make_raw_row(DAY1, "a"),
            make_raw_row(DAY2, "b"),
            make_raw_row(DAY2, "late", event_time=DAY1),
        ],
    )
    process.process_rows(lake, raw_df, [DAY1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, stop)
        process.process_rows(lake, raw_df, [DAY2])
    assert lake.progress.choose_day() == DAY1

    assert process.finalize_pending_days(lake) == [DAY2]
    assert process.finalize_pending_days(lake) == []
    assert lake.progress.choose_day() == DAY2
    assert lake.warehouse.read([DAY2]).count() == 2
    assert counts(lake) == {DAY1: 2, DAY2: 1}

    process.process_rows(lake, raw_df, [DAY1])
    assert counts(lake) == {DAY1: 2, DAY2: 1}
    assert lake.progress.choose_day() == DAY1


def test_run_rereads_only_days_left_pending_by_previous_run(lake, monkeypatch):
    raw_df = make_df(lake.spark, [make_raw_row(DAY1, "a"), make_raw_row(DAY2, "b")])
    original_read = Table.read
    read_filters = []
    with process.checked(raw_df, [DAY1]) as (first_day_df, _):
        process.store_rows(lake, first_day_df, [DAY1])

    def spy_read(table, **partition_filters):
        if table == lake.processed:
            read_filters.append(partition_filters)
        return original_read(table, **partition_filters)

    monkeypatch.setattr(Table, "read", spy_read)
    process.process_rows(lake, raw_df, [DAY2])
    assert read_filters == [{"ingest_dt": [DAY1]}]
    assert counts(lake) == {DAY1: 1, DAY2: 1}


@pytest.mark.parametrize("step", ["replace", "_write_empty"])
def test_interrupted_write_is_retried_from_raw_zone(lake, monkeypatch, step):
    land(lake, make_raw_row(DAY2, "a"))
    process.process_day(lake, DAY2)
    land(lake, make_raw_row(DAY2, "a", event_time=DAY1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, step, stop)
        process.process_day(lake, DAY2)
    assert process.finalize_pending_days(lake) == [DAY2]
    assert counts(lake) == {DAY1: 1} and not lake.progress.open_writes()


def test_interrupted_write_without_raw_files_is_logged_and_not_marked_processed(
    lake, monkeypatch, caplog
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", stop)
        process.process_rows(lake, make_df(lake.spark, [raw()]), [DAY1])
    assert process.finalize_pending_days(lake) == []
    assert f"the write of {DAY1} broke off" in caplog.text
    assert lake.progress.marker() is None


def test_reprocesses_only_days_with_new_raw_data(lake):
    land(
        lake, make_raw_row(DAY1, "a"), make_raw_row(DAY2, "b"), make_raw_row(DAY3, "c")
    )
    process.process_day(lake, DAY1)
    assert list(process.reprocess_stale_days(lake).outcomes) == [DAY2, DAY3]
    files_before = files_under(f"{lake.metrics.path}/dt={DAY3}")

    land(
        lake,
        make_raw_row(DAY1, "late", source="kafka"),
        make_raw_row(DAY2, "bad", currency="XYZ"),
    )
    validation_results = process.reprocess_stale_days(lake)
    assert (validation_results.passed, list(validation_results.failed)) == (
        [DAY1],
        [DAY2],
    )
    assert counts(lake) == {DAY1: 2, DAY2: 1, DAY3: 1}
    assert files_under(f"{lake.metrics.path}/dt={DAY3}") == files_before
    assert process.reprocess_stale_days(lake).outcomes == {}


def test_day_is_published_after_quarantining_invalid_rows(spark, lake):
    rows = [raw("good"), raw("bad", amount=0.0), raw("bad", event_time=DAY2)]
    store_days_with_quarantine(lake, make_df(spark, rows), [DAY1])
    process.finalize_pending_days(lake)
    assert [row.transaction_id for row in lake.quarantine.read().collect()] == ["bad"]
    assert counts(lake) == {DAY1: 1}


def test_quarantine_rejects_is_idempotent(spark, lake):
    for _ in range(2):
        quarantine_rejects(
            lake, make_df(spark, [raw(), raw(), make_raw_row(DAY2, None)])
        )
    assert lake.rejects.values("ingest_dt") == [DAY1, DAY2]
    assert lake.rejects.read().count() == 2


def test_upsert_moves_rows_between_partitions_and_is_idempotent(spark, lake):
    history = [processed("moves"), processed("stays", event_time="2026-05-01")]
    initialize_current_table(lake.current, make_df(spark, history, schema.PROCESSED))
    files_before = files_under(f"{lake.current.path}/dt=2026-05-01")
    updates_df = make_df(
        spark,
        [
            make_raw_row(DAY2, "moves"),
            make_raw_row(DAY3, "moves"),
            make_raw_row(DAY2, "new"),
        ],
    )
    for _ in range(2):
        upsert_days(lake.current, updates_df, [DAY2, DAY3])
        actual = sorted(
            (row.transaction_id, row.dt) for row in lake.current.read().collect()
        )
        assert actual == [("moves", DAY3), ("new", DAY2), ("stays", "2026-05-01")]
    assert files_under(f"{lake.current.path}/dt=2026-05-01") == files_before


def test_replaying_earlier_upsert_leaves_rows_unchanged(spark, lake):
    seed_row = processed("seeded", amount=9.0, ingest_dt=DAY3)
    initialize_current_table(lake.current, make_df(spark, [seed_row], schema.PROCESSED))
    rows = [
        make_raw_row(DAY1, transaction_id, amount=1.0)
        for transaction_id in ("both", "first", "seeded")
    ]
    updates_df = make_df(spark, [*rows, make_raw_row(DAY2, "both", amount=2.0)])
    for day in (DAY1, DAY2, DAY1):
        upsert_days(lake.current, updates_df, [day])
    actual = (
        lake.current.read().select("transaction_id", "amount", "change_kind").collect()
    )
    expected = [
        ("both", 2, "updated"),
        ("first", 1, "inserted"),
        ("seeded", 1, "updated"),
    ]
    assert sorted(actual) == expected


def test_deduplicate_reruns_rewrites_only_affected_days_and_resumes_after_interruption(
    spark, lake, monkeypatch
):
    rerun_ts = at(f"{DAY3}T00:00:00")
    history = [
        processed("a"),
        processed("b"),
        processed("a", amount=99.0, ingest_ts=rerun_ts),
    ]
    history.append(processed("b", ingest_ts=rerun_ts))
    history.append(processed("a", event_time=DAY2, ingest_dt=DAY2))
    history.append(processed("once", event_time=DAY2, ingest_ts=rerun_ts))
    process.import_history(lake, make_df(spark, history, schema.PROCESSED))
    unaffected_partitions = [
        f"{table.path}/dt={DAY2}" for table in (lake.processed, lake.metrics)
    ]
    files_before = list(map(files_under, unaffected_partitions))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "rebuild_metrics", stop)
        maintenance.deduplicate_reruns(lake)

    assert maintenance.deduplicate_reruns(lake) == [DAY1]
    assert maintenance.deduplicate_reruns(lake) == []
    assert counts(lake) == {DAY1: 2, DAY2: 2}
    assert lake.metrics.read(dt=[DAY1]).first().total_amount == 109.0
    assert list(map(files_under, unaffected_partitions)) == files_before
