"""Test strict daily runs and late-data reprocessing against sequential reference implementations."""

from collections import Counter

import pytest

from tests import brute_force as plain
from tests.helpers import (
    DAY1,
    assert_same_rows,
    files_under,
    make_df,
    line,
    select_columns,
    table,
)
from txnlake import schema
from txnlake.errors import StageFailedError
from txnlake.plans import strict
from txnlake.plans.ingest import Feeds
from txnlake.queries import processing
from txnlake.sources.drops import read_drops


def test_strict_run_fails_on_empty_delivery_and_resumes_idempotently(
    spark, lake, tmp_path, caplog
):
    for name, text in {"good": line("high", amount=500), "empty": ""}.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "a.jsonl").write_text(text)
    response = {
        "fetch_id": 1,
        "ingest_dt": DAY1,
        "http_status": 200,
        "body": f"[{line('low')}]",
    }
    feeds = Feeds(
        responses=make_df(spark, [response], schema.RESPONSES),
        files=read_drops(spark, str(tmp_path / "in"), DAY1),
    )
    with pytest.raises(
        StageFailedError, match="ingest_files: 1 rejected, for example as no_records"
    ):
        strict.run_day(lake, DAY1, feeds)
    assert f"stage 'ingest_files' failed for {DAY1}" in caplog.text
    assert [row.source for row in lake.raw.read().collect()] == ["api"]
    assert not lake.processed.folder.exists() and not lake.models.folder.exists()

    strict.run_day(lake, DAY1, strict.exclude_rejected_deliveries(feeds, lake))
    assert lake.raw.read().count() == lake.predictions.read().count() == 2
    assert lake.models.load().dt == lake.progress.choose_day() == DAY1
    files_before = files_under(tmp_path / "lake")
    strict.run_day(lake, DAY1, feeds)
    assert files_under(tmp_path / "lake") == files_before


def test_multi_day_run_matches_sequential_daily_runs(spark, data_dir):
    file_deliveries = plain.parse_file_deliveries(table(data_dir, "batch_files"))
    deliveries = {
        key: records or [{"error": "no_records"}]
        for key, records in file_deliveries.items()
    }
    deliveries |= plain.parse_api_deliveries(table(data_dir, "api_responses"))
    expected, processed_rows = [], []
    for day in sorted({day for _, _, day in deliveries}):
        stages, ingested_rows = [], []
        for source in ("api", "files"):
            received = {
                key: rows
                for key, rows in deliveries.items()
                if key[::2] == (source, day)
            }
            valid_keys = [
                key
                for key, rows in received.items()
                if not any(row["error"] for row in rows)
            ]
            initial_status, final_status = (
                "ok" if ok else "failed"
                for ok in (0 < len(valid_keys) == len(received), valid_keys)
            )
            stages.append(
                (initial_status, final_status, len(plain.ingest_deliveries(received)))
            )
            ingested_rows += plain.ingest_deliveries(received)
        was_resumed = any(initial_status != "ok" for initial_status, _, _ in stages)
        can_run = all(final_status == "ok" for _, final_status, _ in stages)
        valid_rows = plain.get_rows_from_valid_days(ingested_rows) if can_run else []
        processed_rows += valid_rows
        training_rows = [row for row in processed_rows if row["dt"] == day]
        for count in (
            len(valid_rows),
            *[len(training_rows) * (len(set(plain.compute_labels(training_rows))) == 2)]
            * 2,
        ):
            final_status = ("ok" if count else "failed") if can_run else "blocked"
            can_run = final_status == "ok"
            stages.append(
                (
                    "blocked" if was_resumed else final_status,
                    final_status,
                    count * can_run,
                )
            )
        expected += [
            (day, name, *stage)
            for name, stage in zip(strict.STAGE_DEPENDENCIES, stages)
        ]
    actual = processing.fail_fast_days_job(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_late_messages_reprocess_only_affected_days(spark, data_dir):
    on_time_rows, all_rows = [], []
    for message in table(data_dir, "topic_messages"):
        for value, day in plain.ingest_messages([message]):
            all_rows.append(plain.coerce_record_lenient(value) | {"ingest_dt": day})
            if message["broker_ts"].date().isoformat() <= day:
                on_time_rows.append(all_rows[-1])

    def get_processed_by_id(rows, day):
        day_rows = select_columns(
            plain.get_rows_from_valid_days(r for r in rows if r["ingest_dt"] == day),
            *schema.FIELDS,
        )
        return {row["transaction_id"]: row for row in day_rows}

    expected = []
    on_time_counts = Counter(row["ingest_dt"] for row in on_time_rows)
    for day, line_count in Counter(row["ingest_dt"] for row in all_rows).items():
        before, reprocessed = get_processed_by_id(
            on_time_rows, day
        ), get_processed_by_id(all_rows, day)
        after = reprocessed or before
        expected.append(
            {
                "ingest_dt": day,
                "late_lines": line_count - on_time_counts[day],
                "first_passed": bool(before) if on_time_counts[day] else None,
                "second_passed": (
                    bool(reprocessed) if line_count > on_time_counts[day] else None
                ),
                "rows_before": len(before),
                "rows_after": len(after),
                "changed_rows": sum(row != after[key] for key, row in before.items()),
            }
        )
    assert_same_rows(processing.rerun_stale_days_job(spark, data_dir), expected)
