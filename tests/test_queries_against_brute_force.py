"""Tests comparing ingestion, streaming and sketch queries that SQL cannot express with a Python reference."""

import json
import math
from collections import Counter
from datetime import date

from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_dicts, select_columns, table
from txnlake.queries import processing, storage, streams
from txnlake.schema import FIELDS


def parse_batch_files(data_dir, file_format, parser):
    return [
        row | {"file_id": file["file_id"]}
        for file in table(data_dir, "batch_files")
        if file["file_format"] == file_format
        for row in parser(file["file_text"])
    ]


def test_metrics_include_all_sources(spark, data_dir):
    messages = plain.ingest_messages(table(data_dir, "topic_messages"))
    raw_rows = [
        *plain.ingest_responses(table(data_dir, "api_responses")),
        *plain.ingest_files(table(data_dir, "batch_files")),
        *(
            plain.coerce_record_lenient(payload) | {"ingest_dt": day}
            for payload, day in messages
        ),
    ]
    expected = plain.metrics(plain.get_rows_from_valid_days(raw_rows))
    assert_same_rows(processing.all_sources_job(spark, data_dir), expected)


def test_ingested_lines_match_message_payloads(spark, data_dir):
    expected = [
        {"line_text": json.dumps(payload), "ingest_dt": day, "source": "kafka"}
        | {
            key: payload[key] if isinstance(payload.get(key), str) else None
            for key in ("transaction_id", "event_time")
        }
        for payload, day in plain.ingest_messages(table(data_dir, "topic_messages"))
    ]
    result = [
        row | {"line_text": json.dumps(json.loads(row["line_text"]))}
        for row in collect_dicts(streams.stream_land_job(spark, data_dir))
    ]
    assert_same_rows(result, expected)


def test_flush_writes_all_messages_with_at_most_500_per_file(spark, data_dir):
    lines = collect_dicts(streams.stream_flush_batches(spark, data_dir))
    for file_lines in plain.group(lines, "file_name").values():
        assert sorted(row["line_no"] for row in file_lines) == list(
            range(1, min(len(file_lines), 500) + 1)
        )
    ingested_counts = Counter(
        (json.dumps(json.loads(row["line_text"])), row["ingest_dt"]) for row in lines
    )
    messages = plain.ingest_messages(table(data_dir, "topic_messages"))
    assert ingested_counts == Counter(
        (json.dumps(payload), day) for payload, day in messages
    )


def test_clean_stream_emits_one_valid_row_per_transaction_id(spark, data_dir):
    valid_messages = plain.clean_messages(table(data_dir, "topic_messages"))
    candidates_by_id = plain.group(
        select_columns(valid_messages, *FIELDS, "event_ts", "dt"), "transaction_id"
    )
    result = collect_dicts(streams.stream_clean_transactions(spark, data_dir))
    assert sorted((row["transaction_id"],) for row in result) == sorted(
        candidates_by_id
    )
    assert all(row in candidates_by_id[(row["transaction_id"],)] for row in result)


def test_delta_write_stores_no_rows_and_reports_missing_dependency(spark, data_dir):
    result = collect_dicts(storage.write_processed_delta(spark, data_dir))
    input_counts = Counter(row["dt"] for row in table(data_dir, "processed_history"))
    assert {row["dt"]: row["offered_rows"] for row in result} == input_counts
    assert all(
        row["stored_rows"] == 0 and "delta-spark" in row["error"] for row in result
    )


def assert_approx_distinct_count(estimate, rows, column):
    exact_count = len({row[column] for row in rows} - {None})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count > 20 else 0
    )
