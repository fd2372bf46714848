"""Tests for fetching source data, ingesting it into the raw zone and reporting rejected inputs."""

import io
import urllib.request
import urllib.response
from email.message import Message

import pytest
from pyspark.errors import PythonException

from tests import brute_force as plain
from tests.helpers import (
    DAY1,
    DAY2,
    assert_same_rows,
    collect_dicts,
    files_under,
    make_df,
    line,
    select_columns,
)
from tests.odd_tables import CSV_ROW, CSV_HEADER
from txnlake import schema
from txnlake.errors import MissingInputError
from txnlake.operators.records import parse_csv_records, parse_jsonl_records
from txnlake.plans.ingest import (
    ingest_files,
    ingest_responses,
    ingest_urls,
    route_records_by_status,
)
from txnlake.session import settings
from txnlake.sources.drops import read_drops
from txnlake.sources.files import Folder
from txnlake.sources.rest import fetch, create_url_df


def make_mock_http_handler(responses_by_path):
    """Return a urllib handler class that serves the given paths and times out on all others."""

    class MockHttpHandler(urllib.request.BaseHandler):
        def default_open(self, request):
            if request.selector not in responses_by_path:
                raise TimeoutError(f"nothing after {request.timeout} s")
            status, body = responses_by_path[request.selector]
            response = urllib.response.addinfourl(
                io.BytesIO(body.encode()), Message(), "", status
            )
            response.msg = ""
            return response

    return MockHttpHandler


MOCK_HTTP_HANDLER = make_mock_http_handler(
    {"/good": (200, f"[{line()}]"), "/down": (503, f"[{line('lost')}]")}
)
URLS = [f"https://shop.example/{page}" for page in ("good", "down", "slow")]


def read_ingested_ids(raw_zone):
    return sorted(row.transaction_id for row in raw_zone.read().collect())


def test_failed_fetches_return_error_and_null_body(spark):
    urls_df = create_url_df(spark, [*URLS, "file:///etc/hostname", None], DAY1)
    result_df = fetch(urls_df, tasks=1, handlers=[MOCK_HTTP_HANDLER]).orderBy(
        "fetch_id"
    )
    assert result_df.select("http_status", "body", "fetch_error").collect() == [
        (200, f"[{line()}]", None),
        (503, None, "HTTP 503"),
        (None, None, "TimeoutError: nothing after 10.0 s"),
        (None, None, "ValueError: not an HTTP or HTTPS address"),
        (None, None, "ValueError: not an HTTP or HTTPS address"),
    ]


def test_fail_fast_raises_on_http_error(spark):
    with pytest.raises(PythonException, match="down failed: HTTP 503"):
        fetch(
            create_url_df(spark, URLS[:2], DAY1),
            fail_fast=True,
            tasks=1,
            handlers=[MOCK_HTTP_HANDLER],
        ).collect()


def test_ingest_urls_writes_records_and_reports_failures(spark, lake):
    report_df = ingest_urls(
        create_url_df(spark, URLS, DAY1),
        lake.raw,
        tasks=2,
        handlers=[MOCK_HTTP_HANDLER],
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (2, DAY1, "http"),
        (3, DAY1, "http"),
    ]
    assert read_ingested_ids(lake.raw) == ["t1"]


def test_ingest_responses_appends_one_day_at_a_time(spark, lake, caplog):
    bodies = [(DAY1, f"[{line('a')}]"), (DAY2, f"[{line('b')}]"), (DAY2, "{}")]
    bodies.append((DAY2, f"[{line('lost')}, {line(amount='free')}]"))
    rows = [
        {"fetch_id": fetch_id, "ingest_dt": day, "http_status": 200, "body": body}
        for fetch_id, (day, body) in enumerate(bodies)
    ]
    responses_df = make_df(spark, rows, schema.RESPONSES)
    assert ingest_responses(responses_df, lake.raw, DAY1).isEmpty()
    assert read_ingested_ids(lake.raw) == ["a"]
    report_df = ingest_responses(responses_df, lake.raw)
    assert sorted(map(tuple, report_df.collect())) == [
        (2, DAY2, "shape"),
        (3, DAY2, "amount"),
    ]
    assert read_ingested_ids(lake.raw) == ["a", "a", "b"]
    assert "3 (amount)" in caplog.text


def test_interrupted_file_moves_are_completed_before_read(spark, lake, monkeypatch):
    original_move = Folder.move

    def fail_after_first_move(folder, moves):
        original_move(folder, dict([min(moves.items())]))
        raise InterruptedError

    lines_df = spark.range(0, 300, numPartitions=3).selectExpr(
        "string(id) AS line_text", f"'{DAY1}' AS ingest_dt", "'files' AS source"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_after_first_move)
        lake.raw.land_lines(lines_df, rebalance=False)
    assert len(files_under(lake.raw.path)) == 1
    assert lake.raw.lines([DAY1]).count() == lake.raw.lines([DAY1]).count() == 300


def test_failed_write_leaves_raw_zone_empty(spark, lake):
    lines_df = spark.range(0, 300, numPartitions=3).selectExpr(
        "string(1 / (299 - id)) AS line_text",
        f"'{DAY1}' AS ingest_dt",
        "'files' AS source",
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.raw.land_lines(lines_df, rebalance=False)
    assert lake.raw.days() == []


@pytest.mark.parametrize("part_chars", [1, 1 << 18])
def test_each_directory_is_ingested_as_one_batch(spark, lake, tmp_path, part_chars):
    files = {
        "both/a.csv": f"{CSV_HEADER}\r\n{CSV_ROW}\r\n",
        "both/a.jsonl": f"{line('j1')}\n\n{line('j2')}",
        "broken/a.csv": f"{CSV_HEADER}\n{CSV_ROW}\n",
        "broken/a.jsonl": f"{line('lost')}\n{{",
        "empty/a.csv": f"{CSV_HEADER}\n",
        "no bytes/a.csv": "",
        "no bytes/a.jsonl": "",
        "lines, é/a.jsonl": line("j3"),
        "lines, é/notes.txt": "not a delivery",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    report_df = ingest_files(
        read_drops(spark, str(tmp_path / "in"), DAY1, part_chars), lake.raw
    )
    reasons = {
        row.drop_id.rpartition("/")[2]: row.reason for row in report_df.collect()
    }
    assert reasons == {
        "broken": "malformed",
        "empty": "no_records",
        "no%20bytes": "no_records",
    }
    assert read_ingested_ids(lake.raw) == ["f1", "j1", "j2", "j3"]


def test_csv_files_split_on_record_boundaries_and_preserve_headers(spark, tmp_path):
    rows = [
        CSV_HEADER,
        *(CSV_ROW.replace("f1", f"t{i}") for i in range(300)),
        CSV_HEADER,
    ]
    reversed_column_rows = [",".join(reversed(row.split(","))) for row in rows]
    files = {
        "a.csv": "\r\n" + "\r\n".join(rows),
        "b.csv": "\n".join(reversed_column_rows),
    }
    quoted_values = [
        '"two\r\nlines"',
        '"a ""quote"",\n\n""and more"',
        'stray " one',
        '"shut"open"',
        '""',
    ]
    files["c.csv"] = "\n".join(
        [CSV_HEADER, *(CSV_ROW.replace("f1", text) for text in quoted_values * 60)]
    )
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        chunks_df = read_drops(spark, str(tmp_path), DAY1, part_chars=130)
        assert max(len(chunk.file_text) for chunk in chunks_df.collect()) < 400
        records = collect_dicts(parse_csv_records(chunks_df))
    expected = [row for text in files.values() for row in plain.csv_records(text)]
    assert_same_rows(select_columns(records, *schema.FIELDS, "error"), expected)


def test_empty_or_missing_input_directory_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            read_drops(spark, str(path), DAY1)


def test_quarantined_lines_preserve_location_text_and_error(spark, tmp_path):
    file_row = {"file_id": 7, "file_text": f"{line()}\r\n\r\n[1]\r\n"}
    route_records_by_status(
        parse_jsonl_records(make_df(spark, [file_row], schema.DELIVERED_FILES)),
        str(tmp_path),
    )
    (row,) = spark.read.parquet(str(tmp_path / "status=quarantined")).collect()
    assert (row.file_id, row.line_no, row.line_text, row.error) == (
        7,
        3,
        "[1]",
        "malformed",
    )
