"""Tests that all sources and reports parse JSON consistently. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tests.helpers import DAY1, make_df, line, make_messages
from txnlake import schema
from txnlake.operators.messages import MALFORMED, OBJECT, OTHER_VALUE, decode_messages
from txnlake.operators.records import (
    audit_responses,
    parse_jsonl_records,
    parse_json_lenient,
    parse_response_records,
)
from txnlake.operators.topic_quality import compute_schema_drift

MALFORMED_JSON_LINES = [
    f"{line()},null] junk",
    f"{line()},{{}}] junk",
    f"{line()}],[{line()}",
    f"{line()},{line()}",
    f"{line()} x",
    line(customer_id="?").replace('"?"', "[1 2]"),
    line(customer_id="?").replace('"?"', "'c'"),
    line(extra="?").replace('"?"', "[1 2]"),
]


def responses(spark, *bodies):
    rows = [
        {"fetch_id": fetch_id, "http_status": 200, "body": body}
        for fetch_id, body in enumerate(bodies)
    ]
    return make_df(spark, [row | {"ingest_dt": DAY1} for row in rows], schema.RESPONSES)


def make_delivered_files_df(spark, *lines):
    return make_df(spark, [{"file_text": "\n".join(lines)}], schema.DELIVERED_FILES)


def test_invalid_json_is_malformed_in_all_parsers(spark):
    messages_df = make_df(spark, make_messages(MALFORMED_JSON_LINES), schema.MESSAGES)
    assert {row.payload_kind for row in decode_messages(messages_df).collect()} == {
        MALFORMED
    }
    assert compute_schema_drift(messages_df).isEmpty()
    assert {
        row.error
        for row in parse_jsonl_records(
            make_delivered_files_df(spark, *MALFORMED_JSON_LINES)
        ).collect()
    } == {MALFORMED}
    lines_df = make_df(
        spark, [{"text": text} for text in MALFORMED_JSON_LINES], "text string"
    )
    assert set(parse_json_lenient(lines_df, "text").collect()) == {(None,) * 8}
    responses_df = responses(
        spark, *MALFORMED_JSON_LINES, f"[{line()}],null] junk", f'[{line()}],"more":[]'
    )
    assert {row.outcome for row in audit_responses(responses_df).collect()} == {
        MALFORMED
    }


@pytest.mark.parametrize(
    "number", ["NaN", "Infinity", "-Infinity", "+INF", "1e999", "nan", "1_0"]
)
def test_decoder_and_drift_report_agree_on_object_count(spark, number):
    payloads = [
        line(**{key: "?"}).replace('"?"', number)
        for key in ("amount", "country", "extra")
    ]
    messages_df = make_df(
        spark, make_messages([*payloads, "[{}]", "null", '"{}"']), schema.MESSAGES
    )
    payload_kinds = [row.payload_kind for row in decode_messages(messages_df).collect()]
    drift_rows = (
        compute_schema_drift(messages_df).filter("key_name = 'currency'").collect()
    )
    assert payload_kinds.count(OBJECT) == sum(row.message_count for row in drift_rows)
    assert payload_kinds.count(OBJECT) == (0 if number in ("nan", "1_0") else 3)
    assert payload_kinds.count(OTHER_VALUE) == 3


def test_drift_report_counts_objects_with_duplicate_keys(spark):
    payloads = [
        line(extra="?").replace('"?"', '{"a": 1, "a": 2}'),
        f'{line()[:-1]}, "amount": 2}}',
    ]
    messages_df = make_df(spark, make_messages(payloads), schema.MESSAGES)
    assert [row.payload_kind for row in decode_messages(messages_df).collect()] == [
        OBJECT
    ] * 2
    assert (
        compute_schema_drift(messages_df)
        .filter("key_name = 'currency'")
        .first()
        .message_count
        == 2
    )


def test_drift_report_classifies_json_like_strings_as_strings(spark):
    string_fields = {"a": "7", "b": "{}", 'c":': '":', "d": "\\", "e": "true", "f": ""}
    non_string_fields = {
        "number": -1.5,
        "boolean": False,
        "null": None,
        "array": ["x"],
        "object": {"k": "v"},
    }
    messages_df = make_df(
        spark,
        make_messages([json.dumps(string_fields | non_string_fields, indent=1)]),
        schema.MESSAGES,
    )
    actual = (
        compute_schema_drift(messages_df)
        .filter("NOT in_schema")
        .select("key_name", "json_type")
        .collect()
    )
    assert dict(actual) == dict.fromkeys(string_fields, "string") | {
        json_type: json_type for json_type in non_string_fields
    }


@pytest.mark.parametrize(
    ("number", "text"), [("10.0", "10.0"), ("10", "10"), ("1.50", "1.5")]
)
def test_number_in_string_field_is_coerced_consistently_across_sources(
    spark, number, text
):
    payload = line(customer_id="?").replace('"?"', number)
    for parsed_df in (
        decode_messages(make_df(spark, make_messages([payload]), schema.MESSAGES)),
        parse_jsonl_records(make_delivered_files_df(spark, payload)),
        parse_response_records(responses(spark, f"[{payload}]")),
    ):
        assert parsed_df.first().customer_id == text


def test_double_encoded_object_is_not_parsed_as_record(spark):
    double_encoded = json.dumps(line())
    escaped = double_encoded.replace("{", "\\u007B")
    responses_df = responses(
        spark, f"[{double_encoded},{line()}]", f'{{"data":[{escaped},null]}}'
    )
    audit_df = audit_responses(responses_df)
    assert sorted(audit_df.collect()) == [(0, "ok", 2, 1, 0), (1, "ok", 2, 2, 0)]


def test_large_response_body_passes_audit(spark):
    body = concat(lit("["), repeat(lit(f"{line()},"), col("id").cast("int")), lit("7]"))
    large_response_df = spark.range(50_000, 50_001).select(
        col("id").alias("fetch_id"), body.alias("body")
    )
    audit_df = audit_responses(
        large_response_df.selectExpr("*", "200 AS http_status", "'' AS ingest_dt")
    )
    assert audit_df.first() == (50_000, "ok", 50_001, 1, 0)
