"""Unit tests for timestamp, monetary, JSON and CSV column expressions."""

import csv
import io
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests import brute_force as plain
from tests.helpers import assert_same_rows, at, collect_dicts, make_df, make_transaction
from txnlake import schema
from txnlake.functions.csv_text import split_fields, split_records
from txnlake.functions.json_text import encode_object
from txnlake.functions.numbers import parse_number
from txnlake.functions.timestamps import (
    format_iso_timestamp,
    derive_ingest_date,
    parse_instant,
    to_utc_date,
)
from txnlake.operators.metrics import summarize
from txnlake.operators.records import parse_json_lenient

hypothesis_settings = settings(max_examples=12, deadline=None, database=None)


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    return [
        row["out"]
        for row in collect_dicts(df.select(expression(col("text")).alias("out")))
    ]


def test_iso_timestamps_honour_offsets_and_default_to_utc(spark):
    texts = [
        "2026-04-10",
        "2026-04-10 08:00:00",
        "2026-04-10T08:00:00Z",
        "2026-04-10T01:00:00.000001+05:30",
        "2026-04-10T23:00:00.12345-07:00",
        "2024-02-29T02:30:00",
    ]
    assert evaluate_expression(spark, parse_instant, texts) == [
        at(text) for text in texts
    ]


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2026",
        "2026-02-30",
        "2026-4-1",
        "20260410T080000",
        "2026-04-10\n",
    ]
    texts += [
        "2026-04-10T25:00:00",
        "2026-04-10Z",
        "2026-04-10T08:00:00.1234567",
        "0000-01-01",
    ]
    assert evaluate_expression(spark, parse_instant, texts) == [None] * len(texts)


def test_event_date_uses_utc_and_ingest_date_ignores_offset(spark):
    texts = ["2026-04-10T01:00:00+05:30", "junk"]
    arrival_ts = lit(at("2026-05-01T00:30:00"))
    assert evaluate_expression(
        spark, lambda text: to_utc_date(parse_instant(text)), texts
    ) == ["2026-04-09", None]
    ingest_dates = evaluate_expression(
        spark, lambda text: derive_ingest_date(text, arrival_ts), texts
    )
    assert ingest_dates == ["2026-04-10", "2026-05-01"]


def test_format_iso_timestamp_converts_to_utc_and_truncates_to_seconds():
    assert (
        format_iso_timestamp(at("2026-04-10T01:00:00.999+02:00"))
        == "2026-04-09T23:00:00+00:00"
    )


def test_parse_number_accepts_only_decimal_notation(spark):
    texts = [" 12 ", "-.5", "1e3", "NaN", "1d", "1,5", "1_0", ""]
    doubles = evaluate_expression(
        spark, lambda text: parse_number(text, "double"), texts
    )
    assert doubles == [12.0, -0.5, 1000.0] + [None] * 5
    assert (
        evaluate_expression(spark, lambda text: parse_number(text, "int"), texts)
        == [12] + [None] * 7
    )


def compute_total_and_avg(spark, amounts):
    df = make_df(spark, [make_transaction(amount=amount) for amount in amounts])
    return tuple(
        summarize(df, ["country"]).select("total_amount", "avg_amount").first()
    )


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([89.0, 33.33], 122.33, 61.17),
        ([1.005], 1.01, 1.01),
        ([0.014999, 0.0, 0.0], 0.01, 0.0),
        ([0.0049995], 0.01, 0.01),
        ([1e15, 1e15, 1.0], 2e15 + 1, 666666666666667.0),
        ([1e300, 1.0], 1e300, 5e299),
        ([math.inf, 1.0], math.inf, math.inf),
    ],
)
def test_amount_aggregates_round_half_up_to_cents_exactly_once(
    spark, amounts, total, mean
):
    assert compute_total_and_avg(spark, amounts) == (total, mean)


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 10**13).map(lambda units: units / 10**7), min_size=1, max_size=30
    )
)
def test_amount_aggregates_match_decimal_arithmetic(spark, amounts):
    rows = [{"amount": amount} for amount in amounts]
    assert compute_total_and_avg(spark, amounts) == (
        plain.aggregate_amounts(rows),
        plain.aggregate_amounts(rows, len(rows)),
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.floats()), max_size=20))
def test_json_round_trip_preserves_records(spark, values):
    edge_cases = [('","amount":"NaN"', math.inf), (',"amount":"NaN"', None)]
    rows = [
        make_transaction(customer_id=text, amount=amount)
        for text, amount in values + edge_cases
    ]
    json_df = make_df(spark, rows, schema.TRANSACTION).select(
        encode_object().alias("text")
    )
    assert_same_rows(
        [json.loads(row.text.encode("ascii")) for row in json_df.collect()], rows
    )
    assert_same_rows(parse_json_lenient(json_df, "text"), rows)


@hypothesis_settings
@given(st.lists(st.lists(st.text('a ,"\\\r\n é'), min_size=1, max_size=4), max_size=12))
def test_csv_round_trip_preserves_rows(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    (parsed_rows,) = evaluate_expression(
        spark,
        lambda column: transform(split_records(column), split_fields),
        [buffer.getvalue()],
    )
    assert parsed_rows == rows


def test_long_field_with_escaped_quotes_does_not_overflow_stack(spark):
    assert evaluate_expression(
        spark, split_fields, ['"' + 'a""' * 200_000 + '",b']
    ) == [['a"' * 200_000, "b"]]
